-- uses: expected_files
SELECT row_number() OVER (ORDER BY queue_id) AS id, (id - 1) // 200 AS batch_id, *
FROM (
    SELECT min(id) AS queue_id, arg_min(original_url, id) AS original_url
    FROM expected_files
    WHERE id < (SELECT max(ids_offset) FROM vend_offsets) AND expected_path IS NOT NULL
        AND NOT contains(original_url, 'video') AND coalesce(size, 0) = 0
        AND regexp_replace(expected_path, '[^/]*$', '')
            || regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$')
            NOT IN (SELECT path FROM file_listing WHERE size > 0)
    GROUP BY expected_path
)
