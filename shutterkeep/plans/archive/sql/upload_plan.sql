-- uses: file_rows, item_values, archived_values
WITH ready AS (
    SELECT folder, item
    FROM (
        SELECT folder, item, name FROM item_values
        UNION SELECT folder, item, name FROM manifest_items JOIN archived_values USING (item)
    )
    WHERE name IN ('mediatype', 'collection')
        AND item NOT IN (SELECT item FROM archive_lookups WHERE failed)
    GROUP BY folder, item HAVING count(*) = 2
)
SELECT folder, item,
    row_number() OVER (PARTITION BY folder, item ORDER BY row_no)::INTEGER AS request_no,
    '/' || item || coalesce('/' || filename, '') AS target, path,
    coalesce(size, 0) AS content_length, request_no = 1 AS carries_metadata,
    CASE WHEN request_no = 1 THEN nullif(total, 0) END AS size_hint,
    request_no = count(path) OVER (PARTITION BY folder, item) AS derive
FROM ready
LEFT JOIN (FROM file_rows WHERE size IS NOT NULL AND NOT unchanged) USING (folder, item)
LEFT JOIN (SELECT folder, item, sum(size)::BIGINT AS total FROM file_rows GROUP BY ALL)
    USING (folder, item)
