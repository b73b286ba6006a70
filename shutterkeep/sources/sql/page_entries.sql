-- uses: parsed_pages
SELECT seq, position::INTEGER AS position, task_id, page, pages,
    CASE WHEN regexp_full_match(entry ->> 'id', '[0-9]{1,18}')
        THEN (entry ->> 'id')::BIGINT END AS photo_id,
    CASE WHEN regexp_full_match(entry ->> 'license', '[0-9]{1,3}')
        THEN (entry ->> 'license')::INTEGER END AS license,
    entry ->> 'url_o' AS original_url, entry ->> 'owner' AS owner,
    entry ->> 'ownername' AS owner_name, entry ->> 'title' AS title, fetched_at AS accessed
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS position
    FROM parsed_pages WHERE readable
)
