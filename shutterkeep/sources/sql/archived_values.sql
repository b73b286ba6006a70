-- uses: archive_lookups
SELECT item, name, generate_subscripts(texts, 1)::INTEGER AS position, unnest(texts) AS value
FROM (
    SELECT item, name,
        CASE WHEN json_type(raw) = 'VARCHAR' AND (raw ->> '$') <> '' THEN [raw ->> '$']
            WHEN list_distinct(json_type(raw, '$[*]')) = ['VARCHAR'] THEN raw ->> '$[*]'
        END AS texts
    FROM (
        SELECT item, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS raw
        FROM archive_lookups
    )
)
WHERE name <> 'identifier'
