SELECT item, doc, doc IS NULL AS failed, coalesce(len(json_keys(doc)) > 0, false) AS present
FROM (
    SELECT item,
        CASE WHEN json_valid(metadata) AND regexp_matches(metadata, '^\s*\{') THEN metadata END
            AS doc
    FROM archive_items
)
