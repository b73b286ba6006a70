-- uses: item_values, archived_values
WITH cases AS (
    SELECT folder, item, action, action = 'keep' AND coalesce(present, false) AS kept
    FROM (SELECT *, unnest(['replace', 'update', 'keep']) AS action FROM manifest_items)
    LEFT JOIN archive_lookups USING (item)
    WHERE action = 'replace' OR NOT coalesce(failed, false)
), merged AS (
    SELECT folder, item, action, name, position, value
    FROM cases JOIN item_values USING (folder, item) WHERE NOT kept
    UNION ALL
    SELECT folder, item, action, name, position, value
    FROM cases c JOIN archived_values a USING (item)
    WHERE kept OR action = 'update' AND NOT EXISTS (
        FROM item_values WHERE folder = c.folder AND item = c.item AND name = a.name)
)
SELECT * FROM merged
UNION ALL
SELECT folder, item, action, 'title', 1, item
FROM cases ANTI JOIN (FROM merged WHERE name = 'title') USING (folder, item, action) WHERE NOT kept
