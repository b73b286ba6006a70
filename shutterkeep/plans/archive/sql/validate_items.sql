-- uses: item_values, archived_values
SELECT folder, item, name,
    CASE WHEN item IN (SELECT item FROM archive_lookups WHERE failed) THEN 'unknown'
        WHEN EXISTS (FROM archived_values WHERE item = i.item AND name = i.name) THEN 'inherited'
        ELSE 'missing' END AS outcome
FROM (SELECT folder, item, unnest(['mediatype', 'collection']) AS name FROM manifest_items) i
ANTI JOIN item_values USING (folder, item, name)
