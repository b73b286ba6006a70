-- uses: manifest_items
SELECT folder, item, name,
    row_number() OVER (PARTITION BY folder, item, name ORDER BY row_no, col_no)::INTEGER
        AS position,
    value
FROM filled_rows JOIN named_cells USING (folder, row_no)
WHERE item IS NOT NULL AND value <> '' AND name NOT IN ('item', 'file', 'collection')
UNION ALL
SELECT folder, item, 'collection', generate_subscripts(collections, 1)::INTEGER, unnest(collections)
FROM manifest_items
