-- uses: csv_cells
SELECT m.folder,
    count(*) FILTER (NOT regexp_full_match(value, '|[-A-Za-z_]+(\[\d+\])?'))::INTEGER AS bad_names,
    count(*) FILTER (regexp_full_match(value, 'file(\[\d+\])?'))::INTEGER AS file_columns,
    count(*) FILTER (regexp_full_match(value, 'item(\[\d+\])?'))::INTEGER AS item_columns,
    count(*) FILTER (regexp_full_match(value, 'mediatype(\[\d+\])?'))::INTEGER AS mediatype_columns,
    bad_names = 0 AND file_columns = 1 AND item_columns = 1 AND mediatype_columns <= 1 AS usable
FROM manifests m LEFT JOIN csv_cells c ON c.folder = m.folder AND row_no = 0
WHERE kind = 'metadata' GROUP BY m.folder
