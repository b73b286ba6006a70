-- uses: csv_cells
SELECT folder, row_no, col_no, name, coalesce(value, '') AS value
FROM (
    SELECT DISTINCT folder, row_no FROM csv_cells
    WHERE row_no > 0 AND regexp_matches(value, '[^ \t-\r]')
)
JOIN (
    SELECT folder, col_no, regexp_replace(value, '\[\d+\]$', '') AS name
    FROM csv_cells WHERE row_no = 0 AND name <> ''
) USING (folder)
LEFT JOIN csv_cells USING (folder, row_no, col_no)
