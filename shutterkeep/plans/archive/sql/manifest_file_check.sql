-- uses: file_rows
SELECT folder, row_no, item, path, filename, size IS NOT NULL AS found, size, mtime,
    row_number() OVER (PARTITION BY folder, item, filename ORDER BY row_no DESC) > 1 AS overwritten
FROM file_rows
