-- uses: file_rows, manifest_items
SELECT folder, item, count(path) AS files, count(path) - count(size) AS missing_files,
    coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM manifest_items LEFT JOIN file_rows USING (folder, item) GROUP BY folder, item
