-- uses: file_rows
SELECT folder, item, count(*) FILTER (unchanged) AS uploaded_files,
    count(size) FILTER (NOT unchanged) AS due_files, count(*) - count(size) AS missing_files,
    coalesce(sum(size) FILTER (NOT unchanged), 0)::BIGINT AS due_bytes,
    due_files + missing_files = 0 AS complete
FROM file_rows GROUP BY folder, item
