-- uses: journal_entries
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY seq) AS line_no,
    concat_ws(' ', 'U', url_encode(file), mtime, item, url_encode(filename)) AS line
FROM (
    SELECT * FROM journal_entries
    QUALIFY row_number() OVER (PARTITION BY folder, file ORDER BY seq DESC) = 1
)
