-- uses: file_rows
SELECT folder, row_no,
    concat_ws(' ', 'U', url_encode(file), mtime, item, url_encode(filename)) AS line
FROM file_rows WHERE size IS NOT NULL AND NOT unchanged
