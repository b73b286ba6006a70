-- uses: filled_rows
SELECT folder, row_no, coalesce(item, 'loose-files') AS item,
    coalesce(array_to_string(collections, ';'), 'inbox;review') AS collections, file
FROM filled_rows
