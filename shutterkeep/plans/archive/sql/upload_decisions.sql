-- uses: file_rows
SELECT *, NOT unchanged AND NOT "stored" AS upload, NOT "stored" AS upload_if_forced
FROM (
    SELECT folder, row_no, item, filename, mtime, unchanged,
        EXISTS (
            FROM (SELECT item, unnest(files) AS remote FROM archive_items)
            WHERE item = r.item AND remote.filename = r.filename AND remote.stored_at >= r.mtime
        ) AS "stored"
    FROM file_rows r WHERE size IS NOT NULL
)
