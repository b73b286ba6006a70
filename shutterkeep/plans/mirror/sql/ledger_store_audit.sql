SELECT photo_id, status, filepath,
    CASE WHEN known IS NULL THEN 'not_in_catalog'
        WHEN status = 0 AND filepath IS NULL THEN 'done_without_path'
        WHEN filepath IS NULL THEN NULL
        WHEN status IS DISTINCT FROM 0 THEN 'path_without_done'
        WHEN size IS NULL THEN 'file_missing'
        WHEN size = 0 THEN 'file_empty' END AS problem
FROM (
    SELECT photo_id, any_value(filepath ORDER BY id) AS filepath, true AS known
    FROM photos GROUP BY photo_id
)
FULL JOIN downloads USING (photo_id)
LEFT JOIN (SELECT DISTINCT * FROM file_listing) ON path = filepath
WHERE problem IS NOT NULL
