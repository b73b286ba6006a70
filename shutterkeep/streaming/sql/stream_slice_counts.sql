SELECT start_date, start_date + 599 AS end_date, count(DISTINCT photo_id) AS photos,
    (count(DISTINCT photo_id) + 499) // 500 AS pages
FROM (
    SELECT photo_id, 1398683777 + (uploaded_at - 1398683777) // 600 * 600 AS start_date
    FROM photos WHERE license BETWEEN 1 AND 8 AND uploaded_at >= 1398683777
)
GROUP BY start_date
