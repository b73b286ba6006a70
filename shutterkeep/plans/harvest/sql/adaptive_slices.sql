WITH RECURSIVE uploads AS (
    SELECT DISTINCT photo_id, uploaded_at FROM photos WHERE license BETWEEN 1 AND 8
), slices AS (
    SELECT 1398683777::BIGINT AS start_date, 1455407999::BIGINT AS end_date, 0 AS depth
    UNION ALL
    SELECT unnest([start_date, (start_date + end_date) // 2 + 1]),
        unnest([(start_date + end_date) // 2, end_date]), depth + 1
    FROM slices
    WHERE start_date < end_date
        AND (SELECT count(*) FROM uploads WHERE uploaded_at BETWEEN start_date AND end_date) > 500
)
SELECT start_date, end_date, depth, count(photo_id) AS photos, (photos + 499) // 500 AS pages
FROM slices LEFT JOIN uploads ON uploaded_at BETWEEN start_date AND end_date
GROUP BY start_date, end_date, depth HAVING photos <= 500 OR start_date = end_date
