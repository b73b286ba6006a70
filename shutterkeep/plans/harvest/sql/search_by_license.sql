SELECT *, row_number() OVER (PARTITION BY license ORDER BY photo_id DESC) AS position,
    (position + 499) // 500 AS page, (count(*) OVER (PARTITION BY license) + 499) // 500 AS pages
FROM (SELECT DISTINCT license, photo_id FROM photos WHERE license BETWEEN 1 AND 8)
