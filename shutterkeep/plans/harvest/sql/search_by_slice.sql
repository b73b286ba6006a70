SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY photo_id DESC) AS position,
    (position + 499) // 500 AS page, (count(*) OVER (PARTITION BY task_id) + 499) // 500 AS pages
FROM (
    SELECT DISTINCT task_id, photo_id
    FROM search_tasks JOIN photos p ON uploaded_at BETWEEN start_date AND end_date
    WHERE kind = 'slice' AND p.license BETWEEN 1 AND 8
)
