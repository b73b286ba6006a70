SELECT row_number() OVER (ORDER BY start_date) AS time_slice_id, start_date, end_date, worker,
    coalesce(page_total, 0) AS page_total, coalesce(page_current, 1) AS page_current,
    task_id IS NULL AS is_new
FROM (SELECT n AS start_date, n + 599 AS end_date FROM range(1398683777, 1455408000, 600) grid(n))
LEFT JOIN (
    SELECT * FROM search_tasks WHERE kind = 'slice'
    QUALIFY row_number() OVER (PARTITION BY start_date, end_date ORDER BY task_id) = 1
) USING (start_date, end_date)
