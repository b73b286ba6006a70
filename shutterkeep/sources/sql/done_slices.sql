SELECT task_id, start_date, end_date FROM search_tasks
WHERE kind = 'slice' AND worker IS NOT NULL AND page_current = greatest(page_total::BIGINT, 1) + 1
