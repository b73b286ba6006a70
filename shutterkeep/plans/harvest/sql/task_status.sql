SELECT task_id, kind, worker,
    CASE WHEN worker IS NULL THEN 'unclaimed'
        WHEN page_total = 0 AND page_current = 1 THEN 'claimed'
        WHEN page_current <= page_total THEN 'unfinished'
        WHEN page_current <= greatest(page_total::BIGINT, 1) + 1 THEN 'done'
        ELSE 'abandoned' END AS status,
    CASE WHEN status IN ('claimed', 'unfinished') THEN page_current END AS resume_page
FROM search_tasks
