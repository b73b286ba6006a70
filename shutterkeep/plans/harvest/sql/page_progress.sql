-- uses: latest_pages
SELECT task_id, coalesce(total, 0) AS page_total, coalesce(l.next_page, 1) AS next_page,
    coalesce(recorded, 0) AS pages_recorded, coalesce(total - recorded, 0) AS pages_missing,
    t.page_total = coalesce(total, 0) AND page_current = coalesce(l.next_page, 1) AS cursor_agrees
FROM search_tasks t LEFT JOIN latest_pages l USING (task_id)
