-- uses: latest_pages
WITH closed AS (
    SELECT task_id, page_total > 0 AS had_results,
        CASE WHEN page_current <= greatest(page_total::BIGINT, 1) + 1 THEN 'done'
            ELSE 'abandoned' END AS status
    FROM search_tasks
    WHERE worker IS NOT NULL AND page_current > page_total AND (page_total, page_current) <> (0, 1)
), unrecorded AS (
    (SELECT task_id, page + 1 AS page FROM parsed_pages UNION SELECT task_id, 1 FROM latest_pages)
    EXCEPT SELECT task_id, page FROM parsed_pages
)
SELECT task_id, status, total AS page_total, min(page) AS page_current
FROM closed JOIN latest_pages USING (task_id) JOIN unrecorded USING (task_id)
WHERE page <= total GROUP BY ALL
UNION ALL
SELECT task_id, status, 0, 1 FROM closed ANTI JOIN latest_pages USING (task_id)
WHERE status = 'abandoned' OR had_results
