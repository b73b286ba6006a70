-- uses: logged_searches
SELECT (SELECT coalesce(max(task_id), 0) FROM search_tasks)
        + row_number() OVER (ORDER BY count(*) DESC, min(seq)) AS task_id,
    arg_min(s.query, seq) AS query, count(*) AS searches
FROM logged_searches s
ANTI JOIN search_tasks t ON t.kind = 'term' AND lower(t.query) = lower(s.query)
WHERE junk IS NULL GROUP BY lower(s.query)
