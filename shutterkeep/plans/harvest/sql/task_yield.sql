-- uses: storable_entries
WITH firsts AS (
    SELECT task_id, photo_id NOT IN (SELECT photo_id FROM photos) AS is_new
    FROM storable_entries WHERE kind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq) = 1
)
SELECT *, new_photos / nullif(calls, 0) AS new_per_call
FROM (
    SELECT task_id, kind,
        (SELECT count(DISTINCT seq) FROM search_pages WHERE task_id = t.task_id) AS calls,
        (SELECT count(DISTINCT photo_id) FROM storable_entries WHERE task_id = t.task_id) AS photos,
        (SELECT count(*) FROM firsts WHERE task_id = t.task_id) AS first_found,
        (SELECT count(*) FROM firsts WHERE task_id = t.task_id AND is_new) AS new_photos
    FROM search_tasks t
)
