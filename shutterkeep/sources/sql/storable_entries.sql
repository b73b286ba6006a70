-- uses: page_entries
SELECT seq, position, task_id, kind, photo_id, e.license, left(original_url, 255) AS original_url,
    left(owner, 14) AS owner, left(owner_name, 255) AS owner_name, left(title, 255) AS title,
    accessed
FROM page_entries e LEFT JOIN search_tasks USING (task_id)
WHERE photo_id IS NOT NULL AND e.license IS NOT NULL AND original_url IS NOT NULL
    AND owner IS NOT NULL AND owner_name IS NOT NULL AND title IS NOT NULL
