-- uses: latest_pages
SELECT task_id, page + 1 AS first_page,
    coalesce(lead(page) OVER (PARTITION BY task_id ORDER BY page) - 1, total) AS last_page,
    total AS page_total
FROM (SELECT task_id, page FROM parsed_pages UNION SELECT task_id, 0 FROM latest_pages)
JOIN latest_pages USING (task_id)
WHERE page <= total QUALIFY first_page <= last_page
