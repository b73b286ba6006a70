-- uses: latest_pages
SELECT task_id, coalesce(total, 0) AS page_total, coalesce(next_page, 1) AS page_current,
    count(*) FILTER (NOT readable AND (last_seq IS NULL OR seq > last_seq)) AS failures,
    coalesce(recorded = total, false) AS complete
FROM parsed_pages LEFT JOIN latest_pages USING (task_id) GROUP BY ALL
