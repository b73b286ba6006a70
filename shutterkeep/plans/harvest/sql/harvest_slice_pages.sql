-- uses: storable_entries, latest_pages, harvested
WITH additions AS (
    SELECT * FROM storable_entries e
    ANTI JOIN harvested h ON h.source = 'by_date' AND h.photo_id = e.photo_id
    WHERE kind = 'slice'
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq, position) = 1
)
SELECT task_id, coalesce(total, page_total) AS page_total,
    coalesce(next_page, page_current) AS page_current, pages_read, entries,
    entries - storable AS skipped, inserted, storable - inserted AS ignored
FROM (
    SELECT *,
        (SELECT count(*) FROM parsed_pages WHERE task_id = t.task_id AND readable) AS pages_read,
        (SELECT count(*) FROM page_entries WHERE task_id = t.task_id) AS entries,
        (SELECT count(*) FROM storable_entries WHERE task_id = t.task_id) AS storable,
        (SELECT count(*) FROM additions WHERE task_id = t.task_id) AS inserted
    FROM search_tasks t WHERE kind = 'slice'
) LEFT JOIN latest_pages USING (task_id)
