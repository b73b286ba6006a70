-- uses: done_slices, page_entries
SELECT *,
    EXISTS (FROM page_entries WHERE photo_id = due.photo_id AND task_id <> due.task_id)
        AS found_elsewhere
FROM (
    SELECT task_id, photo_id, min(uploaded_at) AS uploaded_at
    FROM done_slices JOIN photos ON uploaded_at BETWEEN start_date AND end_date
    WHERE license BETWEEN 1 AND 8 GROUP BY task_id, photo_id
) due
ANTI JOIN page_entries USING (task_id, photo_id)
