-- uses: storable_entries, harvested
SELECT photo_id, task_id, license, original_url, owner, owner_name, title, accessed, added_to_table,
    CASE WHEN queued THEN (SELECT coalesce(max(id), 0) FROM photos)
        + row_number() OVER (PARTITION BY queued ORDER BY seq, position) END AS queue_id
FROM (
    SELECT *, photo_id NOT IN (SELECT photo_id FROM photos) AS queued,
        NOT EXISTS (FROM harvested WHERE source = 'queries' AND photo_id = e.photo_id)
            AS added_to_table
    FROM storable_entries e WHERE kind = 'term'
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq, position) = 1
)
WHERE queued OR added_to_table
