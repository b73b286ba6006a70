-- uses: harvested, dump_photos
SELECT photo_id,
    any_value(COLUMNS(['license', 'original_url', 'owner', 'owner_name', 'title', 'uploaded_at'])
        ORDER BY priority, row_id),
    count(*) AS candidates, first(source ORDER BY priority, row_id) AS first_source
FROM (
    SELECT * FROM harvested WHERE photo_id IS NOT NULL AND priority > 0
    UNION ALL BY NAME SELECT *, 'catalog' AS source, 5 AS priority, id AS row_id FROM photos
    UNION ALL BY NAME SELECT *, 'dump' AS source, 6 AS priority, line_no AS row_id FROM dump_photos
)
GROUP BY photo_id
