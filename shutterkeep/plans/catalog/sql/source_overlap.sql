-- uses: harvested, dump_photos
SELECT 'catalog' IN sources AS in_catalog, 'dump' IN sources AS in_dump,
    'by_date' IN sources AS in_by_date, 'by_date_1' IN sources AS in_by_date_1,
    'date_slice' IN sources AS in_date_slice, 'queries' IN sources AS in_queries,
    count(*) AS photos
FROM (
    SELECT list(source) AS sources
    FROM (
        SELECT photo_id, source FROM harvested WHERE photo_id IS NOT NULL AND priority > 0
        UNION SELECT photo_id, 'catalog' FROM photos
        UNION SELECT photo_id, 'dump' FROM dump_photos
    )
    GROUP BY photo_id
)
GROUP BY ALL
