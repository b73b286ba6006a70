-- uses: dump_queue, first_photos
SELECT *, 'dump' AS origin FROM dump_queue
UNION ALL
SELECT (SELECT count(*) FROM dump_queue) + row_number() OVER (ORDER BY id), photo_id, original_url,
    'catalog'
FROM first_photos ANTI JOIN dump_queue USING (photo_id)
