-- uses: harvested
SELECT *, incoming_rows - CASE WHEN in_catalog THEN 0 ELSE 1 END AS ignored_rows
FROM (
    SELECT photo_id, count(*) AS incoming_rows,
        photo_id IN (SELECT photo_id FROM photos) AS in_catalog
    FROM harvested WHERE photo_id IS NOT NULL GROUP BY photo_id
)
WHERE ignored_rows > 0
