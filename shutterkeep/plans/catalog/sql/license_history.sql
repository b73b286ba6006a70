-- uses: harvested
WITH sightings AS (
    SELECT photo_id, accessed, max(license) AS license
    FROM (FROM photos UNION ALL BY NAME FROM harvested)
    WHERE photo_id IS NOT NULL AND accessed IS NOT NULL AND license IS NOT NULL
    GROUP BY photo_id, accessed
), marked AS (
    SELECT *, license IS DISTINCT FROM lag(license) OVER (PARTITION BY photo_id ORDER BY accessed)
        AS changed
    FROM sightings
), runs AS (
    SELECT photo_id, version, license, min(accessed) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, sum(changed::INTEGER) OVER (PARTITION BY photo_id ORDER BY accessed)::INTEGER
            AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT photo_id, version, license, valid_from, lead(valid_from) OVER in_order AS valid_to,
    sightings,
    license NOT BETWEEN 1 AND 8 AND lag(license, 1, 0) OVER in_order BETWEEN 1 AND 8 AS withdrawn
FROM runs WINDOW in_order AS (PARTITION BY photo_id ORDER BY version)
