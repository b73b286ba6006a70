-- uses: first_photos, numbered_files, archive_lookups
SELECT license, count(*) AS photos, count(*) FILTER (status = 0) AS downloaded,
    count(*) FILTER (status > 0) AS failed, count(*) FILTER (in_mirror) AS mirrored,
    count(*) FILTER (in_archive) AS archived,
    count(*) FILTER (status IS DISTINCT FROM 0 AND NOT in_mirror AND NOT in_archive) AS unsaved
FROM (
    SELECT license, status,
        photo_id IN (
            SELECT number FROM numbered_files
            WHERE size > 0 AND path = mirror_path AND starts_with(name, number || '_')
        ) AS in_mirror,
        'open-0001-' || photo_id IN (SELECT item FROM archive_lookups WHERE present) AS in_archive
    FROM first_photos LEFT JOIN downloads USING (photo_id)
)
GROUP BY license
