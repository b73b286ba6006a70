-- uses: numbered_files
SELECT stored.path, stored.size, stored.mirror_path AS target,
    CASE WHEN target IS NULL THEN 'skip'
        WHEN there.size = stored.size THEN 'already_there'
        WHEN there.size IS NOT NULL
            OR row_number() OVER (PARTITION BY target ORDER BY stored.path) > 1 THEN 'conflict'
        ELSE 'move' END AS action
FROM numbered_files stored LEFT JOIN numbered_files there ON there.path = stored.mirror_path
WHERE starts_with(stored.path, '/store/')
