-- uses: expected_files
SELECT id, photo_id, expected_path,
    CASE WHEN expected_path IS NULL THEN 'no_path' WHEN size IS NULL THEN 'missing'
        WHEN size = 0 THEN 'empty' ELSE 'present' END AS state,
    size
FROM expected_files
