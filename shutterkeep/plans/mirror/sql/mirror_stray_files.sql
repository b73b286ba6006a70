-- uses: numbered_files
SELECT path, size, reason, CASE WHEN reason = 'misplaced' THEN mirror_path END AS proper_path
FROM (
    SELECT *,
        CASE WHEN number IS NULL THEN 'not_a_photo' WHEN path <> mirror_path THEN 'misplaced'
            WHEN number NOT IN (SELECT photo_id FROM photos) THEN 'not_in_catalog' END AS reason
    FROM numbered_files WHERE starts_with(path, '/mirror/')
)
WHERE reason IS NOT NULL
