-- uses: journal_entries
SELECT item, filename, journal_mtime, folders, stored_at,
    CASE WHEN has_list IS NULL THEN 'no_item' WHEN NOT has_list THEN 'unknown'
        WHEN copies IS NULL THEN 'no_file' WHEN stored_at IS NULL THEN 'undated'
        WHEN stored_at < journal_mtime THEN 'stale' ELSE 'confirmed' END AS state
FROM (
    SELECT item, filename, max(mtime) AS journal_mtime, count(DISTINCT folder) AS folders
    FROM journal_entries GROUP BY item, filename
)
LEFT JOIN (SELECT item, files IS NOT NULL AS has_list FROM archive_items) USING (item)
LEFT JOIN (
    SELECT item, remote.filename AS filename, max(remote.stored_at) AS stored_at, count(*) AS copies
    FROM (SELECT item, unnest(files) AS remote FROM archive_items) GROUP BY ALL
) USING (item, filename)
