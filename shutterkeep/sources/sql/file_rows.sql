-- uses: filled_rows, journal_entries
SELECT r.folder, row_no, r.item, r.file, r.path, r.filename, size, l.mtime,
    coalesce(j.item = r.item AND j.filename = r.filename AND j.mtime >= l.mtime, false) AS unchanged
FROM (
    SELECT *, regexp_extract(file, '[^/]*$') AS filename,
        CASE WHEN starts_with(file, '/') THEN file ELSE folder || '/' || file END AS raw,
        CASE WHEN starts_with(raw, '/') THEN '/' ELSE '' END || coalesce(array_to_string(
            list_filter(string_split(raw, '/'), lambda part: part NOT IN ('', '.')), '/'), '')
            AS path
    FROM filled_rows WHERE item IS NOT NULL AND file IS NOT NULL
) r
LEFT JOIN (SELECT DISTINCT * FROM file_listing) l USING (path)
LEFT JOIN (
    SELECT * FROM journal_entries
    QUALIFY row_number() OVER (PARTITION BY folder, file ORDER BY seq DESC) = 1
) j USING (folder, file)
