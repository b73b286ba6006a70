-- uses: first_photos
SELECT photo_id, rebuilt_url,
    regexp_extract(regexp_extract(rebuilt_url, '^[^?#]*'), '[^/]*$')
        = regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS confirmed
FROM (
    SELECT f[1]::BIGINT AS photo_id,
        directory || photo_id || '_' || f[21] || '_o.' || f[22] AS rebuilt_url
    FROM (
        SELECT line_no, string_split(line, chr(9)) AS f,
            regexp_extract(f[15], '^[^?#]*/') AS directory
        FROM dump_lines
    )
    WHERE len(f) = 23 AND regexp_full_match(f[1], '[0-9]{1,18}') AND f[23] <> '1'
        AND '' NOT IN (directory, f[21], f[22])
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY line_no) = 1
)
LEFT JOIN first_photos USING (photo_id)
