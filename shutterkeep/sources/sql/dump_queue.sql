SELECT row_number() OVER (ORDER BY line_no) AS id, photo_id, original_url
FROM (
    SELECT line_no, f[1]::BIGINT AS photo_id, f[15] AS original_url
    FROM (
        SELECT line_no, string_split(regexp_replace(line, '  +', chr(9), 'g'), chr(9)) AS f
        FROM dump_lines
    )
    WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND f[15] <> ''
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY line_no) = 1
)
