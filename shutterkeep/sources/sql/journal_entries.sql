SELECT folder, decoded[1] AS file, f[2]::BIGINT AS mtime, f[3] AS item, decoded[2] AS filename, seq
FROM (
    SELECT *, regexp_extract_all(line[3:], '[^ \t-\r]+') AS f,
        list_transform([f[1], f[4]], lambda text:
            CASE WHEN regexp_full_match(text, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN url_decode(text) ELSE text END) AS decoded
    FROM log_lines WHERE kind = 'journal' AND starts_with(line, 'U ')
)
WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]{1,18}')
