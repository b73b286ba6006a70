-- uses: licenses
SELECT line_no, dump_file, f[1]::BIGINT AS photo_id, license, f[15] AS original_url, f[2] AS owner,
    decoded[1] AS owner_name, decoded[2] AS title,
    CASE WHEN regexp_full_match(f[5], '[0-9]{1,18}') THEN f[5]::BIGINT END AS uploaded_at,
    f[23] = '1' AS is_video
FROM (
    SELECT *, string_split(line, chr(9)) AS f,
        list_transform([f[3], f[7]], lambda text:
            CASE WHEN regexp_full_match(text, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN url_decode(replace(text, '+', ' ')) ELSE text END) AS decoded
    FROM dump_lines
) LEFT JOIN licenses ON url = f[17] AND license > 0
WHERE len(f) = 23 AND regexp_full_match(f[1], '[0-9]{1,18}')
