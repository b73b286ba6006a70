SELECT dump_file, count(*) AS lines,
    count(*) FILTER (plain = imported) AS agreeing,
    count(*) FILTER (plain <> imported) AS shifted,
    count(*) FILTER (plain IS NOT NULL AND imported IS NULL) AS lost,
    count(*) FILTER (plain IS NULL AND imported IS NOT NULL) AS rescued,
    count(*) FILTER (plain IS NULL AND imported IS NULL) AS unusable
FROM (
    SELECT dump_file, nullif(split_part(line, chr(9), 15), '') AS plain,
        nullif(split_part(regexp_replace(line, '  +', chr(9), 'g'), chr(9), 15), '') AS imported
    FROM dump_lines
)
GROUP BY dump_file
