SELECT seq, line, left(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), 255) AS query,
    count(*) OVER (PARTITION BY line) AS occurrences,
    CASE WHEN contains(line, 'http') THEN 'link'
        WHEN regexp_full_match(line, '[ \t-\r]*') THEN 'blank'
        WHEN contains(line, '}') THEN 'brace'
        WHEN contains(',`~^<>.?/_=|\:;-''', left(line, 1)) THEN 'punctuation' END AS junk
FROM log_lines WHERE kind = 'query'
