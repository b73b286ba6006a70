SELECT part.host AS host, part.stage AS stage,
    try_strptime(part.year || ' ' || part.moment, '%Y %b %d %H:%M:%S')
        + to_hours(CASE part.zone WHEN 'PST' THEN 8 WHEN 'PDT' THEN 7 ELSE 0 END) AS failed_at
FROM (
    SELECT regexp_extract(line,
        '(?s)^[A-Za-z]{3} ([A-Z][a-z]{2} [ \d]?\d \d\d:\d\d:[0-5]\d) (PST|PDT|UTC) (\d{4}) - '
            || '([^ :]+): EXIT DUE TO ERROR: \d* - (.+)$',
        ['moment', 'zone', 'year', 'host', 'stage']) AS part
    FROM log_lines WHERE kind = 'error'
)
WHERE failed_at IS NOT NULL
