SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY photo_id DESC) AS position,
    (position + 499) // 500 AS page, (count(*) OVER (PARTITION BY shard_id) + 499) // 500 AS pages
FROM (
    SELECT DISTINCT
        ((ascii(lower(title[1])) - 97) * 208 + (ascii(lower(title[2])) - 97) * 8 + license)::BIGINT
            AS shard_id,
        photo_id, lower(title[:2]) AS characters, license
    FROM photos WHERE license BETWEEN 1 AND 8 AND regexp_matches(title, '^[A-Za-z]{2}')
)
