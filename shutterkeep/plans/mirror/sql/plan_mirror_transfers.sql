SELECT part, min(path) AS first_path, max(path) AS last_path, count(*) AS files,
    sum(size)::BIGINT AS bytes
FROM (
    SELECT *, (sum(size) OVER (ORDER BY path) - size)::BIGINT // 1000000000 AS part
    FROM (SELECT DISTINCT * FROM file_listing) WHERE starts_with(path, '/mirror/')
)
GROUP BY part
