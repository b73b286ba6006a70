SELECT array_to_string(parts[:depth + 2], '/') || '/' AS directory, depth::INTEGER AS depth,
    count(*) AS files, sum(size)::BIGINT AS bytes, max(mtime) AS newest_mtime
FROM (
    SELECT *, unnest(range(len(parts) - 2)) AS depth
    FROM (SELECT DISTINCT *, string_split(path, '/') AS parts FROM file_listing)
    WHERE starts_with(path, '/mirror/')
)
GROUP BY ALL
