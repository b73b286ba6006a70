SELECT shard_id, characters, license, worker, coalesce(page_total, 0) AS page_total,
    coalesce(page_current, 1) AS page_current, task_id IS NULL AS is_new
FROM (
    SELECT n + 1 AS shard_id,
        chr((97 + n // 208)::INTEGER) || chr((97 + n // 8 % 26)::INTEGER) AS characters,
        (n % 8 + 1)::INTEGER AS license
    FROM range(5408) grid(n)
) LEFT JOIN (
    SELECT * FROM search_tasks WHERE kind = 'prefix'
    QUALIFY row_number() OVER (PARTITION BY characters, license ORDER BY task_id) = 1
) USING (characters, license)
