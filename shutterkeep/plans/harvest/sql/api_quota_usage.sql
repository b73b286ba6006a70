SELECT worker, strftime(make_timestamp(called), '%Y-%m-%d') AS day, count(*) AS calls,
    count(*) FILTER (pause < 1001000) AS too_fast, max(in_hour) AS peak_hour,
    peak_hour > 3600 AS over_quota
FROM (
    SELECT *, called - lag(called) OVER (PARTITION BY worker ORDER BY called, seq) AS pause,
        count(*) OVER (PARTITION BY worker ORDER BY called RANGE 3599999999 PRECEDING) AS in_hour
    FROM (SELECT DISTINCT seq, worker, epoch_us(fetched_at) AS called FROM search_pages)
)
GROUP BY worker, day
