-- uses: error_events
SELECT host, window_start, count(*) AS failures, max(failed_at) AS last_at
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTES, failed_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM error_events
)
GROUP BY host, window_start HAVING failures >= 3
