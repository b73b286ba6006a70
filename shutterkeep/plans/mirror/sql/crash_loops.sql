-- uses: error_events
WITH marked AS (
    SELECT *, coalesce(failed_at - lag(failed_at) OVER (PARTITION BY host ORDER BY failed_at)
        > INTERVAL 300 SECONDS, true) AS begins
    FROM error_events
), episodes AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY host ORDER BY failed_at) AS episode
    FROM marked
)
SELECT host, min(failed_at) AS started_at, max(failed_at) AS ended_at, count(*) AS failures,
    first(stage ORDER BY at_stage DESC, stage) AS main_stage
FROM (SELECT *, count(*) OVER (PARTITION BY host, episode, stage) AS at_stage FROM episodes)
GROUP BY host, episode HAVING failures >= 3
