-- uses: done_slices
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS seconds
FROM (
    SELECT gap_start, least(1455407999,
        (SELECT min(start_date) - 1 FROM done_slices
         WHERE start_date > gap_start AND start_date <= end_date)) AS gap_end
    FROM (
        SELECT 1398683777::BIGINT AS gap_start
        UNION
        SELECT end_date + 1 FROM done_slices
        WHERE start_date <= end_date AND end_date BETWEEN 1398683777 AND 1455407998
    )
    ANTI JOIN done_slices ON gap_start BETWEEN start_date AND end_date
)
