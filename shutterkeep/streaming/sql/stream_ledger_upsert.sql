WITH updated AS (
    SELECT photo_id, f.downloader, CASE WHEN octet_length(content) > 0 THEN 0 ELSE 1 END AS status,
        coalesce(d.started, min(fetched_at) OVER photo) AS started, count(*) OVER photo AS attempts
    FROM (SELECT DISTINCT * FROM fetched_images) f LEFT JOIN downloads d USING (photo_id)
    WHERE d.started IS NULL OR fetched_at >= d.started
    WINDOW photo AS (PARTITION BY photo_id)
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT * FROM updated
UNION ALL
SELECT *, 0 FROM downloads ANTI JOIN updated USING (photo_id)
