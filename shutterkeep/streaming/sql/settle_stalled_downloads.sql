SELECT d.photo_id, d.downloader, started, min(fetched_at) AS answered_at,
    answered_at IS NULL AS stalled
FROM downloads d
LEFT JOIN fetched_images f ON f.photo_id = d.photo_id AND f.downloader = d.downloader
    AND epoch_us(fetched_at) - epoch_us(started) BETWEEN 0 AND 600000000
WHERE status = -1 GROUP BY d.photo_id, d.downloader, started
