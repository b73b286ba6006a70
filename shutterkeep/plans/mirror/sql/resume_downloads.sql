-- uses: first_photos
SELECT photo_id, downloader, started, original_url,
    row_number() OVER (PARTITION BY downloader ORDER BY started, photo_id) AS position
FROM downloads LEFT JOIN first_photos USING (photo_id) WHERE status = -1
