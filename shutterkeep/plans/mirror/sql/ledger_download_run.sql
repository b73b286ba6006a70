-- uses: first_photos
WITH results AS (
    SELECT photo_id, coalesce(d.downloader, f.downloader) AS downloader,
        coalesce(started, fetched_at) AS started,
        regexp_extract(regexp_extract(p.original_url, '^[^?#]*'), '[^/]*$') AS name,
        CASE WHEN coalesce(octet_length(content), 0) = 0 THEN 1
            WHEN name IN ('', '.', '..') OR strlen(name) > 255 THEN 2 ELSE 0 END AS outcome
    FROM first_photos p LEFT JOIN downloads d USING (photo_id)
    JOIN fetched_images f USING (photo_id)
    WHERE coalesce(status, -1) = -1
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq DESC) = 1
)
SELECT photo_id, downloader, outcome AS status, started,
    CASE WHEN outcome = 0 THEN
        '/store/' || regexp_replace(printf('%010d', photo_id), '(.)', '\1/', 'g') || name
    END AS filepath
FROM results
UNION ALL
SELECT *, NULL FROM downloads ANTI JOIN results USING (photo_id)
