SELECT seq, photo_id, size, format, sharers,
    CASE WHEN sharers = 0 THEN 'failed'
        WHEN format IS NULL THEN 'not_image'
        WHEN NOT ends_with(bytes,
            CASE format WHEN 'jpg' THEN 'FFD9' WHEN 'png' THEN '49454E44AE426082' ELSE '3B' END)
            THEN 'truncated'
        WHEN sharers >= 10 THEN 'placeholder' ELSE 'ok' END AS verdict
FROM (
    SELECT DISTINCT seq, photo_id, octet_length(content) AS size, hex(content) AS bytes,
        CASE WHEN bytes LIKE 'FFD8FF%' THEN 'jpg' WHEN bytes LIKE '89504E470D0A1A0A%' THEN 'png'
            WHEN bytes LIKE '47494638%' THEN 'gif' END AS format,
        count(DISTINCT photo_id) FILTER (size > 0) OVER (PARTITION BY content) AS sharers
    FROM fetched_images
)
