SELECT id, (id + 199) // 200 - 1 AS batch_id, 'open-0002-' || photo_id AS item,
    '/' || item || '/' || name AS target, content_length, false AS derive
FROM (
    SELECT *, regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS name FROM photos
)
JOIN (
    SELECT original_url, arg_max(octet_length(content), seq) AS content_length
    FROM fetched_images WHERE octet_length(content) > 0 GROUP BY original_url
) USING (original_url)
WHERE NOT contains(concat_ws(' ', original_url, title, owner, owner_name), 'video')
    AND name NOT IN ('', '.', '..') AND strlen(name) <= 255
