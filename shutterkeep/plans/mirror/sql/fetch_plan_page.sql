SELECT id, 0::BIGINT AS page_offset, original_url,
    '/fetch' || regexp_replace(printf('%010d', photo_id), '(.)', '/\1', 'g') AS directory,
    directory || '/' || regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS target
FROM photos ORDER BY id LIMIT 10000
