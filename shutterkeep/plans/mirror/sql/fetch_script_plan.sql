SELECT id, (row_number() OVER (ORDER BY id) - 1) // 10000 * 10000 AS page_offset, original_url,
    '/fetch' || regexp_replace(printf('%010d', photo_id), '(.)', '/\1', 'g') AS directory,
    directory || '/' || regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS target
FROM photos
