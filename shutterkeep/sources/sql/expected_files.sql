SELECT id, photo_id, original_url, expected_path, size
FROM (
    SELECT *,
        regexp_replace(regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$'),
            '(_o)?\.jpg$', '_o.jpg') AS name,
        TRY_CAST(regexp_extract(name, '^([0-9]{1,18})(_|$)', 1) AS BIGINT) AS number,
        '/mirror/' || regexp_replace(lpad(number::VARCHAR, 11, '0'), '(.)', '\1/', 'g') || name
            AS expected_path
    FROM photos
) LEFT JOIN (SELECT DISTINCT * FROM file_listing) ON path = expected_path
