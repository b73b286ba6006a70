SELECT DISTINCT path, size, mtime,
    regexp_extract(path, '[^/]*$') AS name,
    TRY_CAST(regexp_extract(name, '^([0-9]{1,18})(_|$)', 1) AS BIGINT) AS number,
    '/mirror/' || regexp_replace(lpad(number::VARCHAR, 11, '0'), '(.)', '\1/', 'g') || name
        AS mirror_path
FROM file_listing
