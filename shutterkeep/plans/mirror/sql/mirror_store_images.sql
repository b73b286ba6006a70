SELECT '/mirror/' || regexp_replace(lpad(number::VARCHAR, 11, '0'), '(.)', '\1/', 'g') || filename
        AS path,
    filename, octet_length(content) AS size, md5(content) AS md5
FROM (
    SELECT *, regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS filename,
        TRY_CAST(regexp_extract(filename, '^([0-9]{1,18})(_|$)', 1) AS BIGINT) AS number
    FROM fetched_images
)
WHERE size > 0 AND NOT contains(original_url, 'video') AND number IS NOT NULL
    AND strlen(filename) <= 255
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
