SELECT id, photo_id, regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS filename,
    TRY_CAST(regexp_extract(filename, '^([0-9]{1,18})(_|$)', 1) AS BIGINT) AS url_photo_id,
    coalesce(url_photo_id = photo_id, false) AS id_matches,
    contains(original_url, 'video') AS is_video
FROM photos
