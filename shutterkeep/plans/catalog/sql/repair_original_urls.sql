SELECT id, photo_id, regexp_replace(original_url, '(_o)?\.jpg$', '_o.jpg') AS repaired_url,
    repaired_url <> original_url AS changed
FROM photos
