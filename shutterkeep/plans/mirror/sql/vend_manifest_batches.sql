-- uses: credited_photos
SELECT id, (id - start) // 200 AS batch_id, 'open-0002-' || photo_id AS item,
    'img/' || regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS file,
    'image' AS mediatype, 'open-0002' AS collection, title, owner_name AS creator, '' AS language,
    attribution AS description, 'Open Picture Trust' AS contributor,
    strftime(make_timestamp(epoch_us(accessed)), '%Y-%m-%d %H:%M:%S') AS date,
    license_url AS licenseurl, original_url
FROM (
    SELECT *, (SELECT coalesce(arg_max(ids_offset, id), 1) FROM vend_offsets) AS start
    FROM credited_photos
)
WHERE id >= start
