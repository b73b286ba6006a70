-- uses: first_photos, archive_lookups, licenses
WITH housed AS (
    SELECT id, photo_id, title, owner_name, url,
        CASE WHEN 'open-0001-' || photo_id IN (
            SELECT item FROM archive_lookups WHERE present OR failed
        ) THEN 'open-0001-' ELSE 'open-0002-' END || photo_id AS item,
        '/mirror/' || regexp_replace(lpad(photo_id::VARCHAR, 11, '0'), '(.)', '\1/', 'g') AS folder
    FROM first_photos JOIN licenses USING (license) WHERE license > 0
), listed AS (
    SELECT DISTINCT *, regexp_extract(path, '^(?s).*/') AS folder,
        regexp_extract(path, '[^/]*$') AS name
    FROM file_listing
)
SELECT path, photo_id, floor((id - 1) / 200)::BIGINT AS batch_id, item,
    '/' || item || '/' || name AS target, size, title, owner_name AS creator, url AS licenseurl
FROM housed h JOIN listed USING (folder)
WHERE size > 0 AND starts_with(name, photo_id || '_') AND NOT regexp_matches(name, '\.[0-9]+$')
    AND item NOT IN (SELECT item FROM archive_lookups WHERE failed)
    AND NOT EXISTS (
        FROM (SELECT item, unnest(files) AS remote FROM archive_items)
        WHERE item = h.item AND remote.filename = name AND remote.stored_at >= mtime
    )
