-- uses: licenses, archived_values
SELECT photo_id, name, catalog_value, coalesce(joined, '') AS archived_value
FROM (
    SELECT photo_id, item, unnest(['title', 'creator', 'licenseurl']) AS name,
        unnest([title, owner_name, coalesce(url, '')]) AS catalog_value
    FROM (
        SELECT *, 'open-0001-' || photo_id AS item FROM photos
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY accessed DESC, id DESC) = 1
    )
    JOIN archive_lookups USING (item) LEFT JOIN licenses USING (license)
    WHERE present
)
LEFT JOIN (
    SELECT item, name, string_agg(value, ';' ORDER BY position) AS joined
    FROM archived_values GROUP BY item, name
) USING (item, name)
WHERE catalog_value <> archived_value
