-- uses: credited_photos, archived_values
WITH newest AS (
    SELECT *, 'open-0001-' || photo_id AS item FROM credited_photos
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY accessed DESC, id DESC) = 1
), credits AS (
    FROM (
        SELECT item, unnest(['title', 'creator', 'licenseurl', 'description']) AS name,
            1 AS position, unnest([title, owner_name, license_url, attribution]) AS value
        FROM newest JOIN archive_lookups USING (item) WHERE present AND license BETWEEN 1 AND 8
    )
    WHERE value <> ''
), corrected AS (
    SELECT item
    FROM credits LEFT JOIN (
        SELECT item, name, list(value) AS archived FROM archived_values GROUP BY ALL
    ) USING (item, name)
    WHERE name <> 'description' AND archived IS DISTINCT FROM [value]
)
FROM (FROM credits UNION ALL FROM archived_values ANTI JOIN credits USING (item, name))
SEMI JOIN corrected USING (item)
