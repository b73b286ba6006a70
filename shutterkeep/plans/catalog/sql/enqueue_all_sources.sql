-- uses: dump_photos, harvested, storable_entries
WITH candidates AS (
    SELECT [0, line_no] AS place, 'dump' AS origin, * FROM dump_photos WHERE license IS NOT NULL
    UNION ALL BY NAME
    SELECT [priority, row_id] AS place, source AS origin, *
    FROM harvested WHERE complete AND priority IS NOT NULL
    UNION ALL BY NAME
    SELECT [5, seq, position] AS place, 'search' AS origin, * FROM storable_entries
), firsts AS (
    FROM candidates ANTI JOIN photos USING (photo_id)
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY place) = 1
)
SELECT * EXCLUDE (filepath), 'catalog' AS origin FROM photos
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM photos) + row_number() OVER (ORDER BY place), photo_id,
    license, left(original_url, 255), left(owner, 14), left(owner_name, 255), left(title, 255),
    coalesce(accessed, '2016-04-15 00:00:00+00'), uploaded_at, origin
FROM firsts
