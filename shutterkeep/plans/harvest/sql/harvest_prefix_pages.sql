-- uses: storable_entries
SELECT id, photo_id, license, original_url, owner, owner_name, title, accessed, false AS is_new
FROM photos
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM photos) + row_number() OVER (ORDER BY seq, position),
    photo_id, license, original_url, owner, owner_name, title, accessed, true
FROM (
    SELECT * FROM storable_entries ANTI JOIN photos USING (photo_id) WHERE kind = 'prefix'
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq, position) = 1
)
