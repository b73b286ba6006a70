-- uses: storable_entries
SELECT photo_id, row_number() OVER (ORDER BY seq, position) AS queue_id,
    license, original_url, owner, owner_name, title, accessed
FROM (
    SELECT * FROM storable_entries
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seq, position) = 1
)
