-- uses: harvested
SELECT row_number() OVER (ORDER BY priority, row_id) AS id,
    photo_id, license, original_url, owner, owner_name, title, source
FROM (
    SELECT * FROM harvested WHERE complete AND priority > 0
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY priority, row_id) = 1
)
