-- uses: harvested
SELECT row_number() OVER (ORDER BY priority, row_id) AS id,
    source, photo_id, license, original_url, owner, owner_name, title,
    row_number() OVER (PARTITION BY photo_id ORDER BY priority, row_id) AS copy_no
FROM harvested WHERE complete AND priority > 0
