SELECT * FROM photos QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY id) = 1
