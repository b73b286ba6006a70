SELECT log.id AS log_id, p.id, ids_offset AS start_offset,
    row_number() OVER (PARTITION BY log.id ORDER BY p.id)::INTEGER AS position, photo_id,
    original_url, row_number() OVER (PARTITION BY p.id ORDER BY log.id) AS delivery_no
FROM vend_offsets log JOIN photos p ON p.id >= ids_offset AND p.id < ids_offset::HUGEINT + 200
