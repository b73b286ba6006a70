SELECT id, start_offset, row_number() OVER (ORDER BY id)::INTEGER AS position, photo_id, original_url
FROM (
    SELECT *, (SELECT coalesce(arg_max(ids_offset, id), 1) FROM vend_offsets) AS start_offset
    FROM photos
)
WHERE id >= start_offset AND id < start_offset + 200
