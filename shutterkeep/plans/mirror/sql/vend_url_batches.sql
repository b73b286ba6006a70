SELECT id, (id - start) // 200 AS batch_id, start + 200 * batch_id AS start_offset,
    start_offset + 200 AS end_offset,
    row_number() OVER (PARTITION BY batch_id ORDER BY id)::INTEGER AS position, original_url
FROM (
    SELECT *, (SELECT coalesce(arg_max(ids_offset, id), 1) FROM vend_offsets) AS start FROM photos
)
WHERE id >= start
