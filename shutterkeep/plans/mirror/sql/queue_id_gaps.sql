SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_ids,
    greatest((next_id - 1) // 200 - (id + 199) // 200, 0) AS empty_batches
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM photos)
WHERE next_id - id > 1
