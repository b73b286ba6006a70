-- Holds for a queue that arrives at once; otherwise a batch may take more than one list.
SELECT id, (id + 199) // 200 - 1 AS batch_id,
    row_number() OVER (PARTITION BY batch_id ORDER BY id)::INTEGER AS position,
    original_url, 1 AS list_no
FROM photos WHERE NOT contains(original_url, 'video')
