SELECT *,
    (SELECT count(*) FROM photos p WHERE p.id >= range_start AND p.id < range_end) AS queue_rows
FROM (
    SELECT *,
        CASE WHEN ids_offset = previous_offset THEN 'repeat'
            WHEN ids_offset < previous_offset THEN 'rewind'
            WHEN ids_offset - previous_offset > 200 THEN 'skip' ELSE 'overlap' END AS event,
        CASE WHEN event = 'rewind' THEN ids_offset
            ELSE least(previous_offset, ids_offset - 200) END AS range_start,
        CASE WHEN event = 'rewind' THEN previous_offset
            ELSE greatest(previous_offset, ids_offset - 200) END AS range_end
    FROM (SELECT *, lag(ids_offset) OVER (ORDER BY id) AS previous_offset FROM vend_offsets)
    WHERE ids_offset - previous_offset <> 200
)
