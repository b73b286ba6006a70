-- uses: storable_entries
WITH RECURSIVE members AS (
    SELECT DISTINCT task_id, photo_id FROM storable_entries WHERE kind = 'term'
), picks AS (
    SELECT 0 AS pick, []::BIGINT[] AS chosen, 0::BIGINT AS new_photos, 0::BIGINT AS covered
    UNION ALL
    SELECT pick + 1, list_append(chosen, best.task_id), best.gain, covered + best.gain
    FROM (
        SELECT *, (
            SELECT {task_id: task_id, gain: count(*)} FROM members
            WHERE photo_id NOT IN (
                SELECT photo_id FROM members WHERE list_contains(chosen, task_id))
            GROUP BY task_id ORDER BY count(*) DESC, task_id LIMIT 1
        ) AS best
        FROM picks WHERE pick < 20
    )
    WHERE best IS NOT NULL
)
SELECT pick, task_id, query, new_photos, covered
FROM picks JOIN search_tasks ON task_id = chosen[-1]
