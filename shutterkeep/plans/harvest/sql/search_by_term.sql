-- uses: term_words
SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY photo_id DESC) AS position,
    (position + 499) // 500 AS page, (count(*) OVER (PARTITION BY task_id) + 499) // 500 AS pages
FROM (
    SELECT DISTINCT task_id, photo_id
    FROM (SELECT task_id, len(words) AS wanted, unnest(words) AS word FROM term_words)
    JOIN (
        SELECT id, photo_id,
            unnest(list_distinct(regexp_extract_all(lower(title), '[^ \t-\r]+'))) AS word
        FROM photos WHERE license BETWEEN 1 AND 8
    ) USING (word)
    GROUP BY task_id, wanted, id, photo_id HAVING count(*) = wanted
)
