-- uses: parsed_pages
SELECT task_id, seq AS last_seq, pages AS total, page + 1 AS next_page,
    (SELECT count(DISTINCT page) FROM parsed_pages
     WHERE task_id = latest.task_id AND page BETWEEN 1 AND latest.pages) AS recorded
FROM (
    SELECT * FROM parsed_pages WHERE readable
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1
) latest
