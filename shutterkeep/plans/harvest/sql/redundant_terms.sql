-- uses: term_words
SELECT narrow.task_id, broad.task_id AS covered_by,
    len(broad.words) = len(narrow.words) AS same_words
FROM (SELECT *, unnest(words) AS word FROM term_words) narrow
JOIN term_words broad ON broad.words[1] = narrow.word AND list_has_all(narrow.words, broad.words)
WHERE len(broad.words) < len(narrow.words) OR broad.task_id < narrow.task_id
QUALIFY row_number() OVER (PARTITION BY narrow.task_id ORDER BY len(broad.words), broad.task_id) = 1
