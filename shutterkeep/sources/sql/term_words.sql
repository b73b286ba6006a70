SELECT task_id, list_distinct(regexp_extract_all(lower(query), '[^ \t-\r]+')) AS words
FROM search_tasks WHERE kind = 'term' AND len(words) > 0
