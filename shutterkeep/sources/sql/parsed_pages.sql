SELECT seq, task_id, fetched_at, entries, readable,
    CASE WHEN readable THEN page::INTEGER END AS page,
    CASE WHEN readable THEN pages::INTEGER END AS pages
FROM (
    SELECT *, doc ->> '$.photos.page' AS page, doc ->> '$.photos.pages' AS pages,
        json_extract(doc, '$.photos.photo[*]') AS entries,
        coalesce(regexp_full_match(page, '[0-9]{1,9}') AND regexp_full_match(pages, '[0-9]{1,9}')
            AND json_type(doc, '$.photos.photo') = 'ARRAY'
            AND list_filter(entries, lambda entry:
                json_type(entry) IS DISTINCT FROM 'OBJECT') = [], false) AS readable
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM search_pages)
)
