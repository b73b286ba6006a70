-- uses: harvested
SELECT row_id, photo_id, license, left(original_url, 255) AS original_url, left(owner, 14) AS owner,
    left(owner_name, 255) AS owner_name, left(title, 255) AS title,
    coalesce(accessed, TIMESTAMPTZ '2016-04-15 00:00:00+00') AS accessed,
    coalesce(len(h.owner) > 14
        OR greatest(len(h.original_url), len(h.owner_name), len(h.title)) > 255, false) AS was_cut,
    CASE WHEN photo_id IS NULL THEN 'bad_id'
        WHEN original_url IS NULL THEN 'no_url'
        WHEN NOT complete THEN 'missing_value'
        WHEN license NOT BETWEEN 1 AND 8 THEN 'unlicensed'
        ELSE 'ok' END AS verdict
FROM harvested h
