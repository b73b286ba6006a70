-- uses: dump_photos, first_photos
SELECT dump_file, count(*) AS repairable, count(harvested) AS comparable,
    count(*) FILTER (name[:-5] || '_o.jpg' = harvested) AS confirmed,
    confirmed / nullif(comparable, 0) AS confirmed_share
FROM (
    SELECT dump_file,
        regexp_extract(regexp_extract(d.original_url, '^[^?#]*'), '[^/]*$') AS name,
        regexp_extract(regexp_extract(p.original_url, '^[^?#]*'), '[^/]*$') AS harvested
    FROM dump_photos d LEFT JOIN first_photos p USING (photo_id)
)
WHERE ends_with(name, '.jpg') AND NOT ends_with(name, '_o.jpg')
GROUP BY dump_file
