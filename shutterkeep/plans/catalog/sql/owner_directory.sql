SELECT owner, last(owner_name ORDER BY accessed, id) AS owner_name,
    count(DISTINCT p.owner_name) AS names, count(DISTINCT photo_id) AS photos,
    count(DISTINCT photo_id) FILTER (license BETWEEN 1 AND 8) AS licensed_photos,
    (SELECT license FROM photos WHERE owner = p.owner
     GROUP BY license ORDER BY count(DISTINCT photo_id) DESC, license LIMIT 1) AS main_license,
    min(uploaded_at) FILTER (uploaded_at > 0) AS first_upload,
    max(uploaded_at) FILTER (uploaded_at > 0) AS last_upload
FROM photos p GROUP BY owner
