-- uses: harvested, licenses
SELECT photo_id, id, (id - 1) // 200 AS batch_id, 'open-0002-' || photo_id AS item,
    'img/' || regexp_extract(regexp_extract(original_url, '^[^?#]*'), '[^/]*$') AS file,
    title, owner_name AS creator,
    '<span property="dct:title" rel="dct:type">' || escaped[1]
        || '</span> by <a href="https://photos.example.com/photos/' || escaped[2] || '/' || photo_id
        || '" property="cc:attributionName" rel="cc:attributionURL">' || escaped[3] || '</a> '
        || clause || '.' AS description,
    strftime(make_timestamp(epoch_us(accessed)), '%Y-%m-%d %H:%M:%S') AS date,
    url AS licenseurl, original_url
FROM (
    SELECT *, row_number() OVER (ORDER BY priority, row_id) AS id,
        list_transform([title, owner, owner_name], lambda text: text.replace('&', '&amp;')
            .replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')) AS escaped
    FROM (
        SELECT * FROM harvested WHERE complete AND priority > 0 AND license BETWEEN 1 AND 8
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY priority, row_id) = 1
    )
)
JOIN licenses USING (license) ANTI JOIN downloads USING (photo_id)
WHERE NOT contains(original_url, 'video')
