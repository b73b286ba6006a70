-- uses: licenses
SELECT *, url AS license_url,
    '<span property="dct:title" rel="dct:type">' || escaped[1]
        || '</span> by <a href="https://photos.example.com/photos/' || escaped[2] || '/' || photo_id
        || '" property="cc:attributionName" rel="cc:attributionURL">' || escaped[3] || '</a> '
        || clause || '.' AS attribution
FROM (
    SELECT *, list_transform([title, owner, owner_name], lambda text:
        text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
    ) AS escaped
    FROM photos
) LEFT JOIN licenses USING (license)
