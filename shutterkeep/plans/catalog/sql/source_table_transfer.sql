SELECT row_number() OVER (ORDER BY row_id) AS id,
    array_to_string(list_transform(
        [photo_id, license::VARCHAR, original_url, owner, owner_name, title],
        lambda text: coalesce(text.replace('\', '\\').replace(chr(9), '\t')
            .replace(chr(10), '\n').replace(chr(13), '\r'), '\N')), chr(9)) AS line,
    photo_id, license, original_url, owner, owner_name, title,
    TIMESTAMPTZ '2016-04-15 00:00:00+00' AS accessed, NULL::VARCHAR AS filepath
FROM source_photos WHERE source = 'by_date_1'
