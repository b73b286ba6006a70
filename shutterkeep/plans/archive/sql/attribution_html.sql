-- uses: credited_photos
SELECT id, 'https://photos.example.com/photos/' || owner || '/' || photo_id AS page_url,
    'https://photos.example.com/photo?id=' || photo_id AS short_url, license_url, attribution
FROM credited_photos
