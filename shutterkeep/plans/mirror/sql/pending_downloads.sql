-- uses: first_photos
SELECT photo_id, id, original_url FROM first_photos ANTI JOIN downloads USING (photo_id)
