SELECT *,
    photo_id IS NOT NULL AND license IS NOT NULL AND original_url IS NOT NULL
        AND owner IS NOT NULL AND owner_name IS NOT NULL AND title IS NOT NULL AS complete
FROM (
    SELECT * REPLACE (
            CASE WHEN regexp_full_match(photo_id, '[0-9]{1,18}') THEN photo_id::BIGINT END
            AS photo_id),
        list_position(['by_date', 'by_date_1', 'date_slice', 'queries'], source) AS priority
    FROM source_photos
)
