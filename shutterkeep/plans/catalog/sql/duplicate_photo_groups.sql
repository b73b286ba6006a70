WITH RECURSIVE traits AS (
    SELECT * FROM (
        SELECT 'url ' || original_url AS trait, photo_id FROM photos WHERE original_url <> ''
        UNION
        SELECT 'bytes ' || hex(content), photo_id FROM fetched_images
        WHERE octet_length(content) > 0
    )
    QUALIFY count(*) OVER (PARTITION BY trait) BETWEEN 2 AND 9
), links AS (
    SELECT DISTINCT a.photo_id AS one, b.photo_id AS other FROM traits a JOIN traits b USING (trait)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT one AS photo_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY one
