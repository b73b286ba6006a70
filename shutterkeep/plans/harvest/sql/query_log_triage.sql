-- uses: logged_searches
SELECT seq, occurrences,
    coalesce(junk, CASE WHEN occurrences > 1 THEN 'repeated' ELSE 'kept' END) AS verdict
FROM logged_searches
