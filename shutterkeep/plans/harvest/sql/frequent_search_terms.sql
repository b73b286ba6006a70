-- uses: logged_searches
SELECT lower(query) AS term, count(*) AS searches FROM logged_searches WHERE junk IS NULL
GROUP BY term QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
