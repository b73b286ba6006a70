-- uses: page_entries
SELECT * EXCLUDE (accessed) FROM page_entries
