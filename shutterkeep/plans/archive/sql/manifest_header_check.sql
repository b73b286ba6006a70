-- uses: header_counts
SELECT * FROM header_counts
