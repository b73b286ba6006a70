-- uses: filled_rows
SELECT * FROM filled_rows WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, item ORDER BY row_no DESC) = 1
