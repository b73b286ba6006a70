-- uses: item_values
SELECT * FROM item_values
