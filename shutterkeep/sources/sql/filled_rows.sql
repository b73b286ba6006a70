-- uses: named_cells, header_counts
SELECT folder, row_no, last_value(item IGNORE NULLS) OVER so_far AS item,
    last_value(collections IGNORE NULLS) OVER so_far AS collections, file
FROM (
    SELECT folder, row_no,
        any_value(value) FILTER (name = 'item' AND value <> '') AS item,
        list(value ORDER BY col_no) FILTER (name = 'collection' AND value <> '') AS collections,
        any_value(value) FILTER (name = 'file' AND value <> '') AS file
    FROM named_cells JOIN header_counts USING (folder) WHERE usable GROUP BY folder, row_no
)
WINDOW so_far AS (PARTITION BY folder ORDER BY row_no)
