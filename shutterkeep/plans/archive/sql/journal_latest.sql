-- uses: journal_entries
SELECT *, count(*) OVER (PARTITION BY folder, file) AS entries FROM journal_entries
QUALIFY row_number() OVER (PARTITION BY folder, file ORDER BY seq DESC) = 1
