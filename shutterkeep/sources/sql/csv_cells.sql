SELECT folder, row_no::INTEGER AS row_no,
    row_number() OVER (PARTITION BY folder, row_no ORDER BY place)::INTEGER AS col_no,
    regexp_replace(replace(part.quoted, '""', '"'), '\r\n|\r|\n', ' ', 'g') || part.plain AS value
FROM (
    SELECT *, count(*) FILTER (part.ending <> ',') OVER (
        PARTITION BY folder ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS row_no
    FROM (
        SELECT folder, generate_subscripts(tokens, 1) AS place,
            regexp_extract(unnest(tokens), '^(?:"((?:[^"]|"")*)"?)?([^,\r\n]*)([,\r\n]*)',
                ['quoted', 'plain', 'ending']) AS part
        FROM (
            SELECT folder,
                regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,|\r\n|\r|\n|$)')
                    AS tokens
            FROM manifests WHERE kind = 'metadata'
        )
    )
)
