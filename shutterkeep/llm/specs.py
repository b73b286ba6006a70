"""Reference implementations of selected corpus queries in plain DuckDB SQL."""

NEAREST_EMBEDDINGS = """
WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT probe.vec_id AS query_id, other.vec_id,
        list_inner_product(probe.components, other.components)::BIGINT AS score
    FROM scaled probe JOIN scaled other ON probe.vec_id <> other.vec_id
    WHERE probe.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
), boilerplate AS (
    SELECT source, trimmed, true AS dropped
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY ALL) USING (source)
    WHERE trimmed <> '' GROUP BY source, trimmed, pages
    HAVING count(DISTINCT doc_id) >= 5 AND 50 * count(DISTINCT doc_id) > pages
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, trimmed) GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded
    )
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
