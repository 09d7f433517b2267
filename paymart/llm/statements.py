"""DuckDB SQL reference queries, used as test oracles for the corpus pipelines that have an exact expected result.

The queries compare raw words across all document pairs and windows, so they are only suitable for small tables.
"""

NEAR_DUPLICATE_LINKS_SQL = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc,
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sets AS (
    SELECT doc, doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc) GROUP BY ALL
), intersections AS (
    SELECT one.doc, other.doc AS partner, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc <> other.doc
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one.doc, one.doc_id, other.doc_id AS partner_id
    FROM intersections JOIN sets one USING (doc) JOIN sets other ON other.doc = partner
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
        AND one.doc_id IS NOT NULL AND other.doc_id IS NOT NULL
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT partner_id, reached FROM reachable JOIN links USING (doc_id) WHERE reached < partner_id
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
LEFT JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT doc, count(*) AS n_links FROM links GROUP BY ALL) USING (doc)
"""

NEAR_DUPLICATE_CLASSES_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINKS_SQL})"
)

REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, dense_rank() OVER (ORDER BY doc_id NULLS LAST) AS age,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, age, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), passages AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM words
), starts AS (
    SELECT doc, place, word, place + 49 <= n_words AND min(age) OVER (PARTITION BY ahead) < age AS repeats FROM passages
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
"""
