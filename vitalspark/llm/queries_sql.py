"""Brute-force reference implementations of the corpus reports in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

# `docs` has one row per document; `places` has one per word, with up to ten words starting there.
_WORD_POSITIONS_CTE = """
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {words} AS w, len(w) AS n_words FROM documents
),
places AS MATERIALIZED (
    SELECT row_id, start, list(word) OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT row_id, unnest(range(n_words)) AS start, unnest(w) AS word FROM docs)
)
"""

BASE_LICENSE_PHRASES = f"""
WITH {_WORD_POSITIONS_CTE.format(words=_WORDS_SQL)},
found AS (
    SELECT row_id, start,
           CASE WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN ahead[:3] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN ahead[:3] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN found USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_WORD_POSITIONS_CTE.format(words=_WORDS_SQL)},
windows AS MATERIALIZED (
    SELECT item, least(len(w), 10) AS n,
           unnest([w[i + 1 : i + 10] for i in range(greatest(len(w) - 9, 1))]) AS words
    FROM (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w FROM benchmark) WHERE len(w) > 0
),
hits AS (
    SELECT row_id, item, unnest(range(start, start + n)) AS hit
    FROM (SELECT row_id, start, n, ahead[:n] AS words FROM places, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (n, words)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE {_WORD_POSITIONS_CTE.format(words=_WHITESPACE_TOKENS_SQL)},
postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n
    FROM (SELECT DISTINCT row_id, ahead[:5] AS shingle
          FROM places WHERE len(ahead) >= 5 OR start = 0)
),
links AS MATERIALIZED (
    SELECT a.row_id AS here, b.row_id AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(row_id, other_id) AS (
    SELECT row_id, doc_id FROM docs
    UNION
    SELECT there, other_id FROM reached JOIN links ON here = row_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other_id) AS component_id
FROM docs JOIN reached USING (row_id)
LEFT JOIN (SELECT DISTINCT row_id, n FROM postings) USING (row_id)
GROUP BY row_id, doc_id, n
"""
