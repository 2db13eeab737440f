"""Equivalent DuckDB queries for the reports that can be expressed in SQL."""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_id, doc_id, place, string_agg(word, ' ') OVER next_words AS passage
    FROM words
    WINDOW next_words AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER next_words = 50
),
repeats AS (SELECT row_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
covered AS (SELECT row_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""
