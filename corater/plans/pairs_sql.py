"""Reference SQL for the queries in `pairs`."""

from corater.plans.inputs_sql import KNOWN_PAIRS_CTE, SIMILARITY_CTES, lsh_ctes

CANONICAL_PAIRS = """
SELECT least(a, b) AS item_a, greatest(a, b) AS item_b,
       least(a::VARCHAR, b::VARCHAR) AS text_a, greatest(a::VARCHAR, b::VARCHAR) AS text_b,
       count(*) AS n_rows, count(*) FILTER (a > b) AS n_reversed
FROM known_pairs listed(a, b) WHERE a <> b GROUP BY ALL"""

SCORE_KNOWN_PAIRS = f"""
WITH {SIMILARITY_CTES}, {KNOWN_PAIRS_CTE},
counted AS (SELECT item_a, item_b, coalesce(n_shared, 0) AS k FROM known LEFT JOIN shared USING (item_a, item_b))
SELECT item_a, item_b, coalesce(a.size, 0) AS n_a, coalesce(b.size, 0) AS n_b, k AS n_shared,
       k / (a.size + b.size - k) AS jaccard, k / sqrt(a.size * b.size) AS cosine
FROM counted LEFT JOIN sizes a ON a.item_id = item_a LEFT JOIN sizes b ON b.item_id = item_b"""

ATTACH_SETS = f"""
WITH {SIMILARITY_CTES}, sized AS ({SCORE_KNOWN_PAIRS})
SELECT item_a, item_b, small.user_id, large.user_id IS NOT NULL AS in_both
FROM sized JOIN cells small ON small.item_id = if(n_a <= n_b, item_a, item_b)
LEFT JOIN cells large ON large.item_id = if(n_a <= n_b, item_b, item_a) AND large.user_id = small.user_id"""

JACCARD_SCORES = (
    f"SELECT item_a, item_b, jaccard AS similarity FROM ({SCORE_KNOWN_PAIRS})"
)

COSINE_SCORES = (
    f"SELECT item_a, item_b, cosine AS similarity FROM ({SCORE_KNOWN_PAIRS})"
)

FILTER_BY_SIMILARITY = f"{JACCARD_SCORES} WHERE jaccard >= 0.5"

SORT_PAIRS = f"""
SELECT least(a::VARCHAR, b::VARCHAR)::BIGINT AS item_a, greatest(a::VARCHAR, b::VARCHAR)::BIGINT AS item_b, similarity
FROM ({FILTER_BY_SIMILARITY}) confirmed(a, b, similarity) ORDER BY item_a, item_b"""

PREVIEW_PAIRS = f"{SORT_PAIRS} LIMIT 3"

WRITE_PAIRS = f"SELECT row_number() OVER (ORDER BY item_a, item_b) AS line_no, * FROM ({SORT_PAIRS})"

MATCHED_PAIRS = f"""
WITH {SIMILARITY_CTES}, {lsh_ctes(5)}, {KNOWN_PAIRS_CTE},
found AS (SELECT item_a, item_b FROM scores JOIN candidates USING (item_a, item_b) WHERE jaccard >= 0.5)
SELECT item_a, item_b,
       CASE WHEN known.item_a IS NULL THEN 'found_only' WHEN found.item_a IS NULL THEN 'known_only'
            ELSE 'matched' END AS status
FROM found FULL JOIN known USING (item_a, item_b)"""

PAIR_PRECISION_RECALL = f"""
WITH {SIMILARITY_CTES}, {lsh_ctes(3)}, {KNOWN_PAIRS_CTE},
found AS (SELECT item_a, item_b FROM scores JOIN candidates USING (item_a, item_b) WHERE cosine >= 0.5),
counts AS (
    SELECT count(found.item_a) AS n_found, count(known.item_a) AS n_truth,
           count(*) FILTER (found.item_a = known.item_a) AS n_matched
    FROM found FULL JOIN known USING (item_a, item_b))
SELECT *, n_matched / nullif(n_found, 0) AS "precision", n_matched / nullif(n_truth, 0) AS recall FROM counts"""

THRESHOLD_SWEEP = f"""
WITH {SIMILARITY_CTES}, {KNOWN_PAIRS_CTE},
settings AS (SELECT metric, unnest(range(30, 101, 10))::INT AS pct FROM (VALUES ('jaccard'), ('cosine')) v(metric)),
reached AS (
    SELECT item_a, item_b, 'jaccard' AS metric, 100 * n_shared // (n_a + n_b - n_shared) AS pct FROM scores
    UNION ALL SELECT item_a, item_b, 'cosine', sqrt(10000 * n_shared * n_shared // (n_a * n_b)) FROM scores),
counts AS (
    SELECT s.metric, s.pct AS threshold_pct, count(r.item_a) AS n_found, count(known.item_a) AS n_matched
    FROM settings s LEFT JOIN reached r ON r.metric = s.metric AND r.pct >= s.pct
    LEFT JOIN known USING (item_a, item_b) GROUP BY ALL)
SELECT *, n_matched / nullif(n_found, 0) AS "precision", n_matched / nullif((SELECT count(*) FROM known), 0) AS recall
FROM counts"""
