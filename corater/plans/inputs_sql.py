"""Common table expressions (CTEs) for the `*_sql` modules, in DuckDB's dialect.

These are brute-force reference implementations, suitable only for small tables.
"""

from __future__ import annotations


def similarity_ctes(source: str) -> str:
    """Build the `cells`, `sizes`, `shared`, `scores` and `neighbours` CTEs to score item pairs that share a user.

    `source` must have user_id and item_id columns.
    """
    return f"""
cells AS (SELECT DISTINCT user_id, item_id FROM {source} WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
sizes AS (SELECT item_id, count(*) AS size FROM cells GROUP BY item_id),
shared AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL),
scores AS (
    SELECT item_a, item_b, n_shared, a.size AS n_a, b.size AS n_b,
           n_shared / (a.size + b.size - n_shared) AS jaccard, n_shared / sqrt(a.size * b.size) AS cosine
    FROM shared JOIN sizes a ON a.item_id = item_a JOIN sizes b ON b.item_id = item_b),
neighbours AS (
    SELECT item_a AS item_id, item_b AS neighbour_id, n_shared, jaccard, cosine FROM scores
    UNION ALL SELECT item_b, item_a, n_shared, jaccard, cosine FROM scores)"""


def swapped(source: str) -> str:
    """Build the `swapped` CTE, which transposes user and item ids for users with at least five distinct items."""
    return f"""
swapped(user_id, item_id, rating) AS (
    SELECT item_id, user_id, rating FROM {source} QUALIFY count(DISTINCT item_id) OVER (PARTITION BY user_id) >= 5)"""


def lsh_ctes(width: int, cap: int | None = None) -> str:
    """Build the `users`, `hashes`, `minimums`, `bands` and `candidates` CTEs from `cells`.

    Uses ten bands of `width` affine hashes and a final band of one.
    """
    minhash_expr = "min(value)" if cap is None else f"least(min(value), {cap})"
    return f"""
users AS (SELECT user_id, count(*) OVER () AS m FROM cells GROUP BY user_id),
hashes AS (
    SELECT user_id, i, (CASE i WHEN 0 THEN user_id ELSE (i * (user_id::HUGEINT + 1) % m + m) % m END)::BIGINT AS value
    FROM (SELECT *, unnest(range({10 * width + 1})) AS i FROM users)),
minimums AS (SELECT item_id, i, {minhash_expr} AS value FROM cells JOIN hashes USING (user_id) GROUP BY item_id, i),
bands AS (SELECT item_id, (i // {width})::INT AS band, list(value ORDER BY i) AS band_key FROM minimums GROUP BY ALL),
candidates AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::INT AS n_bands
    FROM bands a JOIN bands b ON a.band = b.band AND a.band_key = b.band_key AND a.item_id < b.item_id
    GROUP BY ALL)"""


def valid_vectors_cte(kind: str) -> str:
    """Build the `user_vectors` or `item_vectors` CTE, keeping stored vectors of exactly ten finite values."""
    return f"""
{kind}_vectors AS (
    SELECT {kind}_id, features::DOUBLE[] AS {kind}_vector FROM {kind}_factors
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10)"""


SIMILARITY_CTES = similarity_ctes("ratings")

KNOWN_PAIRS_CTE = """
known AS (
    SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
    FROM known_pairs WHERE item_a <> item_b)"""

VALID_RATINGS_CTE = """
valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

LATEST_RATINGS_CTES = f"""{VALID_RATINGS_CTE},
latest AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY user_id, item_id) AS first_arrived_at FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

TRAINING_CTES = f"""{VALID_RATINGS_CTE},
requests AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
training AS (SELECT user_id, item_id, rating FROM valid ANTI JOIN requests USING (user_id, item_id))"""

RECENCY_CTE = """
dated AS (
    SELECT *, timezone('UTC', arrived_at) >= date_trunc('month', max(timezone('UTC', arrived_at)) OVER ()) AS recent
    FROM ratings)"""

DOT_PRODUCT_EXPR = " + ".join(
    f"user_vector[{dim}] * item_vector[{dim}]" for dim in range(1, 11)
)

VECTOR_CTES = f"{valid_vectors_cte('user')},{valid_vectors_cte('item')}"

PREDICTION_CTES = f"""{VECTOR_CTES},
predicted AS (
    SELECT user_id, item_id, rating, {DOT_PRODUCT_EXPR} AS prediction
    FROM holdout_ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)),
scored AS (SELECT * FROM predicted WHERE isfinite(rating)),
rescaled AS (
    SELECT *, (prediction - min(prediction) OVER ()) / nullif(max(prediction) OVER () - min(prediction) OVER (), 0)
              * 4 + 1 AS scaled_prediction
    FROM scored)"""
