"""Reference SQL for the queries in `hashing`."""

from __future__ import annotations

from corater.plans.inputs_sql import SIMILARITY_CTES, lsh_ctes

_LSH_CTES = f"{SIMILARITY_CTES}, {lsh_ctes(5)}"


def _band_load_sql(cap: int | None) -> str:
    return f"""(
WITH {SIMILARITY_CTES}, {lsh_ctes(5, cap)},
buckets AS (SELECT band, count(*) AS s FROM bands GROUP BY band, band_key HAVING s > 1)
SELECT {cap is not None} AS capped, band::INT AS band, count(s) AS n_buckets, coalesce(sum(s), 0)::BIGINT AS n_items,
       coalesce(max(s), 0) AS largest_bucket, coalesce(sum(s * (s - 1) // 2), 0)::BIGINT AS n_pairs
FROM range(11) every(band) LEFT JOIN buckets USING (band) GROUP BY band)"""


def _band_sweep_row_sql(width: int) -> str:
    return f"""(
WITH {SIMILARITY_CTES}, {lsh_ctes(width)}
SELECT {width} AS band_width, (SELECT count(*) FROM candidates) AS n_candidates, count(*) AS n_true,
       count(n_bands) AS n_found, count(n_bands) / nullif(count(*), 0) AS recall
FROM scores LEFT JOIN candidates USING (item_a, item_b) WHERE jaccard >= 0.5)"""


HASH_USERS = f"WITH {_LSH_CTES} SELECT user_id, list(value ORDER BY i) AS hashes FROM hashes GROUP BY user_id"

HASH_COLLISION_AUDIT = f"""
WITH {_LSH_CTES}
SELECT i::INT AS hash_no, count(*) AS n_values, max(n) AS max_users, sum(n * (n - 1) // 2)::BIGINT AS colliding_pairs
FROM (SELECT i, count(*) AS n FROM hashes GROUP BY i, value) GROUP BY i"""

MINHASH_SIGNATURES = f"""
WITH {_LSH_CTES}
SELECT item_id, size AS n_users, list(least(value, 10000) ORDER BY i) AS signature,
       list(value ORDER BY i) AS full_signature
FROM minimums JOIN sizes USING (item_id) GROUP BY ALL"""

LSH_BANDS = f"WITH {_LSH_CTES} SELECT * FROM bands"

LSH_BUCKETS = f"""
WITH {_LSH_CTES} SELECT band, band_key, count(*) AS bucket_size FROM bands GROUP BY ALL HAVING bucket_size > 1"""

LSH_BAND_INDEX = f"WITH {_LSH_CTES} SELECT *, count(*) OVER (PARTITION BY band, band_key) AS bucket_size FROM bands"

LSH_BAND_LOAD = f"{_band_load_sql(None)} UNION ALL {_band_load_sql(10000)}"

CANDIDATE_PAIRS = f"""
WITH {_LSH_CTES}
SELECT item_a, item_b, n_bands, coalesce(jaccard, 0) AS similarity
FROM candidates LEFT JOIN scores USING (item_a, item_b)"""

LSH_BAND_SWEEP = " UNION ALL ".join(
    _band_sweep_row_sql(width) for width in (2, 3, 5, 8)
)

LSH_RECALL_BY_SIMILARITY = f"""
WITH {SIMILARITY_CTES}, {lsh_ctes(3)}
SELECT tenth::INT AS tenth, count(item_a) AS n_true, count(n_bands) AS n_found,
       count(n_bands) / nullif(count(item_a), 0) AS recall
FROM range(5, 11) tenths(tenth)
LEFT JOIN (FROM scores LEFT JOIN candidates USING (item_a, item_b))
       ON tenth = floor(sqrt(100 * n_shared * n_shared // (n_a * n_b)))
GROUP BY tenth"""
