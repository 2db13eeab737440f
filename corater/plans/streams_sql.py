"""Reference SQL queries for the final output tables of the `streams` plans."""

from corater.plans.files_sql import parsed
from corater.plans.hashing_sql import MINHASH_SIGNATURES
from corater.plans.inputs_sql import (
    DOT_PRODUCT_EXPR,
    LATEST_RATINGS_CTES,
    VALID_RATINGS_CTE,
    VECTOR_CTES,
)
from corater.plans.similarity_sql import EXACT_JACCARD_PAIRS

STREAM_INGEST_RATING_FILES = f"""
WITH {parsed("rating_lines")},
classed AS (
    SELECT file_name, rating, line = 'user,item,rating,time' AS heading,
           width = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS loaded
    FROM parsed)
SELECT file_name, count(*) FILTER (heading) AS n_headers, count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (NOT heading AND NOT loaded) AS n_quarantined, avg(rating) FILTER (loaded) AS mean_rating
FROM classed GROUP BY file_name"""

STREAM_LATEST_RATINGS = f"WITH {LATEST_RATINGS_CTES} SELECT user_id, item_id, rating, rated_at, first_arrived_at FROM latest"

STREAM_ITEM_SIGNATURES = (
    f"SELECT item_id, full_signature AS signature FROM ({MINHASH_SIGNATURES})"
)

STREAM_SIMILAR_ITEMS = f"SELECT item_a, item_b, similarity FROM ({EXACT_JACCARD_PAIRS})"

STREAM_PREDICTIONS = f"""
WITH {VECTOR_CTES}
SELECT user_id, item_id,
       CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'invalid' WHEN user_vector IS NULL THEN 'unknown_user'
            WHEN item_vector IS NULL THEN 'unknown_item' ELSE 'scored' END AS status,
       {DOT_PRODUCT_EXPR} AS prediction
FROM holdout_ratings LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)"""

STREAM_DAILY_MODEL_ERROR = f"""
WITH {VECTOR_CTES}, {VALID_RATINGS_CTE},
once AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM valid WHERE rated_at IS NOT NULL),
misses AS (
    SELECT timezone('UTC', rated_at)::DATE AS day, rating - ({DOT_PRODUCT_EXPR}) AS miss
    FROM once LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id))
SELECT day, count(*) AS n_events, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse FROM misses GROUP BY day"""
