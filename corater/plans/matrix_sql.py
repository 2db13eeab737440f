"""Reference SQL for the queries in `matrix`."""

from corater.plans.inputs_sql import (
    RECENCY_CTE,
    LATEST_RATINGS_CTES,
    SIMILARITY_CTES,
    TRAINING_CTES,
)

DISTINCT_INTERACTIONS = """
SELECT user_id, item_id, count(*) AS n_rows FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

COUNT_USERS = (
    "SELECT count(DISTINCT user_id) AS n_users FROM ratings WHERE item_id IS NOT NULL"
)

MATRIX_PROFILE = f"""
WITH {SIMILARITY_CTES}, users AS (SELECT count(*) AS d FROM cells GROUP BY user_id)
SELECT count(*) AS n_users, (SELECT count(*) FROM sizes) AS n_items, coalesce(sum(d), 0)::BIGINT AS n_interactions,
       sum(d) / (count(*) * (SELECT count(*) FROM sizes)) AS density,
       (SELECT coalesce(max(size), 0) FROM sizes) AS max_item_users, coalesce(max(d), 0) AS max_user_items,
       coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS co_rating_pairs
FROM users"""

ITEM_SETS = f"""
WITH {SIMILARITY_CTES},
placed AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1 AS place FROM cells)
SELECT item_id, (place // 1000)::INT AS chunk, list(user_id ORDER BY user_id) AS users, size AS n_users
FROM placed JOIN sizes USING (item_id) GROUP BY ALL"""

ITEM_USER_SETS = ITEM_SETS

DENSE_ID_MAP = f"""
WITH {SIMILARITY_CTES},
ids AS (SELECT 'user' AS kind, user_id AS source_id FROM cells UNION SELECT 'item', item_id FROM cells)
SELECT kind, source_id, row_number() OVER (PARTITION BY kind ORDER BY source_id) - 1 AS dense_id FROM ids"""

BINARY_VECTORS = f"""
WITH {SIMILARITY_CTES}
SELECT item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       (SELECT count(DISTINCT user_id) FROM cells) AS vector_size, sqrt(size) AS norm
FROM cells JOIN sizes USING (item_id)"""

EXCLUDE_HOLDOUT = f"WITH {TRAINING_CTES} SELECT * FROM training"

HOLDOUT_LEAKAGE_AUDIT = f"""
WITH {TRAINING_CTES},
tests AS (
    SELECT user_id, item_id, count(*) AS n FROM holdout_ratings JOIN requests USING (user_id, item_id) GROUP BY ALL),
leaks AS (SELECT user_id, item_id, count(*) AS n, count(*) FILTER (rating = 0) AS n_zero FROM ratings GROUP BY ALL)
SELECT leaks.n IS NOT NULL AS leaked, user_id IN (SELECT user_id FROM training) AS user_known,
       item_id IN (SELECT item_id FROM training) AS item_known, count(*) AS n_pairs,
       sum(tests.n)::BIGINT AS n_test_rows, coalesce(sum(leaks.n), 0)::BIGINT AS n_leaked_rows,
       coalesce(sum(n_zero), 0)::BIGINT AS n_zero_rows
FROM tests LEFT JOIN leaks USING (user_id, item_id) GROUP BY 1, 2, 3"""

LEAVE_LAST_OUT_SPLIT = f"""
WITH {LATEST_RATINGS_CTES}
SELECT user_id, item_id, rating,
       CASE WHEN count(*) OVER (PARTITION BY user_id) > 1
             AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) = 1
            THEN 'test' ELSE 'train' END AS split
FROM latest"""

LAST_MONTH_SPLIT = f"""
WITH {RECENCY_CTE}
SELECT user_id, item_id, rating,
       CASE WHEN NOT recent THEN 'train' WHEN bool_and(recent) OVER (PARTITION BY user_id, item_id) THEN 'test'
            ELSE 'rerated' END AS split
FROM dated WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"""
