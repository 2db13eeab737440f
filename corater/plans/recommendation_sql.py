"""Reference SQL for the queries in `recommendation`."""

from corater.plans.inputs_sql import (
    DOT_PRODUCT_EXPR,
    SIMILARITY_CTES,
    TRAINING_CTES,
    VECTOR_CTES,
    similarity_ctes,
    swapped,
    valid_vectors_cte,
)

_NON_HOLDOUT_SUBQUERY = "(FROM ratings ANTI JOIN requests USING (user_id, item_id))"

_RECOMMENDATION_CTES = """
offers AS (
    SELECT user_id, neighbour_id AS item_id, jaccard AS score, cells.item_id AS because_item_id
    FROM cells JOIN neighbours USING (item_id) WHERE jaccard >= 0.5
    QUALIFY row_number() OVER (PARTITION BY user_id, neighbour_id ORDER BY jaccard DESC, cells.item_id) = 1),
lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS place,
           item_id, score, because_item_id
    FROM offers ANTI JOIN cells USING (user_id, item_id) QUALIFY place <= 10)"""


def _popular_unseen_sql(source: str) -> str:
    return f"""
WITH {similarity_ctes(source)}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY size DESC, item_id)::INT AS place,
       item_id, size AS n_users
FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS standing FROM cells GROUP BY user_id)
JOIN (SELECT *, row_number() OVER (ORDER BY size DESC, item_id) AS standing FROM sizes) USING (standing)
ANTI JOIN cells USING (user_id, item_id) QUALIFY place <= 10"""


def _top_unseen_sql(query_key: str, target_key: str, source: str = "ratings") -> str:
    return f"""
WITH {VECTOR_CTES}, scores AS (SELECT user_id, item_id, {DOT_PRODUCT_EXPR} AS score FROM user_vectors, item_vectors),
best AS (
    SELECT {query_key}, min((-score, {target_key}), 10) AS entries
    FROM scores ANTI JOIN {source} USING (user_id, item_id) GROUP BY {query_key})
SELECT {query_key}, place::INT AS place, entries[place][2] AS {target_key}, -entries[place][1] AS score
FROM (SELECT *, generate_subscripts(entries, 1) AS place FROM best)"""


POPULAR_UNSEEN_ITEMS = _popular_unseen_sql("ratings")

RECOMMEND_FROM_SIMILAR_ITEMS = (
    f"WITH {SIMILARITY_CTES}, {_RECOMMENDATION_CTES} SELECT * FROM lists"
)

SIMILAR_ITEMS_HIT_RATE = f"""
WITH {TRAINING_CTES}, {similarity_ctes(_NON_HOLDOUT_SUBQUERY)}, {_RECOMMENDATION_CTES},
counts AS (
    SELECT k, (SELECT count(*) FROM requests) AS n_test,
           (SELECT count(*) FROM requests JOIN lists USING (user_id, item_id) WHERE place <= k) AS n_hits
    FROM (VALUES (1), (5), (10)) cutoffs(k))
SELECT *, n_hits / nullif(n_test, 0) AS hit_rate FROM counts"""

COMPARE_RECOMMENDERS = f"""
WITH {TRAINING_CTES}, {similarity_ctes(_NON_HOLDOUT_SUBQUERY)}, {_RECOMMENDATION_CTES},
listed AS (
    SELECT 'popularity' AS recommender, user_id, item_id FROM ({_popular_unseen_sql(_NON_HOLDOUT_SUBQUERY)})
    UNION ALL SELECT 'similar_items', user_id, item_id FROM lists
    UNION ALL SELECT 'stored_model', user_id, item_id FROM ({_top_unseen_sql("user_id", "item_id", _NON_HOLDOUT_SUBQUERY)})),
figures AS (
    SELECT recommender, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           sum(coalesce(size, 0)) / nullif(count(item_id), 0) AS mean_popularity, count(hit) AS n_hits,
           (SELECT count(*) FROM requests) AS n_test
    FROM (VALUES ('popularity'), ('similar_items'), ('stored_model')) recommenders(recommender)
    LEFT JOIN listed USING (recommender) LEFT JOIN sizes USING (item_id)
    LEFT JOIN (SELECT *, true AS hit FROM requests) USING (user_id, item_id) GROUP BY recommender)
SELECT *, n_hits / nullif(n_test, 0) AS hit_rate FROM figures"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {TRAINING_CTES}, {similarity_ctes("training")},
means AS (SELECT user_id, item_id AS neighbour_id, avg(rating) AS stars FROM training GROUP BY ALL)
SELECT user_id, item_id, count(*) AS n_neighbours, sum(cosine * stars) / sum(cosine) AS prediction
FROM requests JOIN neighbours USING (item_id) JOIN means USING (user_id, neighbour_id)
WHERE cosine >= 0.5 GROUP BY ALL"""

SIMILAR_USER_PREDICTIONS = f"""
WITH {TRAINING_CTES}, {swapped("training")}, {similarity_ctes("swapped")},
peers AS (SELECT item_id AS user_id, neighbour_id, jaccard FROM neighbours WHERE jaccard >= 0.5),
means AS (SELECT user_id AS neighbour_id, item_id, avg(rating) AS stars FROM training GROUP BY ALL)
SELECT user_id, item_id, count(*) AS n_neighbours, sum(jaccard * stars) / sum(jaccard) AS prediction
FROM requests JOIN peers USING (user_id) JOIN means USING (neighbour_id, item_id) GROUP BY ALL"""

COLD_ITEM_VECTORS = f"""
WITH {SIMILARITY_CTES}, {valid_vectors_cte("item")},
gifts AS (
    SELECT n.item_id, cosine, unnest(range(10))::INT AS dim, unnest(item_vector) AS element
    FROM neighbours n JOIN item_vectors donor ON donor.item_id = neighbour_id
    WHERE cosine >= 0.5 AND n.item_id NOT IN (SELECT item_id FROM item_vectors))
SELECT item_id, dim, sum(cosine * element) / sum(cosine) AS value, count(*) AS n_donors FROM gifts GROUP BY ALL"""

RECOMMEND_TOP_ITEMS = _top_unseen_sql("user_id", "item_id")

LIKELY_FANS = _top_unseen_sql("item_id", "user_id")
