"""Reference SQL queries for the `similarity` plans."""

from corater.plans.inputs_sql import (
    RECENCY_CTE,
    LATEST_RATINGS_CTES,
    SIMILARITY_CTES,
    lsh_ctes,
    similarity_ctes,
    swapped,
)

_CONNECTED_COMPONENT_CTES = """
links AS MATERIALIZED (SELECT item_id, neighbour_id FROM neighbours WHERE jaccard >= 0.5),
reached(item_id, origin) AS (
    SELECT item_id, item_id FROM sizes UNION SELECT neighbour_id, origin FROM reached JOIN links USING (item_id)),
families AS (
    SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY item_id)"""

BULK_PURCHASE_SIMILAR_PARTS = f"""
WITH purchases AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE isfinite(l_quantity) AND l_quantity >= 48),
{similarity_ctes("purchases")}, {lsh_ctes(5, cap=10000)}
SELECT item_a, item_b, jaccard AS similarity FROM scores JOIN candidates USING (item_a, item_b) WHERE jaccard >= 0.5"""

EXACT_JACCARD_PAIRS = f"""
WITH {SIMILARITY_CTES} SELECT item_a, item_b, n_shared, jaccard AS similarity FROM scores WHERE jaccard >= 0.5"""

EXACT_COSINE_PAIRS = f"""
WITH {SIMILARITY_CTES} SELECT item_a, item_b, n_shared, cosine AS similarity FROM scores WHERE cosine >= 0.5"""

TOP_SIMILAR_ITEMS = f"""
WITH {SIMILARITY_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, neighbour_id)::INT AS place,
       neighbour_id, n_shared, jaccard AS similarity
FROM neighbours QUALIFY place <= 10"""

SIMILAR_USERS = f"""
WITH {swapped("ratings")}, {similarity_ctes("swapped")}
SELECT item_a AS user_a, item_b AS user_b, n_shared, jaccard AS similarity FROM scores WHERE jaccard >= 0.5"""

SIMILAR_USER_GROUPS = f"""
WITH RECURSIVE {swapped("ratings")}, {similarity_ctes("swapped")}, {_CONNECTED_COMPONENT_CTES}
SELECT item_id AS user_id, group_id, group_size FROM families WHERE group_size > 1"""

NEW_ITEM_MATCHES = f"""
WITH {SIMILARITY_CTES}, {RECENCY_CTE},
ages AS (SELECT item_id, bool_and(recent) AS is_new FROM dated WHERE user_id IS NOT NULL GROUP BY item_id)
SELECT n.item_id AS new_item_id, neighbour_id AS old_item_id, cosine AS similarity
FROM neighbours n JOIN ages a ON a.item_id = n.item_id JOIN ages b ON b.item_id = neighbour_id
WHERE a.is_new AND NOT b.is_new AND cosine >= 0.5"""

IDENTICAL_AUDIENCES = f"""
WITH {SIMILARITY_CTES}, audiences AS (SELECT item_id, list(user_id ORDER BY user_id) AS users FROM cells GROUP BY item_id)
SELECT item_id, min(item_id) OVER (PARTITION BY users) AS group_id, count(*) OVER (PARTITION BY users) AS group_size,
       len(users) AS n_users
FROM audiences QUALIFY group_size > 1"""

SIMILAR_ITEM_GROUPS = f"WITH RECURSIVE {SIMILARITY_CTES}, {_CONNECTED_COMPONENT_CTES} SELECT * FROM families"

PAIR_RATING_AGREEMENT = f"""
WITH {LATEST_RATINGS_CTES}, {similarity_ctes("latest")},
stars AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS norm FROM latest)
SELECT item_a, item_b, n_shared, cosine, sum(a.rating * b.rating) / nullif(max(a.norm * b.norm), 0) AS rating_cosine,
       avg(abs(a.rating - b.rating)) AS mean_gap
FROM scores JOIN stars a ON a.item_id = item_a JOIN stars b ON b.item_id = item_b AND b.user_id = a.user_id
WHERE cosine >= 0.5 GROUP BY ALL"""

REFRESH_SIMILAR_PAIRS = f"""
WITH {RECENCY_CTE},
earlier AS (WITH {similarity_ctes("(FROM dated WHERE NOT recent)")} FROM scores WHERE cosine >= 0.5),
later AS (WITH {SIMILARITY_CTES} FROM scores WHERE cosine >= 0.5)
SELECT item_a, item_b,
       CASE WHEN o.cosine IS NULL THEN 'added' WHEN n.cosine IS NULL THEN 'removed' ELSE 'updated' END AS change,
       o.cosine AS old_similarity, n.cosine AS new_similarity
FROM earlier o FULL JOIN later n USING (item_a, item_b)
WHERE o.n_a + o.n_b IS DISTINCT FROM n.n_a + n.n_b"""

ERASE_INACTIVE_USERS = f"""
WITH {SIMILARITY_CTES}, {lsh_ctes(5)},
remaining AS (
    SELECT user_id, item_id FROM ratings
    QUALIFY max(arrived_at) OVER (PARTITION BY user_id) >= max(arrived_at) OVER () - to_hours(365 * 24)),
earlier AS (SELECT item_id, neighbour_id FROM neighbours WHERE jaccard >= 0.5),
later AS (WITH {similarity_ctes("remaining")} SELECT item_id, neighbour_id FROM neighbours WHERE jaccard >= 0.5),
gains AS (SELECT item_id, count(*) AS gained FROM (FROM later EXCEPT FROM earlier) GROUP BY item_id),
losses AS (SELECT item_id, count(*) AS lost FROM (FROM earlier EXCEPT FROM later) GROUP BY item_id),
lowest AS (
    SELECT item_id, i, min(value) AS value, count(DISTINCT user_id) AS kept
    FROM remaining JOIN hashes USING (user_id) GROUP BY item_id, i),
signatures AS (SELECT item_id, max(kept) AS kept, list(value ORDER BY i) AS signature FROM lowest GROUP BY item_id)
SELECT item_id, size - coalesce(kept, 0) AS n_erased, coalesce(kept, 0) AS n_users, signature,
       coalesce(gained, 0) AS n_gained, coalesce(lost, 0) AS n_lost
FROM sizes LEFT JOIN signatures USING (item_id) LEFT JOIN gains USING (item_id) LEFT JOIN losses USING (item_id)"""
