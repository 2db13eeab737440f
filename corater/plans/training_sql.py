"""Reference queries for the `training` plans that can be expressed in SQL."""

from corater.plans.inputs_sql import TRAINING_CTES


def _bias_step_ctes(step: int) -> str:
    return f"""
items_{step} AS (
    SELECT item_id, sum(gap - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY item_id),
users_{step} AS (
    SELECT user_id, sum(gap - bias) / (count(*) + 5) AS bias
    FROM centred JOIN items_{step} USING (item_id) GROUP BY user_id)"""


BIAS_BASELINE = f"""
WITH {TRAINING_CTES},
centred AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS gap FROM training),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM training),
{",".join(_bias_step_ctes(step) for step in range(1, 6))}
SELECT user_id, item_id, (SELECT avg(rating) FROM training) + coalesce(u.bias, 0) + coalesce(i.bias, 0) AS prediction
FROM requests LEFT JOIN users_5 u USING (user_id) LEFT JOIN items_5 i USING (item_id)"""
