"""Reference SQL for the queries in `prediction`."""

from corater.plans.inputs_sql import PREDICTION_CTES, SIMILARITY_CTES, TRAINING_CTES

PREDICTION_REQUESTS = "SELECT user_id, item_id FROM holdout_ratings"

PREDICT_RATINGS = f"""
WITH {PREDICTION_CTES} SELECT user_id, item_id, count(*) AS n_requests, prediction FROM predicted GROUP BY ALL"""

SORT_PREDICTIONS = f"WITH {PREDICTION_CTES} SELECT user_id, item_id, prediction FROM predicted ORDER BY user_id, item_id"

WRITE_PREDICTIONS = f"SELECT row_number() OVER (ORDER BY user_id, item_id) AS line_no, * FROM ({SORT_PREDICTIONS})"

PREDICT_WITH_FALLBACK = f"""
WITH {PREDICTION_CTES}, {TRAINING_CTES}
SELECT user_id, item_id,
       CASE WHEN model IS NOT NULL THEN 'model' WHEN item_mean IS NOT NULL THEN 'item_mean'
            WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'global_mean' END AS source,
       coalesce(model, item_mean, user_mean, (SELECT avg(rating) FROM training)) AS prediction
FROM requests
LEFT JOIN (SELECT DISTINCT user_id, item_id, prediction AS model FROM predicted) USING (user_id, item_id)
LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM training GROUP BY item_id) USING (item_id)
LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY user_id) USING (user_id)"""

JOIN_ACTUALS = f"WITH {PREDICTION_CTES} SELECT * FROM scored"

PREDICTION_RANGE = f"""
WITH {PREDICTION_CTES} SELECT min(prediction) AS min_prediction, max(prediction) AS max_prediction FROM scored"""

RESCALE_PREDICTIONS = f"WITH {PREDICTION_CTES} SELECT * FROM rescaled"

PREDICTION_ERRORS = f"""
WITH {PREDICTION_CTES}
SELECT *, rating - scaled_prediction AS error, abs(rating - scaled_prediction) AS abs_error,
       (rating - scaled_prediction) ** 2 AS squared_error
FROM rescaled"""

RATING_RMSE = f"""
WITH {PREDICTION_CTES},
guesses AS (
    SELECT 'raw' AS method, rating, prediction AS guess FROM rescaled
    UNION ALL SELECT 'scaled', rating, scaled_prediction FROM rescaled
    UNION ALL SELECT 'clamped', rating, least(greatest(prediction, 0), 5) FROM rescaled)
SELECT method, count(rating) AS n_scored, min(guess) AS min_prediction, max(guess) AS max_prediction,
       avg((rating - guess) ** 2) AS mse, sqrt(avg((rating - guess) ** 2)) AS rmse
FROM (VALUES ('raw'), ('scaled'), ('clamped')) methods(method) LEFT JOIN guesses USING (method) GROUP BY method"""

ERROR_HISTOGRAM = f"""
WITH {PREDICTION_CTES}, errors AS (SELECT abs(rating - scaled_prediction) AS e FROM rescaled)
SELECT bin::INT AS bin, count(e) AS n
FROM range(5) bins(bin) LEFT JOIN errors ON e >= bin AND (e < bin + 1 OR bin = 4) GROUP BY bin"""

ERROR_BY_SUPPORT = f"""
WITH {PREDICTION_CTES}, {SIMILARITY_CTES}, users AS (SELECT user_id, count(*) AS n_items FROM cells GROUP BY user_id)
SELECT coalesce(len(n_items::VARCHAR), 0)::INT AS user_level, coalesce(len(size::VARCHAR), 0)::INT AS item_level,
       count(*) AS n_scored, avg(abs(rating - prediction)) AS mae, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM scored LEFT JOIN users USING (user_id) LEFT JOIN sizes USING (item_id) GROUP BY ALL"""

CALIBRATE_PREDICTIONS = f"""
WITH {PREDICTION_CTES},
line AS (
    SELECT regr_slope(rating, prediction) AS slope, regr_intercept(rating, prediction) AS intercept
    FROM scored HAVING min(prediction) < max(prediction))
SELECT count(*) AS n_scored, max(slope) AS slope, max(intercept) AS intercept,
       sqrt(avg((rating - prediction) ** 2)) AS rmse_before,
       sqrt(avg((rating - line.slope * prediction - line.intercept) ** 2)) AS rmse_after
FROM scored LEFT JOIN line ON true"""

RANKING_QUALITY = f"""
WITH {PREDICTION_CTES},
gains AS (
    SELECT user_id, item_id, prediction, avg(rating) AS gain FROM scored WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
    FROM gains)
SELECT user_id, count(*) AS n_items, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM placed GROUP BY user_id HAVING n_items > 1"""
