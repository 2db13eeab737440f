"""Queries that score the holdout set with the stored model and evaluate the predictions.

The stored model is `user_factors` and `item_factors`; a prediction is the dot product of a user and an item vector.
A vector is valid only if it has exactly ten elements, all finite. A row of `holdout_ratings` is scored if both its
ids have valid vectors and its rating is finite.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.values import total
from corater.operators import baselines, evaluation, explanations, model
from corater.operators.matrix import count_interactions
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources import sinks
from corater.sources.tables import read_table

log = logging.getLogger(__name__)


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout's (user_id, item_id) rows without their ratings, keeping duplicates."""
    return model.to_prediction_requests(read_table(spark, data_dir, "holdout_ratings"))


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each distinct request with valid user and item vectors, and report dropped requests and invalid vectors.

    Writes a `report` and returns (user_id, item_id, n_requests, prediction).
    """
    requests = prediction_requests(spark, data_dir)
    user_factors, item_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "item_factors")
    )
    predictions, n_requests, n_invalid_user_vectors, n_invalid_item_vectors = (
        run_in_parallel(
            spark,
            lambda: materialize(
                inputs.stored_model(spark, data_dir).predict(
                    count_interactions(requests, "n_requests")
                )
            ),
            requests.count,
            lambda: model.count_invalid_vectors(user_factors),
            lambda: model.count_invalid_vectors(item_factors),
        )
    )
    report = {
        "n_requests": n_requests,
        "n_dropped_requests": n_requests
        - predictions.agg(total(F.col("n_requests"))).first()[0],
        "n_unusable_user_vectors": n_invalid_user_vectors,
        "n_unusable_item_vectors": n_invalid_item_vectors,
    }
    sinks.write_report(spark, report, f"{resolve_output_folder(spark, output)}/report")
    log.info("Predicted ratings: %s", report)
    return predictions


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a raw prediction for each request row the model can score, sorted by user and then item.

    Returns (user_id, item_id, prediction).
    """
    return sinks.sort_predictions(_predict_holdout(spark, data_dir))


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw predictions to sorted text files and read them back.

    Writes `predictions` and returns (line_no, user_id, item_id, prediction).
    """
    path = f"{resolve_output_folder(spark, output)}/predictions"
    sinks.write_predictions(_predict_holdout(spark, data_dir), path)
    return sinks.read_predictions(spark, path)


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to mean ratings when the user or item has no valid vector.

    The means exclude the holdout. Returns (user_id, item_id, source, prediction), where the source is the first of
    'model', 'item_mean', 'user_mean' and 'global_mean' with a non-null value.
    """
    return baselines.predict_with_fallback(
        inputs.stored_model(spark, data_dir),
        inputs.load_training_ratings(spark, data_dir),
        inputs.requests(spark, data_dir),
    )


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actual ratings to their predictions. A pair with n holdout rows produces n rows.

    Returns (user_id, item_id, rating, prediction).
    """
    return evaluation.join_actuals(
        read_table(spark, data_dir, "holdout_ratings"),
        _predict_holdout(spark, data_dir),
    )


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum prediction over the scored holdout rows.

    Returns one row of (min_prediction, max_prediction).
    """
    return evaluation.prediction_range(inputs.score_holdout_ratings(spark, data_dir))


def rescale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the predictions of the scored holdout rows to the range [1, 5].

    Returns (user_id, item_id, rating, prediction, scaled_prediction). The last is null if all predictions are equal.
    """
    return evaluation.rescale_predictions(inputs.score_holdout_ratings(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed, absolute and squared error of each rescaled prediction.

    Returns the columns of `rescale_predictions` and (error, abs_error, squared_error).
    """
    return evaluation.with_prediction_errors(
        inputs.score_holdout_ratings(spark, data_dir)
    )


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and RMSE of the raw, rescaled and clamped predictions.

    Returns (method, n_scored, min_prediction, max_prediction, mse, rmse). Clamping limits predictions to [0, 5].
    """
    return evaluation.rating_rmse(inputs.score_holdout_ratings(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the rescaled predictions' absolute errors, using five bins of width 1.

    Returns (bin, n), including empty bins. Bin 4 holds all errors of 4 or more.
    """
    return evaluation.error_histogram(inputs.score_holdout_ratings(spark, data_dir))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction errors by user activity and item popularity.

    Returns (user_level, item_level, n_scored, mae, rmse) for the raw predictions. A level is the number of digits in
    the interaction count, or 0 if there are no interactions.
    """
    return evaluation.error_by_support(
        inputs.score_holdout_ratings(spark, data_dir),
        inputs.interactions(spark, data_dir),
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the raw predictions' absolute errors.

    Returns (pct, n_scored, abs_error) for p50, p90, p95 and p99, with a rank error of at most 0.01%.
    """
    return evaluation.error_quantiles(inputs.score_holdout_ratings(spark, data_dir))


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration from predictions to ratings, which is less sensitive to extremes than min-max scaling.

    Returns one row of (n_scored, slope, intercept, rmse_before, rmse_after).
    """
    return evaluation.fit_linear_calibration(
        inputs.score_holdout_ratings(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute DCG and NDCG at `k` for the model's ranking of each user's held-out items.

    An item's gain is the mean of the user's ratings of it that fall in [1, 5]. Returns (user_id, n_items, dcg, ndcg)
    for users with two or more such items.
    """
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return evaluation.evaluate_ranking(inputs.stored_model(spark, data_dir), holdout, k)


def explain_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Explain each requested prediction with the top `k` contributing items in the user's history.

    User vectors are fitted to the training ratings, with the stored item vectors fixed. Returns (user_id, item_id,
    place, because_item_id, contribution, prediction), ranked by absolute contribution and then by ascending id.
    """
    training = inputs.load_training_ratings(spark, data_dir)
    item_vectors = inputs.load_item_vectors(spark, data_dir)
    return explanations.explain_predictions(
        training, inputs.requests(spark, data_dir), item_vectors, k
    )


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stored_model(spark, data_dir).predict(
        prediction_requests(spark, data_dir)
    )
