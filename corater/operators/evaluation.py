"""Rating and ranking evaluation metrics. *Scored* rows have a finite `rating` and its raw `prediction`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import explode_rows, root_mean_square, total
from corater.operators.matrix import INTERACTION_KEYS, degrees, filter_valid_ratings
from corater.operators.model import FactorModel
from corater.operators.skew import enrich_by_key, skew_join, top_k
from corater.scratch import materialize, materialize_measured

# Target rating range for min-max scaling of predictions, and the range used when clamping them instead.
LOWEST_STAR, HIGHEST_STAR = 1.0, 5.0
CLAMP_RANGE = (0.0, 5.0)

# Absolute errors are counted in bins of width 1; the last bin has no upper bound.
N_ERROR_BINS = 5


def join_actuals(holdout: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join valid holdout ratings to predictions, deduplicating the predictions so each test row counts once."""
    deduplicated = predictions.groupBy(INTERACTION_KEYS).agg(
        F.min("prediction").alias("prediction")
    )
    return skew_join(filter_valid_ratings(holdout), deduplicated, INTERACTION_KEYS)


def prediction_range(scored: DataFrame) -> DataFrame:
    """Return one row with min_prediction and max_prediction."""
    return scored.agg(
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def rescale_predictions(predictions: DataFrame) -> DataFrame:
    """Add `scaled_prediction`, min-max scaled to the rating range, or null if all predictions are equal."""
    predictions, (low, high) = materialize_measured(
        predictions, F.min("prediction"), F.max("prediction")
    )
    if low == high:
        return predictions.withColumn("scaled_prediction", F.lit(None).cast("double"))
    normalized = (F.col("prediction") - low) / (high - low)
    return predictions.withColumn(
        "scaled_prediction", normalized * (HIGHEST_STAR - LOWEST_STAR) + LOWEST_STAR
    )


def with_prediction_errors(scored: DataFrame) -> DataFrame:
    """Add the scaled prediction and its `error`, `abs_error` and `squared_error`."""
    error = _residual("scaled_prediction")
    error_cols = {
        "error": error,
        "abs_error": F.abs(error),
        "squared_error": error * error,
    }
    return rescale_predictions(scored).withColumns(error_cols)


def raw_rmse(scored: DataFrame) -> DataFrame:
    """Return one row with n_scored and the RMSE of the unscaled predictions."""
    return scored.agg(
        F.count("*").alias("n_scored"),
        root_mean_square(_residual("prediction")).alias("rmse"),
    )


def rating_rmse(scored: DataFrame) -> DataFrame:
    """Return the prediction range, MSE and RMSE, with one row per method: 'raw', 'scaled' and 'clamped'."""
    lower, upper = (F.lit(bound) for bound in CLAMP_RANGE)
    methods = {
        "raw": F.col("prediction"),
        "scaled": F.col("scaled_prediction"),
        "clamped": F.least(F.greatest("prediction", lower), upper),
    }
    rows = (
        {
            "method": method,
            "n_scored": F.count("*"),
            "min_prediction": F.min(prediction),
            "max_prediction": F.max(prediction),
            "mse": F.avg((F.col("rating") - prediction) ** 2),
        }
        for method, prediction in methods.items()
    )
    return (
        rescale_predictions(scored)
        .agg(explode_rows(rows))
        .withColumn("rmse", F.sqrt("mse"))
    )


def error_report(scored: DataFrame) -> DataFrame:
    """Return a (bin, n) histogram of absolute scaled errors, with n_scored, scaled rmse and raw_rmse on every row."""
    error = F.col("abs_error")
    error_bin = F.when(error >= N_ERROR_BINS, N_ERROR_BINS - 1).otherwise(
        F.floor(error)
    )
    metrics = {
        "n_scored": F.count("*"),
        "rmse": root_mean_square(error),
        "raw_rmse": root_mean_square(_residual("prediction")),
    }
    rows = (
        {"bin": index, "n": F.count_if(error_bin == index), **metrics}
        for index in range(N_ERROR_BINS)
    )
    return with_prediction_errors(scored).agg(explode_rows(rows))


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return a (bin, n) histogram of absolute scaled errors. Empty bins report 0."""
    return error_report(scored).select("bin", "n")


def error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Return raw error percentiles as (pct, n_scored, abs_error), using a mergeable sketch with 0.01% rank error."""
    quantiles = F.percentile_approx(
        F.abs(_residual("prediction")), [pct / 100 for pct in percentiles], 10_000
    )
    rows = (
        {"pct": pct, "n_scored": F.count("*"), "abs_error": F.get(quantiles, i)}
        for i, pct in enumerate(percentiles)
    )
    return scored.agg(explode_rows(rows))


def error_by_support(scored: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute raw MAE and RMSE, bucketed by the number of digits in the user and item interaction counts."""
    for entity in ("user", "item"):
        key, level_col = f"{entity}_id", f"{entity}_level"
        levels = degrees(interactions, key, level_col).withColumn(
            level_col, F.length(F.col(level_col).cast("string"))
        )
        scored = enrich_by_key(scored, levels, key).fillna({level_col: 0})
    error = _residual("prediction")
    return scored.groupBy("user_level", "item_level").agg(
        F.count("*").alias("n_scored"),
        F.avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
    )


def fit_linear_calibration(scored: DataFrame) -> DataFrame:
    """Regress rating on prediction, returning one row with the least-squares fit and the RMSE before and after."""
    has_variance = F.min("prediction") < F.max("prediction")
    regression_aggs = (
        F.when(has_variance, agg_fn("rating", "prediction"))
        for agg_fn in (F.regr_slope, F.regr_intercept)
    )
    scored, coefficients = materialize_measured(
        scored.select("rating", "prediction"), *regression_aggs
    )
    slope, intercept = (F.lit(value).cast("double") for value in coefficients)
    rmse_before = root_mean_square(_residual("prediction"))
    rmse_after = root_mean_square(
        F.col("rating") - (slope * F.col("prediction") + intercept)
    )
    return scored.agg(
        F.count("*").alias("n_scored"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        rmse_before.alias("rmse_before"),
        # A least-squares fit cannot increase the RMSE, so any increase is floating-point error.
        F.when(rmse_after > rmse_before, rmse_before)
        .otherwise(rmse_after)
        .alias("rmse_after"),
    )


def evaluate_ranking(model: FactorModel, holdout: DataFrame, k: int = 10) -> DataFrame:
    """Return (user_id, n_items, dcg, ndcg) at `k` for users with two or more held-out items in the rating range."""
    valid_holdout = holdout.filter(F.col("rating").between(LOWEST_STAR, HIGHEST_STAR))
    predictions = materialize(
        model.predict(
            valid_holdout.groupBy(INTERACTION_KEYS).agg(F.avg("rating").alias("gain"))
        )
    )

    def compute_dcg(order_col: str, output_col: str) -> DataFrame:
        ranked = top_k(predictions, "user_id", [F.desc(order_col), "item_id"], k)
        return ranked.groupBy("user_id").agg(
            F.sum(F.col("gain") / F.log2(F.col("place") + 1)).alias(output_col)
        )

    users = degrees(predictions, "user_id", "n_items").filter(F.col("n_items") > 1)
    users = users.join(compute_dcg("prediction", "dcg"), "user_id")
    users = users.join(compute_dcg("gain", "ideal"), "user_id")
    return users.select(
        "user_id",
        "n_items",
        "dcg",
        F.least(F.col("dcg") / F.col("ideal"), F.lit(1.0)).alias("ndcg"),
    )


def hit_rate(
    recommendations: DataFrame, test_pairs: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return (k, n_test, n_hits, hit_rate) per cutoff. A hit is a distinct test pair ranked in its user's top k."""
    ranked = test_pairs.join(
        recommendations.select(*INTERACTION_KEYS, "place"), INTERACTION_KEYS, "left"
    )
    rows = (
        {"k": k, "n_test": F.count("*"), "n_hits": F.count_if(F.col("place") <= k)}
        for k in cutoffs
    )
    return ranked.agg(explode_rows(rows)).withColumn(
        "hit_rate", F.try_divide("n_hits", "n_test")
    )


def evaluate_recommendations(
    recommendations: DataFrame, training: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Summarize recommendations in one row: (n_users, n_items, mean_popularity, n_hits, n_test, hit_rate).

    `n_users` and `n_items` count the distinct users and items in the recommendations. `mean_popularity` is the mean
    number of `training` interactions of a recommended item. A hit is one of the distinct `test_pairs` whose item
    was recommended to its user.
    """
    # Recommendation lists are short and already partitioned by user. Matching the item with a range predicate instead
    # of a second join key avoids reshuffling them.
    is_hit = (F.col("user_id") == F.col("tested_user")) & F.col("item_id").between(
        F.col("hit"), F.col("hit")
    )
    joined = recommendations.select(*INTERACTION_KEYS, "place").join(
        test_pairs.select(INTERACTION_KEYS).toDF("tested_user", "hit"), is_hit, "left"
    )
    item_stats = joined.groupBy("item_id").agg(
        F.count("*").alias("n_listed"),
        F.count_if(F.col("place") == 1).alias("n_first"),
        F.count("hit").alias("n_hits"),
    )
    item_stats = item_stats.join(
        degrees(training, "item_id", "popularity"), "item_id", "left"
    )
    total_popularity = total(F.col("n_listed").cast("double") * F.col("popularity"))
    metrics = item_stats.agg(
        total("n_first").alias("n_users"),
        F.count("*").alias("n_items"),
        F.try_divide(total_popularity, F.sum("n_listed")).alias("mean_popularity"),
        total("n_hits").alias("n_hits"),
    )
    metrics = metrics.withColumn("n_test", test_pairs.agg(F.count("*")).scalar())
    return metrics.withColumn("hit_rate", F.try_divide("n_hits", "n_test"))


def _residual(prediction_col: str) -> Column:
    return F.col("rating") - F.col(prediction_col)
