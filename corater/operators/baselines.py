"""Mean and bias predictors, used as baselines for the factor model and as cold-start fallbacks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.audiences import heavy_keys
from corater.operators.matrix import INTERACTION_KEYS
from corater.operators.model import FactorModel
from corater.operators.skew import (
    enrich_by_key,
    explode_salts,
    hash_salt,
    repartition_by_keys,
)
from corater.scratch import drop_materialized, materialize, materialize_measured


def predict_with_fallback(
    model: FactorModel, training: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return (user_id, item_id, source, prediction) for every request.

    `source` is the first available predictor, in order: 'model', 'item_mean', 'user_mean', 'global_mean'.
    """
    training = materialize(training.select(*INTERACTION_KEYS, "rating"))
    predictions = model.answer(requests).withColumnRenamed("prediction", "model")
    for entity in ("item", "user"):
        means = training.groupBy(f"{entity}_id").agg(
            F.avg("rating").alias(f"{entity}_mean")
        )
        predictions = enrich_by_key(predictions, means, f"{entity}_id")
    sources = ["model", "item_mean", "user_mean"]
    return predictions.select(
        *INTERACTION_KEYS,
        F.coalesce(
            *(F.when(F.isnotnull(name), name) for name in sources), F.lit("global_mean")
        ).alias("source"),
        F.coalesce(*sources, training.agg(F.avg("rating")).scalar()).alias(
            "prediction"
        ),
    )


def predict_bias_baseline(
    training: DataFrame, requests: DataFrame, iterations: int = 5, damping: float = 5
) -> DataFrame:
    """Return (user_id, item_id, prediction), predicting the global mean plus user and item biases.

    Each iteration fits the item biases and then the user biases. `damping` is added to the rating counts,
    which shrinks biases estimated from few ratings towards 0.
    """
    if iterations < 1:
        raise ValueError("The baseline needs at least one iteration.")
    cells = training.groupBy(INTERACTION_KEYS).agg(
        F.sum("rating").alias("stars"), F.count("*").alias("n")
    )
    cells, (global_mean,) = materialize_measured(
        cells, F.try_divide(F.sum("stars"), F.sum("n"))
    )
    global_mean = F.lit(global_mean).cast("double")

    def fit_biases(
        df: DataFrame, key: str, previous_biases: DataFrame | None
    ) -> DataFrame:
        residual = F.sum(F.col("stars") - F.col("n") * (global_mean + F.col("offset")))
        biases = materialize(
            df.groupBy(key).agg((residual / (F.sum("n") + damping)).alias("offset"))
        )
        drop_materialized(previous_biases)
        return biases

    with _prepare_salted_join(
        cells, *INTERACTION_KEYS
    ) as join_users, _prepare_salted_join(
        cells, *reversed(INTERACTION_KEYS)
    ) as join_items:
        user_biases = item_biases = None
        for _ in range(iterations):
            df = (
                cells.withColumn("offset", F.lit(0.0))
                if user_biases is None
                else join_users(user_biases)
            )
            item_biases = fit_biases(df, "item_id", item_biases)
            user_biases = fit_biases(join_items(item_biases), "user_id", user_biases)

    df = requests.withColumn("prediction", global_mean)
    for key, biases in (("user_id", user_biases), ("item_id", item_biases)):
        df = enrich_by_key(df, biases, key)
        df = df.select(
            *INTERACTION_KEYS,
            (F.col("prediction") + F.coalesce("offset", F.lit(0.0))).alias(
                "prediction"
            ),
        )
    return df


@contextmanager
def _prepare_salted_join(
    cells: DataFrame, key: str, other: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized rating matrix `cells` to a lookup table on `key`.

    The cells are salted and shuffled only once, so the join can be reused across iterations.
    """
    hot_keys = heavy_keys(cells, key)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return enrich_by_key(df, hot_keys, key).fillna({"parts": 1})

    def join_lookup(lookup: DataFrame) -> DataFrame:
        return salted.join(
            with_salt_count(lookup).withColumn("part", explode_salts(F.col("parts"))),
            [key, "part"],
        )

    salted = (
        with_salt_count(cells)
        .withColumn("part", hash_salt(other, "parts"))
        .drop("parts")
    )
    salted = (
        repartition_by_keys(salted, key, "part")
        .sortWithinPartitions(key, "part")
        .persist()
    )
    try:
        yield join_lookup
    finally:
        salted.unpersist()
