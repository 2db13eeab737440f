"""Train/test splits that avoid data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import is_finite, total, seeded_uniform
from corater.operators.matrix import (
    INTERACTION_KEYS,
    ENTITY_KINDS,
    get_latest_ratings,
    filter_valid_ratings,
    drop_null_ids,
)
from corater.operators.skew import enrich_by_key, skew_join
from corater.scratch import materialize

TRAIN, TEST, RERATED = "train", "test", "rerated"


def exclude_holdout(
    ratings: DataFrame, holdout: DataFrame, only_zero_ratings: bool = False
) -> DataFrame:
    """Return the valid ratings whose (user, item) pair is not in `holdout`. Duplicate rows are kept.

    With `only_zero_ratings`, a holdout pair's rows are removed only if rated exactly 0. Use this for files
    where held-out ratings were masked with 0; on any others it leaks test data into training.
    """
    valid = filter_valid_ratings(ratings)
    test_pairs = drop_null_ids(holdout).select(INTERACTION_KEYS).distinct()
    if not only_zero_ratings:
        return skew_join(valid, test_pairs, INTERACTION_KEYS, "left_anti")
    is_zero = F.col("rating") == 0
    return valid.filter(~is_zero).unionByName(
        skew_join(valid.filter(is_zero), test_pairs, INTERACTION_KEYS, "left_anti")
    )


def audit_leakage(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count test pairs by whether they leak, and whether their user and item remain once the holdout is removed."""
    rows = ratings.select(*INTERACTION_KEYS, "rating", F.lit(False).alias("tested"))
    rows = rows.unionByName(
        holdout.select(*INTERACTION_KEYS, F.lit(True).alias("tested")),
        allowMissingColumns=True,
    )
    pair_counts = (
        drop_null_ids(rows)
        .groupBy(INTERACTION_KEYS)
        .agg(
            F.count_if("tested").alias("n_test_rows"),
            F.count_if(~F.col("tested")).alias("n_leaked_rows"),
            F.count_if(F.col("rating") == 0).alias("n_zero_rows"),
            F.count_if(is_finite("rating")).alias("n_valid_rows"),
        )
    )
    pair_counts = materialize(pair_counts)
    train_pairs = pair_counts.filter(
        (F.col("n_test_rows") == 0) & (F.col("n_valid_rows") > 0)
    )
    test_pairs = pair_counts.filter(F.col("n_test_rows") > 0).withColumn(
        "leaked", F.col("n_leaked_rows") > 0
    )
    for kind in ENTITY_KINDS:
        known_ids = (
            train_pairs.select(f"{kind}_id")
            .distinct()
            .withColumn(f"{kind}_known", F.lit(True))
        )
        test_pairs = enrich_by_key(test_pairs, known_ids, f"{kind}_id").fillna(
            {f"{kind}_known": False}
        )
    return test_pairs.groupBy("leaked", "user_known", "item_known").agg(
        F.count("*").alias("n_pairs"),
        *(
            total(name).alias(name)
            for name in ("n_test_rows", "n_leaked_rows", "n_zero_rows")
        ),
    )


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings with a `split` column that holds out the last item of each user with two or more."""
    latest = materialize(get_latest_ratings(ratings))
    last_item = F.max(F.struct("rated_at", "item_id"))["item_id"]
    holdout_items = latest.groupBy("user_id").agg(
        F.when(F.count("*") > 1, last_item).alias("held_item")
    )
    split = F.when(F.col("item_id") == F.col("held_item"), TEST).otherwise(TRAIN)
    return (
        enrich_by_key(latest, holdout_items, "user_id")
        .withColumn("split", split)
        .drop("held_item")
    )


def random_holdout(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return the valid ratings with a random `split` per (user, item), determined only by the ids and the seed."""
    split = F.when(
        seeded_uniform(seed, *INTERACTION_KEYS) < test_fraction, TEST
    ).otherwise(TRAIN)
    return filter_valid_ratings(ratings).withColumn("split", split)


def time_holdout(ratings: DataFrame, is_recent: Column) -> DataFrame:
    """Return the valid ratings with a `split` column that assigns earlier rows to train and recent rows to test.

    A recent row whose (user, item) pair was also rated earlier is labelled 'rerated' and belongs to neither set.
    """
    earlier, recent = (
        filter_valid_ratings(ratings).filter(condition)
        for condition in (~is_recent, is_recent)
    )
    train_pairs = (
        earlier.select(INTERACTION_KEYS).distinct().withColumn("split", F.lit(RERATED))
    )
    labelled_recent = enrich_by_key(recent, train_pairs, INTERACTION_KEYS).fillna(
        {"split": TEST}
    )
    return earlier.withColumn("split", F.lit(TRAIN)).unionByName(labelled_recent)


def get_train_test(split_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (train, test) DataFrames defined by the `split` column."""
    train, test = (
        split_rows.filter(F.col("split") == name).drop("split")
        for name in (TRAIN, TEST)
    )
    return train, test


def with_fold(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Return the valid ratings with a `fold` column: (user_id + item_id) mod `n_folds`, computed without overflow."""
    modulus = F.lit(n_folds)
    fold = (F.pmod("user_id", modulus) + F.pmod("item_id", modulus)) % modulus
    return filter_valid_ratings(ratings).withColumn("fold", fold.cast("int"))
