"""Test ALS shuffle volume and that sharing factor messages within block groups leaves the model unchanged."""

from __future__ import annotations

import numpy as np
import pytest

from corater.functions.vectors import random_vector
from corater.operators import als, splits
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, collect_vectors
from tests.test_training import RATINGS_SCHEMA, generate_ratings
from tests.workload import measured


@pytest.fixture
def in_blocks(monkeypatch, configure):
    """Return a factory for training sets with `n_blocks` blocks, in groups of at most `max_group_size`."""
    configure({"spark.sql.shuffle.partitions": "1"})

    def make_training_set(ratings, n_blocks, max_group_size):
        monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", ratings.count() // n_blocks)
        monkeypatch.setattr(als, "MIN_ROWS_FOR_GROUPS", 0, raising=False)
        monkeypatch.setattr(als, "MAX_SEATS", max_group_size, raising=False)
        return als.TrainingSet(ratings)

    return make_training_set


def test_block_groups_reduce_shuffle_without_changing_implicit_model(spark, in_blocks):
    models, shuffled_bytes = [], []
    for max_group_size in (1, 4):
        training_set = in_blocks(
            generate_ratings(spark).selectExpr("user_id", "item_id", "1D rating"),
            8,
            max_group_size,
        )
        with measured(spark) as metrics:
            model = training_set.fit_implicit(als.AlsSettings(iterations=2))
        models.append(sorted(collect_rows(model.vectors)))
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert models[0] == models[1]
    assert 0 < shuffled_bytes[1] < 0.6 * shuffled_bytes[0]


def test_ratings_are_shuffled_to_blocks_in_batches(spark, in_blocks):
    with measured(spark) as metrics:
        in_blocks(generate_ratings(spark), 4, max_group_size=1)
    assert 0 < metrics.shuffled_rows < 60_000


def test_refine_is_unaffected_by_uneven_groups_and_split_hot_keys(
    spark, monkeypatch, in_blocks
):
    ratings = generate_ratings(spark, 3000)
    settings = als.AlsSettings(iterations=2)
    items = (
        spark.range(100)
        .select("id", random_vector("id", rank=10, seed=0))
        .toDF("item_id", "features")
    )
    expected = collect_rows(
        in_blocks(ratings, 1, max_group_size=1).refine(items, settings).vectors
    )
    monkeypatch.setattr(als, "ROWS_PER_LANE", 10)
    assert_rows(
        in_blocks(ratings, 5, max_group_size=3).refine(items, settings).vectors,
        expected,
    )


def test_block_groups_handle_empty_blocks_and_full_int64_id_range(
    spark, monkeypatch, in_blocks
):
    min_id = np.iinfo(np.int64).min
    max_id = np.iinfo(np.int64).max
    rows = [(min_id, max_id, 4.0)] * 3 + [
        (max_id, max_id, 2.0),
        (max_id, min_id, 5.0),
        (-1, min_id, 1.0),
    ]
    monkeypatch.setattr(als, "ROWS_PER_LANE", 2)
    for n_blocks in (1, 6):
        model = in_blocks(
            spark.createDataFrame(rows, RATINGS_SCHEMA), n_blocks, max_group_size=3
        ).fit(als.AlsSettings(2, iterations=1))
        optimal_users = brute_force.solve_ridge(rows, collect_vectors(model.items))
        assert_rows(
            model.users,
            [(user, vector.tolist()) for user, vector in optimal_users.items()],
            tolerance=1e-6,
        )


def test_holdout_join_shuffles_only_zero_ratings(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = spark.range(10_000).selectExpr(
        "id user_id", "id % 7 item_id", "if(id % 100 = 0, 0D, 3D) rating"
    )
    training = splits.exclude_holdout(
        ratings, ratings.filter("user_id < 300"), only_zero_ratings=True
    )
    with measured(spark) as metrics:
        users = sorted(row.user_id for row in training.collect())
    assert users == [user for user in range(10_000) if user not in (0, 100, 200)]
    assert 0 < metrics.shuffled_rows < 1000
