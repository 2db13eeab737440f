from __future__ import annotations

import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import PySparkException
from corater.operators import als
from corater.operators.evaluation import raw_rmse
from corater.operators.matrix import INTERACTION_KEYS
from corater.operators.model import FactorModel
from corater.scratch import scratch_scope
from corater.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, collect_vectors
from tests.made_up import read_rows, write_tables

RATINGS_SCHEMA = "user_id long, item_id long, rating double"


def read_training_and_holdout(data_dir):
    holdout = read_rows(data_dir, "holdout_ratings")
    return (
        brute_force.exclude_holdout(
            brute_force.valid(read_rows(data_dir, "ratings")), holdout
        ),
        holdout,
    )


def assert_good_fit(model, rows, settings=als.AlsSettings()):
    """Assert that user factors are optimal given the item factors and the loss is at most 1% above a reference fit."""
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    optimal_users = brute_force.solve_ridge(rows, items, settings.penalty)
    assert users.keys() == optimal_users.keys() and items.keys() == {
        row[1] for row in rows
    }
    assert max(np.abs(users[user] - optimal_users[user]).max() for user in users) < 1e-3
    reference_factors = brute_force.fit(
        rows, settings.rank, settings.iterations, settings.penalty
    )
    assert brute_force.cost(rows, users, items) <= 1.01 * brute_force.cost(
        rows, *reference_factors
    )


def test_failed_publish_leaves_previous_model_loadable(spark, tmp_path):
    def make_model(factor_expr):
        users, items = (
            spark.range(1).selectExpr(f"id {key}", f"array({factor_expr}) features")
            for key in INTERACTION_KEYS
        )
        return FactorModel(users, items, rank=1)

    path = str(tmp_path / "model")
    make_model("1F").publish(path)
    with pytest.raises(PySparkException, match="stopped"):
        make_model("float(raise_error('stopped'))").publish(path)
    assert_rows(FactorModel.load(spark, path).users, [(0, [1.0])])
    make_model("2F").publish(path)
    assert_rows(FactorModel.load(spark, path).users, [(0, [2.0])])


def test_model_is_independent_of_partitioning(
    spark, monkeypatch, configure, small_tables
):
    ratings = read_table(spark, small_tables, "ratings")
    single_block_factors = collect_rows(als.train(ratings).vectors)

    monkeypatch.setattr(als, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", 900)
    configure({"spark.sql.shuffle.partitions": "3"})
    partitioned_model = als.train(ratings.repartition(5))
    assert_rows(partitioned_model.vectors, single_block_factors, tolerance=1e-4)
    assert_good_fit(
        partitioned_model, brute_force.valid(read_rows(small_tables, "ratings"))
    )


def test_training_handles_empty_blocks_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(als, "ROWS_PER_LANE", 3)
    monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", 1)
    monkeypatch.setattr(als, "HALF_ROUNDS_PER_CHECKPOINT", 1)
    rows = [(1, 7, 4.0)] * 3 + [(2, 7, 2.0)] * 2 + [(3, 8, 1.0)]
    with scratch_scope(spark):
        model = als.train(
            spark.createDataFrame(rows, RATINGS_SCHEMA),
            als.AlsSettings(rank=2, iterations=3),
        )
        optimal_users = brute_force.solve_ridge(rows, collect_vectors(model.items))
        assert_rows(
            model.users,
            [(user, vector.tolist()) for user, vector in optimal_users.items()],
            tolerance=1e-6,
        )
        # Four tables remain: the ids, the user blocks, the item blocks and the model.
        assert (
            len(
                list(
                    Path(urlparse(model.users.inputFiles()[0]).path)
                    .parents[1]
                    .iterdir()
                )
            )
            == 4
        )


def test_recovers_low_rank_matrix(spark):
    rows = [
        (user, item, (1 + user % 5 / 4) * (1 + item % 4 / 2))
        for user in range(60)
        for item in range(40)
    ]
    holdout = [row for row in rows if (row[0] + 3 * row[1]) % 7 == 0]
    model = als.train(
        spark.createDataFrame(
            brute_force.exclude_holdout(rows, holdout), RATINGS_SCHEMA
        ),
        als.AlsSettings(penalty=0.01),
    )
    n_scored, rmse = raw_rmse(
        model.score(spark.createDataFrame(holdout, RATINGS_SCHEMA))
    ).first()
    assert n_scored == len(holdout) and rmse < 0.1


def generate_ratings(spark, n_rows=60_000):
    user_expr = f"pmod(xxhash64(id), {n_rows // 8}) user_id"
    item_expr = f"pmod(xxhash64(id, 1), {n_rows // 30}) item_id"
    return spark.range(n_rows).selectExpr(
        user_expr, item_expr, "double(1 + id % 5) rating"
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_training_cleans_up_shuffle_files_incrementally(spark, monkeypatch):
    monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", 1500)
    training_set = als.TrainingSet(generate_ratings(spark, 3000))
    original_materialize = als.materialize
    shuffle_counts = []
    existing_files = list_shuffle_files(spark)

    def materialize_and_count(*args):
        materialized = original_materialize(*args)
        shuffle_counts.append(
            len(
                {
                    path.name.split("_")[1]
                    for path in list_shuffle_files(spark) - existing_files
                }
            )
        )
        return materialized

    monkeypatch.setattr(als, "materialize", materialize_and_count)
    training_set.fit()
    assert max(shuffle_counts) < 2 * als.HALF_ROUNDS_PER_CHECKPOINT
