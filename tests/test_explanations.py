"""Test prediction explanations against a reference that fits one ridge regression per item in a user's history."""

from __future__ import annotations

from collections import defaultdict

import pytest

from corater.functions.vectors import random_vector
from corater.operators import explanations, skew
from corater.plans.prediction import explain_predictions
from tests import brute_force, made_up
from tests.comparison import assert_rows
from tests.workload import measured


@pytest.mark.parametrize(
    ("tables", "rows_per_lane"),
    [("small_tables", skew.ROWS_PER_LANE), ("odd_tables", 2)],
)
def test_contribution_equals_prediction_with_other_ratings_zeroed(
    request, spark, monkeypatch, tables, rows_per_lane
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    data_dir = request.getfixturevalue(tables)
    item_factors = brute_force.filter_valid_vectors(
        made_up.read_rows(data_dir, "item_factors")
    )
    holdout = made_up.read_rows(data_dir, "holdout_ratings")
    histories = defaultdict(list)
    ratings = brute_force.valid(made_up.read_rows(data_dir, "ratings"))
    for user, item, stars, *_ in brute_force.exclude_holdout(ratings, holdout):
        if item in item_factors:
            histories[user].append((item, stars))

    def predict(user: int, item: int, only: int | None = None) -> float:
        rows = [
            (user, rated_id, stars if only in (None, rated_id) else 0.0)
            for rated_id, stars in histories[user]
        ]
        return float(
            brute_force.solve_ridge(rows, item_factors)[user] @ item_factors[item]
        )

    expected = []
    for user, item in {
        row[:2] for row in holdout if row[0] in histories and row[1] in item_factors
    }:
        contributions = {
            rated_id: predict(user, item, only=rated_id)
            for rated_id, _ in histories[user]
        }
        top_items = sorted(
            contributions,
            key=lambda rated_id: (-round(abs(contributions[rated_id]), 11), rated_id),
        )[:3]
        expected += [
            (user, item, rank, rated_id, contributions[rated_id], predict(user, item))
            for rank, rated_id in enumerate(top_items, 1)
        ]
    assert expected
    assert_rows(explain_predictions(spark, data_dir), expected)


def test_histories_spanning_partitions_are_not_expanded_to_normal_equations_before_shuffle(
    spark,
):
    features = random_vector("id", rank=10, seed=0).alias("features")
    features_df = spark.range(32_000, numPartitions=16).select("id", features)
    history_df = features_df.selectExpr(
        "id % 2000 user_id", "features", "3D stars", "1L n_rows"
    )
    query_pairs_df = features_df.filter("id < 2000").selectExpr(
        "id user_id", "id item_id", "features"
    )
    with measured(spark) as metrics:
        assert (
            explanations._solve_directions(
                query_pairs_df, history_df, rank=10, penalty=0.5
            )
            .toArrow()
            .num_rows
            == 2000
        )
    assert 0 < metrics.shuffled_bytes < 200 * 32_000
