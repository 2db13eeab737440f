"""Test the shuffle volume of generating and evaluating recommendations."""

from __future__ import annotations

from corater.operators import audiences, evaluation, unseen
from corater.operators.skew import top_k
from corater.scratch import materialize
from tests.comparison import assert_rows, collect_rows
from tests.workload import measured

N_ROWS = 20_000


def create_uniform_interactions(spark):
    return spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id DIV 10 user_id", "id % 1000 item_id"
    )


def test_evaluation_does_not_reshuffle_ranked_recommendations(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    interactions_df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id DIV 10 user_id", "id % 10 item_id"
    )
    holdout_df = spark.range(20).selectExpr("id user_id", "id item_id")
    with measured(spark) as metrics:
        report = collect_rows(
            evaluation.evaluate_recommendations(
                top_k(interactions_df, "user_id", ["item_id"], 10),
                interactions_df,
                holdout_df,
            )
        )
    assert report == [(2000, 10, 2000.0, 10, 20, 0.5)]
    assert 0 < metrics.shuffled_rows < 1.5 * N_ROWS


def test_one_skewed_user_does_not_trigger_full_shuffle(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    monkeypatch.setattr(unseen, "HEAD_POSITIONS", 20)
    interactions_df = materialize(
        create_uniform_interactions(spark).union(
            spark.range(50).selectExpr("-1L", "id")
        )
    )
    with measured(spark) as metrics:
        recommendations = collect_rows(
            unseen.recommend_popular_items(interactions_df, k=1)
        )
    assert len(recommendations) == 2001 and (-1, 1, 50, 20) in recommendations
    assert 0 < metrics.shuffled_rows < N_ROWS


def test_exclude_interactions_ignores_duplicates_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(audiences, "PART_SIZE", 2)
    rating_rows = [(1, item) for item in range(9)] * 2 + [
        (2, 1),
        (3, 1),
        (None, 1),
        (3, None),
    ]
    holdout_rows = [(1, 0), (1, 0), (1, 4), (2, 1), (4, 1), (3, None), (None, 1)]
    ratings_df, holdout_df = (
        spark.createDataFrame(rows, "user_id long, item_id long")
        for rows in (rating_rows, holdout_rows)
    )
    assert_rows(
        audiences.exclude_interactions(ratings_df, holdout_df),
        list(set(rating_rows) - set(holdout_rows)),
    )
