"""Test selecting each user's top-k unseen items from a global ranking."""

from __future__ import annotations

import pytest

from corater.operators import unseen
from tests.comparison import assert_rows
from tests.workload import measured


@pytest.mark.parametrize("head", [3, 1000])
def test_excludes_seen_items_within_and_beyond_ranking_head(spark, monkeypatch, head):
    monkeypatch.setattr(unseen, "HEAD_POSITIONS", head)
    histories = {1: [], 2: [0, 2, 3, 19], 3: range(18), 4: range(20), 5: [4]}
    seen = [(user, item) for user, items in histories.items() for item in items]
    ranking = spark.range(20).selectExpr("id item_id", "id position")
    users = spark.range(1, 6).toDF("user_id")
    recommendations = unseen.top_k_unseen(
        users, ranking, spark.createDataFrame(seen, "user_id long, item_id long"), k=4
    )
    unseen_by_user = {
        user: sorted(set(range(20)) - set(items))[:4]
        for user, items in histories.items()
    }
    expected = [
        (user, *ranked_item)
        for user, items in unseen_by_user.items()
        for ranked_item in enumerate(items, 1)
    ]
    assert_rows(recommendations.select("user_id", "place", "item_id"), expected)


def test_recommendation_rows_are_not_shuffled(spark):
    seen = spark.range(5000).selectExpr(
        "id user_id", "explode(array(0, 1 + id % 200)) item_id"
    )
    with measured(spark) as metrics:
        assert unseen.recommend_popular_items(seen, k=20).toArrow().num_rows == 100_000
    assert 0 < metrics.shuffled_rows < 50_000
