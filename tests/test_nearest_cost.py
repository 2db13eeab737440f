"""Test the shuffle volume of top-k similar item search and that packing its lists is lossless."""

from __future__ import annotations

import pytest

from corater.operators import nearest
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.workload import measured


def test_items_without_hot_users_are_ranked_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    uniform_df = spark.range(40_000).selectExpr(
        "id DIV 10 user_id", "pmod(xxhash64(id), 6000) item_id"
    )
    ratings_df = uniform_df.union(
        spark.range(1100).selectExpr("-1L user_id", "id item_id")
    )
    with measured(spark) as metrics:
        assert len(collect_rows(nearest.top_similar_items(ratings_df, k=3))) > 17_000
    assert 0 < metrics.shuffled_rows < 7.5 * 40_000


@pytest.mark.parametrize("part_size", [4, 1024])
def test_packed_lists_preserve_ids_across_int64_range(spark, monkeypatch, part_size):
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", part_size)
    ids = [-(2**63), -(2**40), -1, 0, 127, 128, 2**14, 2**56, 2**63 - 1]
    rows = [
        (user, item)
        for i, item in enumerate(ids)
        for user in range(300)
        if (user + 1) % (i + 2) == 0
    ]
    rows += [(-1, ids[0]), (-1, ids[-1])]
    top_items_df = nearest.top_similar_items(
        spark.createDataFrame(rows, "user_id long, item_id long"), k=3
    )
    assert_rows(
        top_items_df,
        brute_force.find_top_similar(brute_force.group_users_by_item(rows), 3),
    )
