from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corater.operators.audiences import (
    PART_SIZE,
    Audiences,
    heavy_keys,
    with_user_degree,
)
from tests.comparison import assert_rows, collect_rows
from tests.made_up import create_interactions_df, generate_random_audiences


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", 4)


def create_edge_case_interactions(spark, audiences):
    """Create interactions with null-ID rows and one row duplicated so often that most of its item's parts are empty."""
    item = min(audiences, key=lambda item: len(audiences[item]))
    edge_case_rows = [(min(audiences[item]), item)] * 500 + [
        (None, item),
        (1, None),
        (None, None),
    ]
    return create_interactions_df(spark, audiences).union(
        spark.createDataFrame(edge_case_rows, "user_id long, item_id long")
    )


def test_user_arrays_of_popular_item_do_not_exceed_part_size(spark):
    ratings = spark.range(300_000).select(
        F.col("id").alias("user_id"), F.lit(7).cast("long").alias("item_id")
    )
    n_users, max_array_size = (
        Audiences.of(ratings)
        .rows.agg(F.sum(F.size("users")), F.max(F.size("users")))
        .first()
    )
    assert n_users == 300_000 and max_array_size <= PART_SIZE


def test_overlap_counts_are_exact_for_split_audiences(spark, small_parts):
    audiences = generate_random_audiences(seed=2, n_items=40)
    items = [*audiences.items(), (-99, set())]
    expected = [
        (a, b, len(x), len(y), len(x & y)) for (a, x), (b, y) in combinations(items, 2)
    ]
    pairs_df = spark.createDataFrame(
        [pair[:2] for pair in expected], "item_a long, item_b long"
    )
    assert_rows(
        Audiences.of(create_edge_case_interactions(spark, audiences)).measure(pairs_df),
        expected,
    )


def test_user_degree_is_consistent_and_exact_or_upper_bound(spark, small_parts):
    audiences = generate_random_audiences(seed=3, n_items=40)
    interactions = [(user, item) for item, users in audiences.items() for user in users]
    ratings = create_edge_case_interactions(spark, audiences)
    true_degrees = Counter(user for user, _ in interactions)

    rows = collect_rows(with_user_degree(ratings, heavy_keys(ratings, "user_id")))
    assert sorted(row[:2] for row in rows) == sorted(interactions)
    assert len({(user, degree) for user, _, degree in rows}) == len(true_degrees)
    assert all(
        degree == true_degrees[user] if degree <= 4 else degree >= true_degrees[user]
        for user, _, degree in rows
    )
