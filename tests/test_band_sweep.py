"""Performance tests for the LSH band width sweep."""

from __future__ import annotations

from unittest.mock import Mock

from corater.functions.measures import Jaccard
from corater.operators import audiences, search_cost, search_quality
from corater.operators.schemes import AffineScheme
from corater.scratch import materialize
from tests.comparison import assert_rows
from tests.workload import measured


def test_sweep_joins_signatures_once_for_all_band_widths(spark, monkeypatch):
    monkeypatch.setattr(search_quality, "attach", Mock(wraps=search_quality.attach))
    ratings = spark.range(40).selectExpr("id DIV 2 user_id", "id item_id")
    sweep = search_quality.sweep_band_widths(
        ratings, Jaccard(), [AffineScheme(4, width) for width in (2, 3)]
    )
    assert_rows(
        sweep.select("band_width", "n_true", "n_found"), [(2, 20, 20), (3, 20, 20)]
    )
    assert search_quality.attach.call_count == 1


def test_sweep_scans_ratings_twice(spark):
    n_rows = 50_000
    ratings = materialize(
        spark.range(n_rows).selectExpr("id DIV 2 user_id", "id % 100 item_id")
    )
    with measured(spark) as metrics:
        sweep = search_quality.sweep_band_widths(
            ratings, Jaccard(), [AffineScheme(4, 2)]
        )
    assert_rows(sweep.select("n_true", "n_found"), [(50, 50)])
    assert 2 * n_rows <= metrics.read_rows < 2.5 * n_rows


def test_signatures_are_not_rescanned_after_bucketing(spark):
    n_items = 1000
    signatures = materialize(
        spark.range(n_items).selectExpr(
            "id item_id", "array(greatest(id, 2), id) signature"
        )
    )
    with measured(spark) as metrics:
        assert search_cost.count_candidates(signatures, AffineScheme(1, 1)) == 3
    assert 0 < metrics.read_rows < 2.5 * n_items


def test_skew_detection_separates_users_and_items_counts_duplicates_and_ignores_null_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(audiences, "PART_SIZE", 2)
    rows = (
        [(1, 1)] * 3
        + [(1, 2), (1, 3), (2, 2), (3, 3)]
        + [(None, 2), (2, None), (None, None)] * 3
    )
    ratings = spark.createDataFrame(rows, "user_id long, item_id long")
    skewed_users, skewed_items = audiences.find_skewed_users_and_items(ratings)
    assert_rows(skewed_users.select("user_id", "parts"), [(1, 4)])
    assert_rows(skewed_items.select("item_id", "parts"), [(1, 2)])
    assert all(
        df.isEmpty() for df in audiences.find_skewed_users_and_items(ratings.limit(0))
    )
