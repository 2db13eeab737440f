"""Test the shuffle cost of tuning search parameters."""

from __future__ import annotations

from corater.functions.measures import Jaccard
from corater.operators import tuning
from corater.operators.schemes import AffineScheme, SeededScheme
from tests.comparison import assert_rows, collect_rows
from tests.workload import measured


def test_signatures_of_unmatched_items_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_items, shuffled_bytes = 5000, []
    ratings = spark.range(n_items).selectExpr(
        "IF(id < 20, id DIV 2, id) user_id", "id item_id"
    )
    for width in (1, 41):
        with measured(spark) as metrics:
            assert (
                tuning.tune_search(ratings, Jaccard(), 0.9, [SeededScheme(1, width)])
                .first()
                .n_comparisons
                == 10
            )
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert shuffled_bytes[1] - shuffled_bytes[0] < n_items * 40 * 8 / 10


def test_splitting_audiences_does_not_change_tuning_results(spark, monkeypatch):
    interactions = spark.range(1200).selectExpr(
        "id DIV 60 * 20 + id % 20 user_id", "id DIV 20 item_id"
    )
    ratings = interactions.filter("pmod(xxhash64(user_id, item_id), 5) > 0")
    schemes = [AffineScheme(2, 3), SeededScheme(2, 3)]
    expected = collect_rows(tuning.tune_search(ratings, Jaccard(), 0.9, schemes))
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", 16)
    assert_rows(tuning.tune_search(ratings, Jaccard(), 0.9, schemes), expected)
