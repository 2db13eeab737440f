"""Test the cost of incrementally merging a batch into the pair table."""

from __future__ import annotations

from unittest.mock import Mock

from corater.functions.measures import Cosine
from corater.jobs.pair_table import PairTable
from corater.operators import incremental
from tests.comparison import assert_rows


def test_reads_audiences_only_for_pairs_with_sufficient_new_overlap(
    spark, monkeypatch, tmp_path
):
    def create_ratings(item, start, end):
        return spark.range(start, end).selectExpr("id user_id", f"{item}L item_id")

    table = PairTable(spark, str(tmp_path), Cosine())
    table.add_ratings(
        0, create_ratings(1, 0, 2000).union(create_ratings(2, 1001, 3001))
    )
    monkeypatch.setattr(incremental, "Audiences", Mock(wraps=incremental.Audiences))
    assert table.add_ratings(
        1, create_ratings(1, 5000, 5010).union(create_ratings(2, 5009, 5019))
    ).isEmpty()
    incremental.Audiences.of.assert_not_called()
    assert_rows(
        table.add_ratings(
            2, create_ratings(1, 6000, 6010).union(create_ratings(2, 6000, 6010))
        ),
        [(1, 2, "added", None, 0.5)],
    )
