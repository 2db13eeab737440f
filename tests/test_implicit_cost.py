"""Test how often implicit ALS training materializes intermediate results."""

from __future__ import annotations

from unittest.mock import Mock

from corater.operators import als


def test_implicit_training_does_not_materialize_every_half_iteration(
    spark, monkeypatch
):
    training_set = als.TrainingSet.of_interactions(
        spark.range(70).selectExpr("id % 10 user_id", "id % 7 item_id")
    )
    monkeypatch.setattr(als, "materialize", Mock(wraps=als.materialize))
    assert training_set.fit_implicit(als.AlsSettings(iterations=3)).users.count() == 10
    assert als.materialize.call_count == 1
