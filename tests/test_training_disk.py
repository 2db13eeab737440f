"""Test peak disk usage during ALS training."""

from __future__ import annotations

import pytest

from corater.operators import als
from tests.comparison import assert_rows, collect_rows
from tests.test_training import generate_ratings
from tests.workload import measured


@pytest.mark.parametrize("fit", [als.TrainingSet.fit, als.TrainingSet.fit_implicit])
def test_large_fit_limits_peak_shuffle_size_without_changing_model(
    spark, monkeypatch, fit
):
    monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", 5000)
    monkeypatch.setattr(als, "ROWS_PER_LANE", 44)
    training_set = als.TrainingSet(generate_ratings(spark, 15_000))
    original_materialize = als.materialize
    shuffled_bytes = []

    def materialize_and_measure(*args):
        with measured(spark) as metrics:
            materialized = original_materialize(*args)
        shuffled_bytes.append(metrics.shuffled_bytes)
        return materialized

    monkeypatch.setattr(als, "materialize", materialize_and_measure)
    expected = collect_rows(fit(training_set, als.AlsSettings(iterations=4)).vectors)
    baseline_bytes = shuffled_bytes.pop()

    training_set.n_rows = 10**8
    assert_rows(fit(training_set, als.AlsSettings(iterations=4)).vectors, expected)
    assert 0 < max(shuffled_bytes) < baseline_bytes / 2


def test_splitting_hot_keys_does_not_reshuffle_ratings(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(als, "MAX_ROWS_PER_BLOCK", 5000)
    with measured(spark) as baseline_metrics:
        als.TrainingSet(generate_ratings(spark, 15_000))
    monkeypatch.setattr(als, "ROWS_PER_LANE", 40)
    with measured(spark) as split_metrics:
        als.TrainingSet(generate_ratings(spark, 15_000))
    assert 0 < split_metrics.shuffled_rows < baseline_metrics.shuffled_rows + 15_000
