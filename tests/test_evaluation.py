from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from corater.operators import evaluation
from corater.plans import prediction
from corater.sources.sinks import read_report
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.made_up import INVALID_VECTORS, read_rows

PREDICTIONS_SCHEMA = "rating double, prediction double"


def read_factor_vectors(data_dir):
    return [
        brute_force.filter_valid_vectors(read_rows(data_dir, name))
        for name in ("user_factors", "item_factors")
    ]


def test_errors_on_bin_boundaries(spark):
    predictions_df = spark.createDataFrame(
        [(1.0, 0.0), (4.0, 5.0), (2.0, 4.0), (4.0, 2.0), (1.0, 6.0), (1.0, 8.0)],
        PREDICTIONS_SCHEMA,
    )
    errors_df = evaluation.with_prediction_errors(predictions_df).select(
        "scaled_prediction", "abs_error"
    )
    assert_rows(
        errors_df,
        [(1.0, 0.0), (3.5, 0.5), (3.0, 1.0), (2.0, 2.0), (4.0, 3.0), (5.0, 4.0)],
    )
    report_df = evaluation.error_report(predictions_df).select(
        "bin", "n", "n_scored", "rmse"
    )
    assert_rows(
        report_df,
        [(bin_index, n, 6, 2.245366) for bin_index, n in enumerate([2, 1, 1, 1, 1])],
        tolerance=1e-6,
    )


def test_large_error_falls_in_last_bin(spark):
    predictions_df = spark.createDataFrame(
        [(1e100, 0.0), (5.0, 1.0)], PREDICTIONS_SCHEMA
    )
    assert_rows(evaluation.error_histogram(predictions_df), enumerate([1, 0, 0, 0, 1]))


def test_constant_predictions_cannot_be_rescaled_or_calibrated(spark):
    predictions_df = spark.createDataFrame([(2.0, 6.0), (2.0, 6.0)], PREDICTIONS_SCHEMA)
    assert_rows(evaluation.error_histogram(predictions_df), enumerate([0] * 5))
    assert_rows(
        evaluation.fit_linear_calibration(predictions_df), [(2, None, None, 4.0, None)]
    )
    assert_rows(
        evaluation.rating_rmse(predictions_df),
        [
            ("raw", 2, 6.0, 6.0, 16.0, 4.0),
            ("scaled", 2, None, None, None, None),
            ("clamped", 2, 5.0, 5.0, 9.0, 3.0),
        ],
    )


def test_calibration_recovers_exact_linear_fit(spark):
    predictions_df = spark.createDataFrame(
        [(2.0 * x - 1, float(x)) for x in range(3)], PREDICTIONS_SCHEMA
    )
    assert_rows(
        evaluation.fit_linear_calibration(predictions_df).drop("rmse_before"),
        [(3, 2.0, -1.0, 0.0)],
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_error_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    errors = sorted(
        map(
            abs,
            brute_force.compute_residuals(
                read_rows(data_dir, "holdout_ratings"), *read_factor_vectors(data_dir)
            ),
        )
    )
    rows = collect_rows(prediction.error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [(pct, len(errors)) for pct in (50, 90, 95, 99)]
    for pct, n, error in rows:
        tolerance = 0.001 * n + 1
        assert error in errors
        assert (
            bisect_left(errors, error) + 1 - tolerance
            <= n * pct / 100
            <= bisect_right(errors, error) + tolerance
        )


def test_reports_dropped_requests_and_invalid_vectors(spark, odd_tables, tmp_path):
    requests, (user_factors, item_factors) = read_rows(
        odd_tables, "holdout_ratings"
    ), read_factor_vectors(odd_tables)
    prediction.predict_ratings(spark, odd_tables, str(tmp_path))
    assert read_report(spark, str(tmp_path / "report")) == {
        "n_requests": len(requests),
        "n_dropped_requests": sum(
            user not in user_factors or item not in item_factors
            for user, item, _ in requests
        ),
        "n_unusable_user_vectors": len(INVALID_VECTORS),
        "n_unusable_item_vectors": len(INVALID_VECTORS),
    }
