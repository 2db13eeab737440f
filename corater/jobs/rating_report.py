"""Train and evaluate a rating model on raw training and test lines, writing predictions, RMSE and error bins.

The job writes `model`, `predictions`, a `quarantine` for each input and finally `report` to the output directory.
The report is truncated first, so a non-empty report is always consistent with the other outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.jobs.loading import quarantine
from corater.operators import als
from corater.operators.evaluation import error_report
from corater.operators.matrix import INTERACTION_KEYS
from corater.operators.splits import exclude_holdout
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.formats import TEST_FORMAT, TRAIN_FORMAT, ParsedLines, parse_files
from corater.sources.sinks import write_predictions
from corater.sources.tables import create_small_table, write_table

_REPORT_SCHEMA = (
    "bin int, n long, n_test long, n_scored long, rmse double, raw_rmse double"
)


def build_report_from_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    settings: als.AlsSettings = als.AlsSettings(),
    true_holdout: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run `build_report_from_lines` on text files or directories. With `strict`, an invalid line fails the job."""
    train_lines, test_lines = run_in_parallel(
        spark,
        lambda: parse_files(spark, train_path, TRAIN_FORMAT, strict),
        lambda: parse_files(spark, test_path, TEST_FORMAT, strict),
    )
    return build_report_from_lines(
        train_lines, test_lines, output, settings, true_holdout
    )


def build_report_from_lines(
    train_lines: ParsedLines,
    test_lines: ParsedLines,
    output: str,
    settings: als.AlsSettings = als.AlsSettings(),
    true_holdout: bool = False,
) -> DataFrame:
    """Train, predict and return the report: (bin, n, n_test, n_scored, rmse, raw_rmse).

    The files contain raw predictions; `rmse` and the bins use predictions rescaled to the star rating range. Test
    pairs are excluded from the training data only where they are rated 0, unless `true_holdout` excludes them all.
    """
    empty_report = write_table(
        create_small_table(test_lines.rows.sparkSession, [], _REPORT_SCHEMA),
        f"{output}/report",
    )
    holdout = test_lines.accepted.select(*INTERACTION_KEYS, "rating")
    train_ratings = exclude_holdout(
        train_lines.accepted, holdout, only_zero_ratings=not true_holdout
    )
    model, n_test, *_ = run_in_parallel(
        holdout.sparkSession,
        lambda: als.train(train_ratings, settings),
        holdout.count,
        lambda: quarantine(train_lines, f"{output}/quarantine/train"),
        lambda: quarantine(test_lines, f"{output}/quarantine/test"),
    )
    predictions = materialize(model.score(holdout))
    report, *_ = run_in_parallel(
        predictions.sparkSession,
        lambda: error_report(predictions),
        lambda: write_predictions(predictions, f"{output}/predictions"),
        lambda: model.publish(f"{output}/model"),
    )
    report = report.withColumn("n_test", F.lit(n_test).cast("long"))
    return write_table(report.select(empty_report.columns), f"{output}/report")
