"""Queries on raw text files: ingestion, validation and three end-to-end jobs.

The files are read as tables with one row per line: `rating_lines` for training, `holdout_lines` for testing,
and `pair_lines` for the ground truth used to evaluate searches. `corater.jobs` can also read the files directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard, SimilarityMeasure
from corater.jobs import loading
from corater.jobs.rating_report import build_report_from_lines
from corater.jobs.similar_items import search_lines
from corater.operators.schemes import COSINE_SCHEME, JACCARD_SCHEME, LSHScheme
from corater.plans.inputs import resolve_output_folder
from corater.session import run_in_parallel
from corater.sources import lines
from corater.sources.formats import (
    INTERACTION_FORMAT,
    PAIR_FORMAT,
    TEST_FORMAT,
    TRAIN_FORMAT,
    LineFormat,
    ParsedLines,
    parse_lines,
)
from corater.sources.tables import read_table


def jaccard_similar_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Find similar item pairs in the rating files by Jaccard similarity, and report precision and recall.

    Runs the LSH search with ten bands of five affine hashes. Writes sorted `pairs`, malformed lines to `quarantine`,
    and a `report` with the first three pairs and quality metrics against the 'jaccard' ground truth in `pair_lines`.
    Returns (item_a, item_b, similarity), with each pair's ids ordered as in the output files.
    """
    return _run_search(spark, data_dir, output, Jaccard(threshold), JACCARD_SCHEME)


def cosine_similar_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Find similar item pairs in the rating files by binary cosine similarity, and report precision and recall.

    Like `jaccard_similar_items`, but evaluated against the 'cosine' ground truth. Uses bands of three hashes, since
    cosine needs less overlap to reach the same threshold. Returns (item_a, item_b, similarity).
    """
    return _run_search(spark, data_dir, output, Cosine(threshold), COSINE_SCHEME)


def als_rating_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    true_holdout: bool = False,
) -> DataFrame:
    """Train an ALS model, predict the test ratings, and report RMSE and a five-bin error histogram.

    Training rows for test pairs are excluded only if rated 0, unless `true_holdout` excludes them all. Writes the
    `model`, raw `predictions`, `quarantine` and `report`, and returns the report as (bin, n, n_test, n_scored,
    rmse, raw_rmse). The bins and `rmse` use predictions min-max scaled to the 1 to 5 rating range.
    """
    train, test = run_in_parallel(
        spark,
        lambda: _parse_table(spark, data_dir, "rating_lines", TRAIN_FORMAT),
        lambda: _parse_table(spark, data_dir, "holdout_lines", TEST_FORMAT),
    )
    return build_report_from_lines(
        train, test, resolve_output_folder(spark, output), true_holdout=true_holdout
    )


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training lines with every copy of the header removed, as (line_id, file_name, line)."""
    return lines.drop_header_lines(read_table(spark, data_dir, "rating_lines"))


def read_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the rating files as distinct user-item interactions with line counts.

    A line is valid if it starts with two ids. Writes `interactions` and `quarantine`, and returns (user_id, item_id,
    n_lines).
    """
    parsed = _parse_table(spark, data_dir, "rating_lines", INTERACTION_FORMAT)
    return loading.load_interactions(parsed, resolve_output_folder(spark, output))


def read_train_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the four-field training files into a typed table, quarantining malformed lines.

    Writes `ratings` and `quarantine`, and returns (line_id, user_id, item_id, rating) for each valid line.
    """
    return loading.load_ratings(
        _parse_table(spark, data_dir, "rating_lines", TRAIN_FORMAT),
        resolve_output_folder(spark, output),
    )


def read_test_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three-field test files into a typed table, quarantining malformed lines.

    Writes `ratings` and `quarantine`, and returns (line_id, user_id, item_id, rating) for each valid line.
    """
    return loading.load_ratings(
        _parse_table(spark, data_dir, "holdout_lines", TEST_FORMAT),
        resolve_output_folder(spark, output),
    )


def read_truth_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the headerless ground-truth pair lists used to evaluate each search.

    Pair order is not normalized, so a reversed pair is a separate row. Writes `pairs` and `quarantine`, and returns
    (metric, item_a, item_b, n_lines).
    """
    return loading.load_truth_pairs(
        _parse_table(spark, data_dir, "pair_lines", PAIR_FORMAT),
        resolve_output_folder(spark, output),
    )


def validate_input_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the lines in each training and test file by validation status, as a check before a long run.

    Returns (source, file_name, n_lines, n_header, n_bad_width, n_bad_id, n_bad_rating, n_good, first_bad_line_id,
    passes). With `strict`, the first malformed line raises `MalformedInputError` instead.
    """
    summaries = []
    for source, line_format in (
        ("rating_lines", TRAIN_FORMAT),
        ("holdout_lines", TEST_FORMAT),
    ):
        parsed = parse_lines(read_table(spark, data_dir, source), line_format)
        if strict:
            parsed.require_clean()
        summaries.append(
            parsed.file_summary().select(F.lit(source).alias("source"), "*")
        )
    train_summary, test_summary = summaries
    return train_summary.union(test_summary)


def _parse_table(
    spark: SparkSession, data_dir: str, table: str, line_format: LineFormat
) -> ParsedLines:
    return parse_lines(read_table(spark, data_dir, table), line_format).stored()


def _run_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    measure: SimilarityMeasure,
    scheme: LSHScheme,
) -> DataFrame:
    parsed = _parse_table(spark, data_dir, "rating_lines", INTERACTION_FORMAT)
    ground_truth = parse_lines(
        read_table(spark, data_dir, "pair_lines").filter(
            F.col("metric") == measure.name
        ),
        PAIR_FORMAT,
    )
    return search_lines(
        parsed, resolve_output_folder(spark, output), measure, scheme, ground_truth
    ).pairs
