"""Text file sinks and their corresponding readers.

Each output is a folder of part files that is overwritten on rerun. Sorted outputs are range-partitioned,
so reading their files in name order gives a globally sorted result.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.parsing import format_decimal
from corater.scratch import materialize
from corater.sources.folders import claim_output, is_complete
from corater.sources.lines import read_lines

# Header line for each file type.
TRAIN_HEADER = "user,item,rating,time"
TEST_HEADER = "user,item,rating"
PREDICTION_HEADER = "user product prediction"


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Sort pairs into output order: numerically by `item_a`, then `item_b`."""
    return pairs.orderBy("item_a", "item_b")


def preview_pairs(pairs: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first `limit` pairs in output order without a full sort."""
    return sort_pairs(pairs).limit(limit)


def sort_predictions(predictions: DataFrame) -> DataFrame:
    """Sort predictions into output order: numerically by user, then item.

    Each row is materialized with a unique salt so that the sort can spread a skewed key across partitions.
    """
    salted_df = materialize(
        predictions.withColumn("tag", F.monotonically_increasing_id())
    )
    return salted_df.orderBy("user_id", "item_id", "tag").drop("tag")


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write sorted `a,b,similarity` lines without a header."""
    _write_lines(
        sort_pairs(pairs), _concat_fields("item_a", "item_b", "similarity"), path
    )


def write_truth_pairs(pairs: DataFrame, path: str) -> None:
    """Write `a,b` lines without a header, the ground-truth format used to evaluate similarity searches."""
    _write_lines(pairs, _concat_fields("item_a", "item_b"), path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write sorted `(user,item,prediction)` lines, with a header in every part file."""
    line = F.concat(
        F.lit("("), _concat_fields("user_id", "item_id", "prediction"), F.lit(")")
    )
    _write_lines(sort_predictions(predictions), line, path, PREDICTION_HEADER)


def write_train_ratings(ratings: DataFrame, path: str) -> None:
    """Write training files. The time field is `rated_at` in Unix seconds, or 0 if it is null."""
    epoch_seconds = F.coalesce(F.unix_seconds("rated_at"), F.lit(0))
    _write_lines(
        ratings,
        _concat_fields(
            "user_id", "item_id", format_decimal(F.col("rating")), epoch_seconds
        ),
        path,
        TRAIN_HEADER,
    )


def write_test_ratings(ratings: DataFrame, path: str) -> None:
    """Write test files."""
    _write_lines(
        ratings,
        _concat_fields("user_id", "item_id", format_decimal(F.col("rating"))),
        path,
        TEST_HEADER,
    )


def write_report(spark: SparkSession, report: Mapping[str, Any], path: str) -> None:
    """Write a job report as a single line of JSON."""
    _write_lines(spark.range(1, numPartitions=1), F.lit(json.dumps(report)), path)


def invalidate_report(spark: SparkSession, path: str) -> None:
    """Mark the previous run's report, if any, as stale because it no longer describes the job's outputs."""
    if is_complete(spark, path):
        write_report(spark, {"unfinished": True}, path)


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a report written by `write_report`."""
    return json.loads(spark.read.text(path).first().value)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_pairs` as (line_no, item_a, item_b, similarity)."""
    column_types = {"item_a": "long", "item_b": "long", "similarity": "double"}
    return _parse_typed_fields(read_lines(spark, path), F.col("line"), column_types)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_predictions` as (line_no, user_id, item_id, prediction)."""
    column_types = {"user_id": "long", "item_id": "long", "prediction": "double"}
    return _parse_typed_fields(
        read_lines(spark, path, skip=PREDICTION_HEADER),
        F.btrim("line", F.lit("()")),
        column_types,
    )


def _concat_fields(*fields: Column | str) -> Column:
    return F.concat_ws(",", *fields)


def _write_lines(
    df: DataFrame, line: Column, path: str, header: str | None = None
) -> None:
    claim_output(df.sparkSession, path)
    writer = df.select(line.alias(header or "line")).write.mode("overwrite")
    if header:
        # Only the CSV writer repeats a header in every file. Lines never contain tabs, so nothing gets quoted.
        writer.csv(path, header=True, sep="\t")
    else:
        writer.text(path)


def _parse_typed_fields(
    lines: DataFrame, text: Column, column_types: Mapping[str, str]
) -> DataFrame:
    fields = F.split(text, ",")
    typed_columns = (
        fields[i].cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(column_types.items())
    )
    return lines.select(F.col("line_id").alias("line_no"), *typed_columns)
