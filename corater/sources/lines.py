"""Read text files as DataFrames of numbered lines."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.scratch import materialize
from corater.sources.tables import create_small_table

MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEYS = ["file_path", "split_start"]


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as (file_name, line), plus the columns that identify each line's input split."""
    return spark.read.text(path).select(
        "_metadata.file_name",
        F.col("value").alias("line"),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Materialize `scan_lines` output and add a sequential `line_id`, starting at 1, across files in name order.

    The rows may have been parsed or filtered, but not shuffled. Each row is written with its position in its
    input split, and only per-split aggregates are collected to the driver, which avoids a global sort.
    """
    indexed_df = materialize(
        scanned_df.withColumn("mark", F.monotonically_increasing_id())
    )
    split_stats = (
        indexed_df.groupBy(_SPLIT_KEYS).agg(F.min("mark"), F.count("*")).collect()
    )
    offsets, next_id = [], 1
    for file_path, split_start, min_row_id, n_lines in sorted(split_stats):
        offsets.append((file_path, split_start, next_id - min_row_id))
        next_id += n_lines

    offsets_df = create_small_table(
        scanned_df.sparkSession,
        offsets,
        "file_path string, split_start long, offset long",
    )
    joined_df = indexed_df.join(
        F.broadcast(offsets_df) if len(offsets) <= MAX_BROADCAST_SPLITS else offsets_df,
        _SPLIT_KEYS,
    )
    return joined_df.select(
        (F.col("mark") + F.col("offset")).alias("line_id"),
        *scanned_df.drop(*_SPLIT_KEYS).columns,
    )


def read_lines(spark: SparkSession, path: str, skip: str | None = None) -> DataFrame:
    """Read a file or folder as (line_id, file_name, line). Lines equal to `skip` are dropped before numbering."""
    lines = scan_lines(spark, path)
    return number_lines(lines if skip is None else lines.filter(F.col("line") != skip))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text files as they land in `folder`. A stream has no global line order, so `line_id` is null."""
    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return raw_df.select(
        F.lit(None).cast("long").alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )


def get_first_line(lines: DataFrame) -> str | None:
    """Return the text of the line with the lowest `line_id`, which is the header in rating files."""
    # Looking up the ID first lets the scan skip nearly all of the text.
    first_row = (
        lines.filter(F.col("line_id") == lines.agg(F.min("line_id")).scalar())
        .orderBy("line_id")
        .first()
    )
    return None if first_row is None else first_row.line


def get_first_scanned_line(scanned_df: DataFrame) -> str | None:
    """Return the first line of the first non-empty file in `scan_lines` output, without opening later files."""
    for uri in sorted(scanned_df.inputFiles()):
        first_split_df = scanned_df.filter(
            F.col("file_path").endswith(urlparse(uri).path)
            & (F.col("split_start") == 0)
        )
        if (first_row := first_split_df.first()) is not None:
            return first_row.line
    return None


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to the first, since concatenated files repeat their header."""
    return lines.filter(~F.col("line").eqNullSafe(get_first_line(lines)))
