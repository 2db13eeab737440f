"""Consecutive global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import sql_array
from corater.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add `position`, a zero-based global row index ordered by `sort_cols`.

    Rows are range-partitioned, sorted and materialized with their offset within each partition. Only the
    per-partition row counts are collected to the driver, to compute each partition's starting offset.
    """
    indexed = materialize(
        df.orderBy(*sort_cols).withColumn("mark", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("mark", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.get(
        sql_array(f"{offset}L" for offset in offsets), partition_id
    )
    return indexed.withColumn(
        "position", partition_offset + F.col("mark").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    ).drop("mark")
