"""Skew-resistant joins and rankings for data where a hot key holds a large share of the rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.scratch import materialize
from corater.session import get_shuffle_partitions

# Target number of a key's rows per salt. A task joins them to all of that key's rows on the other side.
ROWS_PER_LANE = 256

# Enough salts per task to spread one hot key evenly over all tasks. More would only replicate more rows.
LANES_PER_TASK = 4


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark skips skew optimization if a join shares its shuffle with an aggregation or another join on the same
    key. XORing the first key, which must be an integer, with a join-specific mask keeps the shuffles separate.
    """
    first_key, *extra_keys = [on] if isinstance(on, str) else on
    mask = zlib.crc32(" ".join([*rows.columns, how, *other.columns]).encode())
    conditions = [
        f"(`{first_key}` ^ {mask}L) = (`_{first_key}` ^ {mask}L)",
        *(f"`{key}` = `_{key}`" for key in extra_keys),
    ]
    aliases = {key: f"_{key}" for key in (first_key, *extra_keys)}
    return rows.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def enrich_by_key(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left join `lookup` onto `rows`, with nulls for unmatched keys. Only `lookup` can be broadcast, if it is small."""
    return skew_join(rows, lookup, on, "left")


def top_k(
    rows: DataFrame,
    partition_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `place`.

    Spark also applies a `row_number` limit before the shuffle, so the final task for a hot key receives
    at most `k` of its rows from each upstream task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the session's full shuffle partition count, before a step that multiplies rows.

    AQE coalesces partitions by input size, which would leave such a step with far too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def salted_join(
    salted: DataFrame,
    replicated: DataFrame,
    on: Sequence[str],
    key_rows: str,
    dealt_id: str,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    `key_rows` is a column on both sides that bounds the key's row count on either. Each `salted` row gets
    one salt from a hash of its `dealt_id` column, and each `replicated` row is copied to all of its key's salts.
    """
    max_salts = LANES_PER_TASK * get_shuffle_partitions(salted.sparkSession)
    n_salts = F.least(F.ceil(F.col(key_rows) / ROWS_PER_LANE), F.lit(max_salts))
    keys = [*on, "lane"]
    salted = repartition_by_keys(
        salted.withColumn("lane", hash_salt(dealt_id, n_salts)).drop(key_rows), *keys
    )
    replicated = repartition_by_keys(
        replicated.withColumn("lane", explode_salts(n_salts)).drop(key_rows), *keys
    )
    # A sort-merge join buffers the right side's rows for each key, so put the salted side on the right.
    return replicated.join(salted.hint("merge"), keys).drop("lane")


def auto_salted_join(
    rows: DataFrame, other: DataFrame, on: str, dealt_id: str
) -> DataFrame:
    """Run `salted_join` on an integer key, sizing each key's salt count by its output. Both sides are read twice."""
    n_rows = F.col("n_rows").cast("double")
    n_other_rows = F.col("n_partners")
    counts = rows.groupBy(on).agg(F.count("*").alias("n_rows"))
    counts = counts.join(other.groupBy(on).agg(F.count("*").alias("n_partners")), on)
    load = n_rows * F.least(
        F.greatest(n_other_rows / ROWS_PER_LANE, F.lit(1)), F.lit(ROWS_PER_LANE)
    )
    key_loads = materialize(counts.select(on, load.alias("load")))
    return salted_join(
        skew_join(rows, key_loads, on),
        skew_join(other, key_loads, on),
        [on],
        "load",
        dealt_id,
    )


def hash_salt(id_column: Column | str, n_salts: Column | str) -> Column:
    """Return a salt from 0 to `n_salts` - 1 that depends only on the id, so it is stable across task retries."""
    return F.pmod(F.xxhash64(id_column), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Replicate a row for each salt from 0 to `n_salts` - 1."""
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
