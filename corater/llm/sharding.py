"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003).

The matrix holds the number of rows each partition sends to each shard. It is sampled from the distribution induced by
a uniform permutation, so each partition can permute its rows and assign them to shards independently. One exchange
and a second local permutation complete the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.distributions import sample_hypergeometric, uniform
from corater.llm.expressions import let, unwrap_rows, wrap_rows
from corater.operators.skew import repartition_by_keys
from corater.scratch import materialize, materialize_measured
from corater.session import get_shuffle_partitions

# Larger matrices use a regular join instead of a broadcast join.
MAX_BROADCAST_CELLS = 1 << 25

# Shards are sorted in roughly this many range buckets (lanes) per task, so no shard has to fit in a single task.
LANES_PER_TASK = 16

# Number of low bits in which `monotonically_increasing_id` stores the row offset within a partition.
_PLACE_BITS = 33

_HALVINGS_PER_STAGE = 6


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position in its shard. Shard sizes differ by at most one.

    All permutations are equally likely. Assignment ignores column values, so null, duplicate and very long rows get no
    special treatment. With fewer rows than shards, some shards are empty. The order is deterministic for a given seed
    and input partitions.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = wrap_rows(
        docs,
        draw=F.xxhash64(
            F.lit(seed), F.lit("partition"), F.monotonically_increasing_id()
        ),
    )
    rows = rows.sortWithinPartitions("draw").select(
        "row", F.monotonically_increasing_id().alias("mark")
    )
    rows = rows.withColumn("partition", F.shiftright("mark", _PLACE_BITS))
    # Materialize so the partitions stay consistent with their counts even if lost tasks are recomputed.
    rows, (last_partition,) = materialize_measured(rows, F.max("partition"))
    n_partitions = (last_partition or 0) + 1

    matrix = materialize(
        build_communication_matrix(
            rows.groupBy("partition").count(), n_partitions, n_shards, seed
        )
    )
    rows = rows.join(
        (
            F.broadcast(matrix)
            if n_partitions * n_shards <= MAX_BROADCAST_CELLS
            else matrix
        ),
        "partition",
    )
    shard = _find_shard(
        F.col("mark").bitwiseAND(2**_PLACE_BITS - 1), F.col("bounds"), n_shards
    )
    rows = rows.select("row", "mark", shard.alias("shard"))
    return unwrap_rows(
        _with_slots(rows, n_shards, seed), shard=F.col("shard"), slot=F.col("slot")
    )


def build_communication_matrix(
    sizes: DataFrame, n_partitions: int, n_shards: int, seed: int
) -> DataFrame:
    """Map (partition, count) to (partition, bounds), where row offsets in `[bounds[s], bounds[s + 1])` go to shard s.

    Partitions are bisected recursively. At each split, one half samples its rows from the shards' remaining capacity.
    """
    members = F.col("members")
    groups = sizes.agg(
        F.sort_array(F.collect_list(F.struct("partition", "count"))).alias("members"),
        F.sum("count"),
    )
    even_bounds = F.expr(
        f"transform(sequence(0, {n_shards}), shard -> shard * `sum(count)` DIV {n_shards})"
    )
    groups = groups.filter(F.size(members) > 0).select(
        members, even_bounds.alias("bounds")
    )

    halves = F.inline(_bisect_partitions(members, F.col("bounds"), n_shards, seed))
    for level in range(1, (n_partitions - 1).bit_length() + 1):
        groups = groups.select(halves)
        if level % _HALVINGS_PER_STAGE == 0:
            groups = repartition_by_keys(groups, "members")
    return groups.select(members[0]["partition"].alias("partition"), "bounds")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. Reading files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _bisect_partitions(
    members: Column, bounds: Column, n_shards: int, seed: int
) -> Column:
    def build_group(group_members: Column, group_bounds: Column) -> Column:
        return F.struct(group_members.alias("members"), group_bounds.alias("bounds"))

    def build_halves(sampled: Column) -> Column:
        remaining = F.zip_with(
            bounds, sampled, lambda capacity, allocated: capacity - allocated
        )
        return F.array(
            build_group(left, sampled),
            build_group(F.slice(members, n_left + 1, F.size(members)), remaining),
        )

    n_left = F.shiftright(F.size(members), 1)
    left = F.slice(members, 1, n_left)
    n_draws = F.aggregate(
        left["count"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    seed_keys = [F.lit(seed), members[0]["partition"], F.size(members)]
    halves = let(_sample_bounds(bounds, n_draws, n_shards, seed_keys), build_halves)
    return F.when(F.size(members) > 1, halves).otherwise(
        F.array(build_group(members, bounds))
    )


def _sample_bounds(
    bounds: Column, n_draws: Column, n_shards: int, seed_keys: list[Column]
) -> Column:
    """Return a multivariate hypergeometric sample as prefix sums, by recursively bisecting the range of shards."""

    def refine(prefix_sums: Column, width: Column) -> Column:
        def split_range(offset: Column, i: Column) -> Column:
            low, mid, high = (
                bounds[F.least((2 * i + step) * width, F.lit(n_shards))]
                for step in range(3)
            )
            n_left = sample_hypergeometric(
                high - low,
                mid - low,
                prefix_sums[i + 1] - offset,
                [*seed_keys, width, i],
            )
            return F.when(
                i + 1 < F.size(prefix_sums), F.array(offset, offset + n_left)
            ).otherwise(F.array(offset))

        return F.flatten(F.transform(prefix_sums, split_range))

    return F.slice(
        F.aggregate(_binary_search_steps(n_shards), F.array(F.lit(0), n_draws), refine),
        1,
        n_shards + 1,
    )


def _find_shard(row_offset: Column, bounds: Column, n_shards: int) -> Column:
    def advance(shard: Column, width: Column) -> Column:
        return F.when(
            F.get(bounds, shard + width) <= row_offset, shard + width
        ).otherwise(shard)

    return F.aggregate(_binary_search_steps(n_shards), F.lit(0), advance)


def _binary_search_steps(n_shards: int) -> Column:
    return F.lit([1 << power for power in reversed(range(n_shards.bit_length()))])


def _with_slots(rows: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Number each shard's rows by a second random sort key, sorting each range bucket of that key separately."""
    n_buckets = math.ceil(
        LANES_PER_TASK * get_shuffle_partitions(rows.sparkSession) / n_shards
    )
    rows = rows.withColumn("draw", uniform(F.lit(seed), F.lit("shard"), F.col("mark")))
    rows = rows.withColumn("lane", F.floor(F.col("draw") * n_buckets))

    # Safe to broadcast: there is one row per bucket, so the size is bounded by configuration rather than data volume.
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        rows.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("before"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("draw", "mark"))
        - 1
    )
    return rows.join(F.broadcast(bucket_offsets), ["shard", "lane"]).withColumn(
        "slot", F.col("before") + row_index
    )
