"""A vector index that partitions targets into cells of bounded size and routes queries to candidate cells.

Oversized cells are split recursively by small routing trees fitted on the executors. Each level stores its trees, with
the exact bounds of their subcells, in a table. Rows are routed through the levels by joining those tables, so nothing
is collected to the driver and cell size does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions import cell_tree
from corater.functions.values import seeded_uniform
from corater.operators.skew import (
    explode_salts,
    skew_join,
    hash_salt,
    repartition_by_keys,
)
from corater.scratch import drop_materialized, materialize

# A query is shuffled once per cell it probes, so cells are as large as a task can comfortably search. The target size
# is well below the maximum, so that sampling noise rarely forces another level.
TARGETS_PER_CELL = 32_768
MAX_CELL_ROWS = 49_152

# A tree has fewer than 2 ** (TREE_DEPTH + 1) leaves, and is fitted on about `SAMPLE_PER_CELL` vectors per leaf.
TREE_DEPTH = 9
SAMPLE_PER_CELL = 256

# Target number of rows that a task routes through a tree in one batch.
ROUTED_ROWS = 2048

_TREES = "cell long, tree binary"


@dataclass(frozen=True)
class CellIndex:
    """An index of materialized (target_id, vector, cell) `targets`, with one (cell, tree) table per level."""

    targets: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def of(cls, targets: DataFrame, rank: int) -> CellIndex:
        """Build an index from materialized (target_id, vector) rows.

        Cells are split until they fit within `MAX_CELL_ROWS`, unless their vectors are nearly identical.
        """
        depth = TREE_DEPTH
        per_cell = TARGETS_PER_CELL
        size = F.col("count")
        n_sampled = SAMPLE_PER_CELL * F.least(size / per_cell, F.lit(2 ** (depth + 1)))
        bound_cols = [
            F.array(*(agg_fn(F.get("polar", dim)) for dim in range(rank + 1)))
            for agg_fn in (F.min, F.max)
        ]
        assigned = _assign_root_cell(targets)
        levels = []
        routed = None
        sizes = assigned.groupBy("cell").count()
        while not (sizes := materialize(sizes.filter(size > MAX_CELL_ROWS))).isEmpty():
            sample = skew_join(assigned, sizes, "cell").filter(
                seeded_uniform(0, "cell", "target_id") * size < n_sampled
            )
            trees = sample.groupBy("cell").applyInArrow(
                lambda table: cell_tree.fit(table, per_cell, depth), _TREES
            )
            trees = materialize(trees)
            previous_routed = routed
            routed = _route_to_subcells(
                assigned,
                trees,
                cell_tree.place,
                ", parent long, part long, polar array<double>",
            )
            drop_materialized(previous_routed)

            bounds = (
                routed.filter(F.isnotnull("part"))
                .groupBy("parent", "part", "cell")
                .agg(F.count("*"), *bound_cols)
            )
            bounds = materialize(
                bounds.toDF("parent", "part", "cell", "count", "low", "high")
            )
            bounded_trees = (
                bounds.groupBy("parent")
                .cogroup(trees.groupBy("cell"))
                .applyInArrow(cell_tree.bound, _TREES)
            )
            levels.append(materialize(bounded_trees))
            split_cells = skew_join(
                bounds, sizes.toDF("parent", "before"), "parent"
            ).filter(size < F.col("before"))
            assigned = routed.select(assigned.columns)
            sizes = split_cells.select("cell", "count")
        return cls(assigned, levels)

    def homes(self, queries: DataFrame) -> DataFrame:
        """Route materialized (query_id, vector) rows to their home `cell`, the first to search, with `floor` = -inf."""
        probes = _assign_root_cell(queries.withColumn("floor", F.lit(-math.inf)))
        for trees in self.levels:
            probes = _route_to_subcells(probes, trees, cell_tree.to_home)
        return probes

    def rivals(self, queries: DataFrame) -> DataFrame:
        """Route materialized (query_id, vector, floor) rows to each non-home `cell` where a score may reach `floor`."""
        probes = _assign_root_cell(queries).withColumn("is_home", F.lit(True))
        for trees in self.levels:
            probes = _route_to_subcells(probes, trees, cell_tree.to_rivals)
        return probes.filter(~F.col("is_home")).drop("is_home")


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", F.lit(cell_tree.ROOT).cast("long"))


def _route_to_subcells(
    rows: DataFrame,
    trees: DataFrame,
    route_fn: Callable[[pa.Table, pa.Table], pa.Table],
    extra_ddl: str = "",
) -> DataFrame:
    """Route rows down one level using their cell's tree, and materialize the result.

    The first column must be an id, which is used for salting. Rows whose cell has no tree stay in that cell.
    """
    salt_counts = rows.groupBy("cell").agg(
        F.ceil(F.count("*") / ROUTED_ROWS).alias("lanes")
    )
    salt_counts = materialize(salt_counts.join(trees, "cell", "left_semi"))
    salted = (
        skew_join(rows, salt_counts, "cell")
        .withColumn("lane", hash_salt(rows.columns[0], "lanes"))
        .drop("lanes")
    )
    replicated = trees.join(salt_counts, "cell").select(
        "cell", "tree", explode_salts(F.col("lanes")).alias("lane")
    )
    salted, replicated = (
        repartition_by_keys(df, "cell", "lane").groupBy("cell", "lane")
        for df in (salted, replicated)
    )
    routed = salted.cogroup(replicated).applyInArrow(
        route_fn, f"{rows.schema.toNullable().toDDL()}, lane long{extra_ddl}"
    )
    unrouted = skew_join(rows, salt_counts.select("cell"), "cell", "left_anti")
    return materialize(
        routed.drop("lane").unionByName(unrouted, allowMissingColumns=True)
    )
