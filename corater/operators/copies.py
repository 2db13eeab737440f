"""Deduplication of items with the same audience, that is, the same set of users.

Each group of duplicates is represented by its *leader*, the item with the smallest id. When a search
detects that there may be many duplicates, it compares only leaders, so each group costs as much as one item.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.operators.pairs import PAIR_KEYS, SIDES, order_pair_ids_numerically
from corater.operators.skew import (
    enrich_by_key,
    explode_salts,
    skew_join,
    hash_salt,
    repartition_by_keys,
    top_k,
)
from corater.scratch import materialize

FINGERPRINT = ["print_high", "print_low"]

# Target number of items per chunk when a large duplicate group is expanded into pairs.
PIECE_SIZE = 256


def fingerprint(*values: str, salt: int = 0) -> list[Column]:
    """Return aggregates for an order-independent 128-bit hash of a group's distinct users and any `values` columns."""
    return [
        F.bit_xor(F.xxhash64(F.lit(f"{name} {salt}"), "user_id", *values)).alias(name)
        for name in FINGERPRINT
    ]


def find_identical_audiences(
    interactions: DataFrame, match_cols: Sequence[str] = ()
) -> DataFrame:
    """Return materialized (item_id, leader_id, copies, size) rows for the items that have duplicates.

    Items are grouped by fingerprint to avoid collecting their user sets. The groups are then checked for
    hash collisions: every user of a group must have all its items. Items that differ in any of `match_cols`
    are not duplicates.
    """
    group_keys = [*FINGERPRINT, "size"]
    for salt in count():
        items = interactions.groupBy("item_id").agg(
            *fingerprint(*match_cols, salt=salt), F.count("*").alias("size")
        )
        groups = items.groupBy(group_keys).agg(
            F.min("item_id").alias("leader_id"), F.count("*").alias("copies")
        )
        duplicates = skew_join(items, groups.filter(F.col("copies") > 1), group_keys)
        duplicates = materialize(
            duplicates.select("item_id", "leader_id", "copies", "size")
        )
        user_counts = (
            skew_join(interactions, duplicates, "item_id")
            .groupBy("leader_id", "copies", "user_id", *match_cols)
            .count()
        )
        if user_counts.filter(F.col("count") != F.col("copies")).isEmpty():
            return duplicates


class ItemGroups:
    """A mapping from items to their group leaders. In this base class, every item is its own leader."""

    def leaders_only(self, rows: DataFrame) -> DataFrame:
        """Keep the rows whose `item_id` is a leader, and add its group size as `copies`."""
        return rows.withColumn("copies", F.lit(1).cast("long"))

    def with_leader(
        self, rows: DataFrame, item_col: str = "item_id", leader_col: str = "leader_id"
    ) -> DataFrame:
        """Add the leader of each row's item."""
        return rows.withColumn(leader_col, F.col(item_col))

    def for_each_copy(self, rows: DataFrame, limit: int | None = None) -> DataFrame:
        """Expand `leader_id` into one row per `item_id` in its group, optionally only the `limit` smallest ids."""
        return rows.withColumnRenamed("leader_id", "item_id")

    def with_own_links(
        self, links: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Add a self-link for each leader with duplicates, optionally restricted to the items in `among`."""
        return links

    def expand(self, links: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Expand links between leaders into item pairs, smaller id first, retaining the `keep` columns."""
        return order_pair_ids_numerically(links.select(*PAIR_KEYS, *keep))

    def spanning_pairs(self, links: DataFrame) -> DataFrame:
        """Return pairs with the same connected components as `expand`, adding at most one pair per duplicate."""
        return links.select(PAIR_KEYS)


class DuplicateItemGroups(ItemGroups):
    """Item groups in which one leader represents all items with the same audience."""

    def __init__(self, interactions: DataFrame, match_cols: Sequence[str] = ()) -> None:
        self._grouped = find_identical_audiences(interactions, match_cols)

    def leaders_only(self, rows: DataFrame) -> DataFrame:
        rows = enrich_by_key(rows, self._grouped.drop("size"), "item_id").fillna(
            {"copies": 1}
        )
        return rows.filter(F.coalesce("leader_id", "item_id") == F.col("item_id")).drop(
            "leader_id"
        )

    def with_leader(
        self, rows: DataFrame, item_col: str = "item_id", leader_col: str = "leader_id"
    ) -> DataFrame:
        leaders = self._grouped.select("item_id", "leader_id").toDF(
            item_col, leader_col
        )
        return enrich_by_key(rows, leaders, item_col).withColumn(
            leader_col, F.coalesce(leader_col, item_col)
        )

    def for_each_copy(self, rows: DataFrame, limit: int | None = None) -> DataFrame:
        members = (
            self._grouped
            if limit is None
            else top_k(self._grouped, "leader_id", ["item_id"], limit)
        )
        rows = enrich_by_key(rows, members.select("leader_id", "item_id"), "leader_id")
        return rows.withColumn("item_id", F.coalesce("item_id", "leader_id")).drop(
            "leader_id"
        )

    def with_own_links(
        self, links: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        prefixes = {"item_id": "item", "size": "size", "copies": "copies"}
        pair_cols = (
            F.col(source).alias(f"{prefix}_{side}")
            for source, prefix in prefixes.items()
            for side in SIDES
        )
        leaders = self._grouped.filter(F.col("item_id") == F.col("leader_id"))
        if among is not None:
            leaders = leaders.join(among, "item_id", "left_semi")
        return links.unionByName(
            leaders.select(*pair_cols, F.col("size").alias("n_shared")),
            allowMissingColumns=True,
        )

    def expand(self, links: DataFrame, keep: Sequence[str]) -> DataFrame:
        # Split large groups into chunks first to spread pair generation across tasks.
        for side in SIDES:
            links = links.withColumn(
                f"piece_{side}", explode_salts(_chunk_count(f"copies_{side}"))
            )
        partition_keys = [*PAIR_KEYS, "piece_a", "piece_b"]
        pairs = repartition_by_keys(links, *partition_keys)

        members = self._grouped.select(
            "leader_id", hash_salt("item_id", _chunk_count("copies")), "item_id"
        )
        for side in SIDES:
            leader_col = f"item_{side}"
            chunk_col = f"piece_{side}"
            member_col = f"copy_{side}"
            pairs = enrich_by_key(
                pairs,
                members.toDF(leader_col, chunk_col, member_col),
                [leader_col, chunk_col],
            )
            pairs = pairs.withColumn(
                member_col,
                F.when(F.col(f"copies_{side}") == 1, F.col(leader_col)).otherwise(
                    F.col(member_col)
                ),
            )
        member_a = F.col("copy_a")
        member_b = F.col("copy_b")
        pairs = pairs.filter(
            F.when(F.col("item_a") == F.col("item_b"), member_a < member_b).otherwise(
                member_a != member_b
            )
        )
        return super().expand(
            pairs.withColumns({"item_a": member_a, "item_b": member_b}), keep
        )

    def spanning_pairs(self, links: DataFrame) -> DataFrame:
        pairs = materialize(links.select(PAIR_KEYS))
        linked = pairs.select(
            F.explode(F.array(*PAIR_KEYS)).alias("leader_id")
        ).distinct()
        return pairs.union(
            skew_join(self._grouped, linked, "leader_id", "left_semi").select(
                "leader_id", "item_id"
            )
        )


def _chunk_count(copies: str) -> Column:
    return F.ceil(F.col(copies) / PIECE_SIZE)
