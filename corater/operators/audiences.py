"""Store each item's *audience* (its set of users) as arrays of bounded length.

Intersecting two arrays is much cheaper than joining the same users row by row. An audience that is too
large for one array is hash-partitioned into *parts* by user id. The number of parts is a power of two,
so each part of a more finely partitioned audience can overlap with only one part of a coarser one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from corater.functions.values import explode_rows, total
from corater.operators.matrix import INTERACTION_KEYS, degrees, drop_null_ids
from corater.operators.pairs import PAIR_KEYS, attach, order_pair_ids_by_size
from corater.operators.skew import (
    enrich_by_key,
    skew_join,
    hash_salt,
    repartition_by_keys,
)
from corater.scratch import materialize

# Target maximum number of ids per array. Uneven hashing can exceed it by a few percent.
PART_SIZE = 1024


def heavy_keys(ratings: DataFrame, key: str | list[str]) -> DataFrame:
    """Materialize (`key`, parts) for the users or items with more than `PART_SIZE` rows."""
    counts = degrees(drop_null_ids(ratings), key, "n_rows").filter(
        F.col("n_rows") > PART_SIZE
    )
    n_parts = F.pow(2, F.ceil(F.log2(F.col("n_rows") / PART_SIZE))).cast("long")
    return materialize(counts.withColumn("parts", n_parts).drop("n_rows"))


def find_skewed_users_and_items(ratings: DataFrame) -> list[DataFrame]:
    """Return the `heavy_keys` for users and for items, computed in a single pass over the ratings."""
    ids = explode_rows(
        {"side": side, "id": F.col(key)} for side, key in enumerate(INTERACTION_KEYS)
    )
    skewed = heavy_keys(ratings.select(*INTERACTION_KEYS, ids), ["side", "id"])
    return [
        skewed.filter(skewed.side == side).select(skewed.id.alias(key), "parts")
        for side, key in enumerate(INTERACTION_KEYS)
    ]


def group_by_salted_key(
    rows: DataFrame, skewed_keys: DataFrame, key: str, salt_column: str
) -> GroupedData:
    """Group by (`key`, parts, part), salting the `skewed_keys` from `heavy_keys` with a hash of `salt_column`."""
    with_part_counts = enrich_by_key(rows, skewed_keys, key).fillna({"parts": 1})
    return with_part_counts.groupBy(
        key, "parts", hash_salt(salt_column, "parts").alias("part")
    )


def with_user_degree(ratings: DataFrame, heavy_users: DataFrame) -> DataFrame:
    """Deduplicate interactions and add `degree`, the user's distinct item count, in a single shuffle.

    For `heavy_users`, the result of `heavy_keys` on user ids, the degree is an upper bound.
    """
    histories = group_by_salted_key(
        drop_null_ids(ratings), heavy_users, "user_id", "item_id"
    )
    histories = histories.agg(F.collect_set("item_id").alias("items"))
    degree = F.when(F.col("parts") == 1, F.size("items")).otherwise(
        F.col("parts") * PART_SIZE
    )
    return histories.withColumn("degree", degree).select(
        "user_id", F.explode("items").alias("item_id"), "degree"
    )


def exclude_interactions(ratings: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return distinct interactions not in `excluded`, clustered by user to reduce shuffling in per-user operations."""
    rows = drop_null_ids(ratings).select(*INTERACTION_KEYS, F.lit(True).alias("wanted"))
    rows = rows.union(drop_null_ids(excluded).select(*INTERACTION_KEYS, F.lit(False)))
    rated_items, excluded_items = (
        F.collect_set(F.when(F.col("wanted") == flag, F.col("item_id")))
        for flag in (True, False)
    )
    histories = group_by_salted_key(
        rows, heavy_keys(rows, "user_id"), "user_id", "item_id"
    )
    histories = histories.agg(
        F.array_except(rated_items, excluded_items).alias("items")
    )
    return histories.select("user_id", F.explode("items").alias("item_id"))


def is_heavy_user(degree: Column) -> Column:
    """Return whether a degree from `with_user_degree` belongs to a heavy user. All others are light users."""
    return degree > PART_SIZE


@dataclass(frozen=True)
class Audiences:
    """Materialized `rows` of (item_id, parts, part, users), and the `popular_items` that span multiple parts."""

    rows: DataFrame
    popular_items: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> Audiences:
        """Build audiences from any DataFrame with user_id and item_id, ignoring duplicates and rows with a null id."""
        popular_items = heavy_keys(ratings, "item_id")
        parts = group_by_salted_key(
            drop_null_ids(ratings), popular_items, "item_id", "user_id"
        )
        return cls(
            materialize(parts.agg(F.collect_set("user_id").alias("users"))),
            popular_items,
        )

    @property
    def interactions(self) -> DataFrame:
        """Distinct (user_id, item_id) rows, clustered by item so that per-item aggregations shuffle very little."""
        return self.rows.withColumn("user_id", F.explode("users")).select(
            INTERACTION_KEYS
        )

    def measure(self, pairs: DataFrame) -> DataFrame:
        """Add `size_a`, `size_b` and `n_shared` to any distinct pairs. Items with no interactions have size 0."""
        sizes = self.rows.groupBy("item_id").agg(F.sum(F.size("users")).alias("size"))
        return self.with_overlap(
            attach(pairs, sizes, "left").fillna(0, ["size_a", "size_b"]), how="left"
        )

    def with_overlap(
        self, pairs: DataFrame, how: str = "inner", among: DataFrame | None = None
    ) -> DataFrame:
        """Add `n_shared` to distinct pairs with `size_a` and `size_b`. Use `how="left"` to keep pairs with a size of 0.

        The smaller audience is the probe side of the join, so the cost of a pair with a very popular item is bounded
        by its other item. It is joined per part, or per user if the larger audience has more parts. Individual users
        are looked up by id, since comparing one against a whole part would cost a thousand times as much.

        If `among` is given, with one short `users` array per `item_id`, only its users for `item_a` are probed and
        counted.
        """
        smaller_id, larger_id = (
            order_pair_ids_by_size() if among is None else map(F.col, PAIR_KEYS)
        )
        probe_audiences = (
            self.rows if among is None else among.withColumn("parts", F.lit(1))
        )
        probes = pairs.withColumns({"item_id": smaller_id, "larger": larger_id})
        probes = enrich_by_key(
            probes, self.popular_items.toDF("larger", "larger_parts"), "larger"
        )
        probes = repartition_by_keys(probes.fillna({"larger_parts": 1}), *PAIR_KEYS)
        probes = skew_join(
            probes, probe_audiences.select("item_id", "parts", "users"), "item_id", how
        )

        by_user = F.coalesce(F.col("larger_parts") > F.col("parts"), F.lit(False))
        part = hash_salt(F.get("users", 0), "larger_parts")
        probes = probes.withColumn(
            "slot", F.explode(F.when(by_user, F.col("users")).otherwise(F.array(part)))
        )
        probes = probes.withColumns(
            {"by_user": by_user, "users": F.when(~by_user, F.col("users"))}
        )
        part_lookup = self.rows.select("item_id", F.lit(False), "part", "users")
        user_lookup = self.rows.filter(F.col("parts") > 1).select(
            "item_id", F.lit(True), F.explode("users"), F.array()
        )
        lookup = part_lookup.union(user_lookup).toDF(
            "larger", "by_user", "slot", "others"
        )
        part_overlap = F.array_size(F.array_intersect("others", "users"))
        n_shared = total(
            F.when(F.col("by_user"), F.isnotnull("others").cast("int")).otherwise(
                part_overlap
            )
        )
        joined = enrich_by_key(probes, lookup, ["larger", "by_user", "slot"])
        return joined.groupBy(pairs.columns).agg(n_shared.alias("n_shared"))
