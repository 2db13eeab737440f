"""Similarity search results, in a representation that stays compact when items have many duplicates."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import count_unordered_pairs, total
from corater.operators.copies import ItemGroups
from corater.operators.pairs import PAIR_KEYS, SIDES, deduplicate_pairs

LINK_ENDPOINT_COLUMNS = [*PAIR_KEYS, "size_a", "size_b", "copies_a", "copies_b"]


def pairs_per_link() -> Column:
    """Return the number of item pairs that a link represents."""
    copies_a = F.col("copies_a")
    copies_b = F.col("copies_b")
    return F.when(
        F.col("item_a") == F.col("item_b"), count_unordered_pairs(copies_a)
    ).otherwise(copies_a * copies_b)


def count_pairs() -> Column:
    """Return an aggregate that counts the item pairs represented by the links."""
    return total(pairs_per_link())


@dataclass(frozen=True)
class Links:
    """Similar pairs of group leaders, with the materialized `interactions` they were computed from.

    A leader is the representative of a group of duplicate items. `rows` has these columns:

        item_a, item_b      two leaders, or the same leader twice (a self-link) for pairs within its group
        size_a, size_b      the sizes of their audiences
        copies_a, copies_b  the number of items that each leader represents
        n_shared            the number of users in both audiences
        similarity          the similarity score

    Counts, connected components and recommendations are computed directly from links, which are expanded only to list
    item pairs. When links are a term of a sum, `sign` says whether their pairs are added or subtracted. If `by_class`
    is set, each group is an equivalence class: its items share the leader's size and heavy users, but not its other users.
    """

    rows: DataFrame
    interactions: DataFrame
    copies: ItemGroups
    sign: int = 1
    by_class: bool = False

    def pairs(self, *extra_cols: str) -> DataFrame:
        """Expand links into item pairs, smaller id first, keeping each link's `extra_cols`."""
        return self.copies.expand(self.rows, extra_cols)

    def with_known_counts(self, known_pairs: DataFrame) -> DataFrame:
        """Return the rows with `n_known`, the number of each link's item pairs that appear in `known_pairs`."""
        known_pairs = deduplicate_pairs(known_pairs)
        for side in SIDES:
            known_pairs = self.copies.with_leader(
                known_pairs, f"item_{side}", f"leader_{side}"
            )
        counts = known_pairs.groupBy(
            F.least("leader_a", "leader_b"), F.greatest("leader_a", "leader_b")
        ).count()
        keyed_links = self.rows.withColumns(
            {"low": F.least(*PAIR_KEYS), "high": F.greatest(*PAIR_KEYS)}
        )
        links_with_counts = keyed_links.join(
            counts.toDF("low", "high", "n_known"), ["low", "high"], "left"
        )
        return links_with_counts.fillna({"n_known": 0}).drop("low", "high")

    def neighbours(self) -> DataFrame:
        """Return (leader_id, neighbour_id, similarity) for both directions of each link. Self-links appear once."""
        endpoints = self.rows.withColumn(
            "leader_id", F.explode(F.array_distinct(F.array(*PAIR_KEYS)))
        )
        neighbour_id = F.when(
            F.col("leader_id") == F.col("item_a"), F.col("item_b")
        ).otherwise(F.col("item_a"))
        return endpoints.select(
            "leader_id", neighbour_id.alias("neighbour_id"), "similarity"
        )


def union_signed_terms(
    terms: Sequence[Links], transform: Callable[[Links], DataFrame]
) -> DataFrame:
    """Apply `transform` to each term and union the results, adding a `sign` column for `signed_sum`."""
    signed_dfs = (
        transform(term).withColumn("sign", F.lit(term.sign)) for term in terms
    )
    return reduce(lambda acc, df: acc.unionByName(df), signed_dfs)


def signed_sum(*factor_cols: str) -> Column:
    """Return an aggregate over `union_signed_terms` output: the signed sum of the product of `factor_cols`."""
    return F.sum(math.prod(map(F.col, factor_cols), start=F.col("sign")))
