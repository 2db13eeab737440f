"""Deduplication of items with similar user sets.

*Precedence* is by descending user count, then ascending id. An item is a *survivor* unless it matches an earlier
survivor in that order, in which case it merges into the earliest one. Unlike connected components, merging is not
transitive: every merged item matches its survivor directly, and no two survivors match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.functions.precedence import MATCH_COLUMNS, decide_in_order
from corater.functions.values import is_finite
from corater.operators.exact_search import find_exact_links
from corater.operators.graph import connected_components
from corater.operators.matrix import drop_null_ids
from corater.operators.pairs import PAIR_KEYS, SIDES
from corater.operators.skew import enrich_by_key, skew_join
from corater.scratch import drop_materialized, materialize, materialize_measured


def build_survivor_map(
    ratings: DataFrame, measure: SimilarityMeasure, min_shared: int = 5
) -> DataFrame:
    """Return (item_id, survivor_id) for every item with at least one user.

    Items match if they are similar and share at least `min_shared` users. Exact duplicates rank after their group
    leader and have the same matches, so they inherit its survivor and are excluded from pair generation.
    """
    links = find_exact_links(ratings, measure, min_users=min_shared)
    matches = materialize(
        links.rows.filter(F.col("n_shared") >= min_shared).select(
            *PAIR_KEYS, "size_a", "size_b"
        )
    )
    edges = _orient_by_precedence(matches)
    survivor_edges = skew_join(
        edges, _resolve_survivors(edges).toDF("earlier"), "earlier", "left_semi"
    )
    earliest_survivor = F.min(F.struct("earlier_rank", "earlier"))["earlier"]
    merge_targets = survivor_edges.groupBy(F.col("later").alias("leader_id")).agg(
        earliest_survivor.alias("survivor_id")
    )

    leaders = matches.select(
        F.explode(F.array(*PAIR_KEYS)).alias("leader_id")
    ).distinct()
    leaders = leaders.join(merge_targets, "leader_id", "left")
    leaders = leaders.withColumn("survivor_id", F.coalesce("survivor_id", "leader_id"))
    items = links.copies.with_leader(
        drop_null_ids(ratings).select("item_id").distinct()
    )
    survivor_id = F.coalesce("survivor_id", "item_id").alias("survivor_id")
    return enrich_by_key(items, leaders, "leader_id").select("item_id", survivor_id)


def merge_ratings(ratings: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Merge ratings into one row per user and surviving item, using the output of `build_survivor_map`.

    Returns (user_id, item_id, n_listings, rating, rated_at), where `n_listings` counts the distinct source items.
    The latest finite rating is kept, with null timestamps treated as earliest and ties going to the higher rating.
    The rating is null if none is finite.
    """
    remapped_items = survivor_map.filter(F.col("item_id") != F.col("survivor_id"))
    joined = enrich_by_key(
        drop_null_ids(ratings), remapped_items, "item_id"
    ).withColumnRenamed("item_id", "listing")
    latest = F.max(F.when(is_finite("rating"), F.struct("rated_at", "rating")))
    return joined.groupBy(
        "user_id", F.coalesce("survivor_id", "listing").alias("item_id")
    ).agg(
        F.count_distinct("listing").alias("n_listings"),
        *(latest[name].alias(name) for name in ("rating", "rated_at")),
    )


def _orient_by_precedence(matches: DataFrame) -> DataFrame:
    """Return directed edges (earlier_rank, earlier, later_rank, later), lower rank first, excluding self-matches."""
    endpoints = [
        F.struct(
            (-F.col(f"size_{side}")).alias("rank"), F.col(f"item_{side}").alias("item")
        )
        for side in SIDES
    ]
    pairs = matches.filter("item_a != item_b").select(
        F.least(*endpoints).alias("first"), F.greatest(*endpoints).alias("second")
    )
    return pairs.select("first.*", "second.*").toDF(
        "earlier_rank", "earlier", "later_rank", "later"
    )


def _resolve_survivors(edges: DataFrame) -> DataFrame:
    """Return the ids of the surviving items, given match edges oriented by precedence.

    Resolving a chain one edge at a time would take one iteration per edge. Instead, edges are range-partitioned and
    sorted by connected component and precedence, and each task resolves all it can within its partition. A component
    in a single partition takes one iteration. One that spans several is never collected into a single task: its tasks
    see each other's decisions in the next iteration.
    """
    components = connected_components(edges.select("earlier", "later")).toDF(
        "later", "family"
    )
    pending = enrich_by_key(edges, components, "later").withColumn(
        "family", F.coalesce("family", "later")
    )
    pending = pending.withColumn("earlier_survives", F.lit(None).cast("boolean"))
    root_items = (
        edges.select("earlier").distinct().subtract(edges.select("later").distinct())
    )
    decisions = [
        materialize(root_items.toDF("item_id").withColumn("survives", F.lit(True)))
    ]
    previous_pending = None
    while True:
        pending = skew_join(
            pending, decisions[-1].select("item_id").toDF("later"), "later", "left_anti"
        )
        pending = enrich_by_key(
            pending, decisions[-1].toDF("earlier", "survives"), "earlier"
        )
        pending = pending.withColumn(
            "earlier_survives", F.coalesce("earlier_survives", "survives")
        )
        pending, (n_pending,) = materialize_measured(
            pending.select(*MATCH_COLUMNS, "later_rank"), F.count("*")
        )
        drop_materialized(previous_pending)
        if not n_pending:
            return (
                reduce(DataFrame.union, decisions).filter("survives").select("item_id")
            )
        previous_pending = pending
        sort_cols = ["family", "later_rank", "later"]
        partitioned = pending.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        decisions.append(
            materialize(
                partitioned.mapInArrow(
                    decide_in_order, "item_id long, survives boolean"
                )
            )
        )
