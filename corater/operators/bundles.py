"""Closed frequent itemset mining and association rules.

A *bundle* is a closed itemset of two or more items: adding any item would lower its support. Closed itemsets are
enumerated directly, by prefix-preserving closure extension (Uno, Asai, Uchida and Arimura, 2004), so forty items that
always occur together yield one bundle rather than a trillion subsets.

Each bundle is mined under its *anchor*, the member with the fewest users. A user's *basket* for an anchor contains only
the more popular items that share enough users with it, and identical baskets are merged into one weighted row. This
limits skew: the most popular items have the fewest baskets.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.closed_sets import finish_branches
from corater.functions.measures import Overlap
from corater.operators.exact_search import find_exact_links
from corater.operators.matrix import count_users, degrees
from corater.operators.pairs import attach, join_user_sets, order_pair_ids_by_size
from corater.operators.skew import (
    enrich_by_key,
    auto_salted_join,
    skew_join,
    repartition_by_keys,
)
from corater.scratch import drop_materialized, materialize, materialize_measured

# Maximum size (baskets plus item ids) of a branch mined in a single task. Larger branches are split first.
BRANCH_SIZE = 1 << 14

# Search branch state: the current itemset and its support. Ids below `last_added` have already been skipped.
_BRANCH = ["anchor", "bundle", "n_users", "last_added"]
_BRANCH_KEY = _BRANCH[:2]


def mine_association_rules(
    ratings: DataFrame, min_users: int = 20, min_confidence: float = 0.5
) -> DataFrame:
    """Return (if_items, then_item, n_users, confidence, lift) rules from bundles with at least `min_users` users.

    Each bundle member is tried as the consequent, `then_item`, with the other members as the antecedent, `if_items`.
    `confidence` is the fraction of users with the antecedent who also have the consequent. `lift` divides it by the
    fraction of all users who have the consequent. Rating values, duplicates and rows with a null id are ignored.
    """
    links = find_exact_links(ratings, Overlap(min_users), min_users=min_users)
    sizes = materialize(degrees(links.interactions, "item_id", "size"))
    baskets = materialize(
        _build_baskets(attach(links.pairs(), sizes), links.interactions)
    )
    bundles = materialize(
        _with_members(_mine_closed_itemsets(baskets, min_users), sizes)
    )

    rules = bundles.select("*", F.inline("members")).withColumnRenamed(
        "item_id", "then_item"
    )
    rules = enrich_by_key(
        rules, _count_near_misses(bundles, baskets), ["then_item", "bundle"]
    ).fillna({"n_near": 0})
    first = F.col("members")[0]
    second = F.col("members")[1]
    antecedent_support = (
        F.when(F.size("bundle") == 2, first["size"] + second["size"] - F.col("size"))
        .when(F.col("then_item") == first["item_id"], F.col("n_near"))
        .otherwise(F.col("n_near") + F.col("n_users"))
    )
    confidence = F.col("n_users") / antecedent_support
    lift = confidence * count_users(ratings).first().n_users / F.col("size")
    antecedent = F.array_remove("bundle", F.col("then_item"))
    return rules.filter(confidence >= min_confidence).select(
        antecedent.alias("if_items"),
        "then_item",
        "n_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _build_baskets(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build (anchor, n_users, basket, weight) from frequent pairs with item sizes. Empty baskets are omitted."""
    anchor, other_item = order_pair_ids_by_size()
    shared_users = join_user_sets(pairs, interactions).filter("in_both")
    by_user = shared_users.groupBy(
        anchor.alias("anchor"), F.least("size_a", "size_b").alias("n_users"), "user_id"
    )
    baskets = by_user.agg(F.sort_array(F.collect_list(other_item)).alias("basket"))
    return baskets.groupBy("anchor", "n_users", "basket").agg(
        F.count("*").alias("weight")
    )


def _mine_closed_itemsets(baskets: DataFrame, min_users: int) -> DataFrame:
    """Return the closed frequent itemsets as (bundle, n_users), with each bundle's ids in ascending order."""
    rows = baskets.withColumns(
        {"bundle": F.array("anchor"), "last_added": F.lit(None).cast("long")}
    )
    is_large = F.col("load") > BRANCH_SIZE
    results = []
    previous_rows = None
    while True:
        branch_sizes = rows.groupBy(_BRANCH_KEY).agg(
            F.sum(F.size("basket") + 1).alias("load")
        )
        rows, (any_large,) = materialize_measured(
            skew_join(rows, branch_sizes, _BRANCH_KEY), F.some(is_large)
        )
        drop_materialized(previous_rows)
        previous_rows = rows
        results.append(
            materialize(_mine_small_branches(rows.filter(~is_large), min_users))
        )
        if not any_large:
            break
        closed_itemsets, rows = _expand_branches(rows.filter(is_large), min_users)
        results.append(closed_itemsets)

    # An anchor's baskets exclude rarer items. If one of those is in an itemset's closure, it anchors a superset with
    # the same support, so drop the subsumed itemset.
    itemsets = reduce(DataFrame.unionByName, results).filter(F.size("bundle") > 1)
    subsumed = itemsets.withColumn(
        "bundle", F.sort_array(F.slice("bundle", 2, F.size("bundle")))
    )
    return itemsets.withColumn("bundle", F.sort_array("bundle")).join(
        subsumed, ["bundle", "n_users"], "left_anti"
    )


def _mine_small_branches(rows: DataFrame, min_users: int) -> DataFrame:
    """Mine all closed itemsets of branches that fit in a single task. Each itemset starts with its anchor."""
    baskets = F.collect_list(F.struct("basket", "weight")).alias("baskets")
    branches = (
        repartition_by_keys(rows, *_BRANCH_KEY)
        .groupBy(_BRANCH)
        .agg(baskets)
        .drop("anchor")
    )
    return branches.mapInArrow(
        partial(finish_branches, min_users=min_users),
        "bundle array<long>, n_users long",
    )


def _expand_branches(rows: DataFrame, min_users: int) -> tuple[DataFrame, DataFrame]:
    """Run one search step using joins, returning each branch's closed itemset and the baskets of its extensions."""
    item, support = F.col("item_id"), F.col("count")
    counts = rows.withColumn("item_id", F.explode("basket")).groupBy(
        *_BRANCH, "item_id"
    )
    counts = counts.agg(F.sum("weight").alias("count"))
    is_candidate = (support >= min_users) & (support < F.col("n_users"))
    branches = counts.groupBy(_BRANCH).agg(
        F.sort_array(F.collect_list(F.when(support == F.col("n_users"), item))).alias(
            "implied"
        ),
        F.map_from_entries(
            F.collect_list(F.when(is_candidate, F.struct(item, support)))
        ).alias("optional"),
    )
    # An itemset whose closure contains a skipped item is already covered by that item's branch.
    is_duplicate = F.coalesce(
        F.array_min("implied") < F.col("last_added"), F.lit(False)
    )
    branches = materialize(
        branches.filter(~is_duplicate).withColumn(
            "closed", F.concat("bundle", "implied")
        )
    )

    rows = skew_join(
        rows, branches.select(*_BRANCH_KEY, "closed", "optional"), _BRANCH_KEY
    )
    rows = rows.withColumn(
        "basket", F.array_intersect("basket", F.map_keys("optional"))
    )
    rows = rows.withColumn("item_id", F.explode("basket")).filter(
        F.isnull("last_added") | (item > F.col("last_added"))
    )
    extension_cols = {
        "bundle": F.array_append("closed", item),
        "n_users": F.col("optional")[item],
        "last_added": item,
        "basket": F.array_remove("basket", item),
    }
    extended = (
        rows.withColumns(extension_cols)
        .groupBy(*_BRANCH, "basket")
        .agg(F.sum("weight").alias("weight"))
    )
    return branches.select(F.col("closed").alias("bundle"), "n_users"), extended


def _with_members(bundles: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `members`: the (size, item_id) of a bundle's items in ascending order, so the anchor comes first."""
    members = skew_join(
        bundles.withColumn("item_id", F.explode("bundle")), sizes, "item_id"
    )
    by_popularity = F.sort_array(F.collect_list(F.struct("size", "item_id")))
    return members.groupBy("bundle", "n_users").agg(by_popularity.alias("members"))


def _count_near_misses(bundles: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count users missing only `then_item` from a bundle of three or more items, as (bundle, then_item, n_near).

    The anchor's count comes from the baskets of the second member. Those never contain the anchor, so its count also
    includes the users who have the whole bundle.
    """
    anchors = F.explode(F.slice("members.item_id", 1, 2)).alias("anchor")
    probes = bundles.filter(F.size("bundle") > 2).select("bundle", anchors)
    joined = auto_salted_join(
        baskets.drop("n_users"), probes, "anchor", dealt_id="basket"
    )
    missing = F.array_except(F.array_remove("bundle", F.col("anchor")), "basket")
    near_misses = joined.filter(F.size(missing) == 1).groupBy(
        "bundle", F.get(missing, 0).alias("then_item")
    )
    return near_misses.agg(F.sum("weight").alias("n_near"))
