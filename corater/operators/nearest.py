"""Exact k-nearest neighbours of each item by Jaccard similarity, with no threshold.

Each user's item list is sent to every item on it as a *candidate list* (the `offers` column). One shuffle
co-locates an item's lists, and a small array kernel counts and ranks the candidates, so individual co-occurrences
never become rows. The lists dominate shuffle size, so each is packed into a few bytes per item before replication.

That would still be quadratic in a heavy user's item count. Sort heavy users by degree, and define an item's
*suffix* (the `tail` column) as its heavy users at or above some degree. If k + 1 smaller items have an identical
suffix, each is at least as similar as this item to anything that overlaps it only in that suffix. The item can
therefore be *pruned* from those users' lists. A user who interacted with every item contributes only k + 1 candidates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from corater.functions.kernels import count_meetings, pack_offers
from corater.functions.measures import Jaccard
from corater.operators.audiences import (
    group_by_salted_key,
    heavy_keys,
    is_heavy_user,
    with_user_degree,
)
from corater.operators.copies import FINGERPRINT, fingerprint
from corater.operators.matrix import INTERACTION_KEYS
from corater.operators.pairs import PAIR_KEYS
from corater.operators.skew import (
    enrich_by_key,
    skew_join,
    hash_salt,
    salted_join,
    repartition_by_keys,
    top_k,
)
from corater.scratch import materialize

# Items with more users than this are salted so that several tasks count their candidate lists.
USERS_PER_LANE = 4096

_SIZED_PAIR = [*PAIR_KEYS, "size_a", "size_b"]
_OFFER = [*INTERACTION_KEYS, "size", "has_busy_user", "offers", "tails"]
_COUNTS = "item_a long, size_a long, item_b long, size_b long, tail long, n_shared long"


def top_similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, place, neighbour_id, n_shared, similarity) for items that share a user; ties to smaller ids."""
    heavy_users = heavy_keys(ratings, "user_id")
    is_heavy = is_heavy_user(F.col("degree"))
    interactions = materialize(with_user_degree(ratings, heavy_users))
    item_aggs = F.count("*").alias("size"), F.bool_or(is_heavy).alias("has_busy_user")
    items = materialize(interactions.groupBy("item_id").agg(*item_aggs))
    light_interactions = interactions.filter(~is_heavy & (F.col("degree") > 1))
    if heavy_users.isEmpty():
        pair_counts = _shortlist_candidates(
            _light_user_candidates(
                light_interactions, items.withColumn("tail", F.lit(0).cast("long"))
            ),
            k,
        )
    else:
        pair_counts = _shortlist_with_heavy_users(
            light_interactions, interactions.filter(is_heavy), items, heavy_users, k
        )
    ranked = _top_k_by_similarity(pair_counts, ["item_a"], k).withColumnsRenamed(
        {"item_a": "item_id", "item_b": "neighbour_id"}
    )
    return ranked.select("item_id", "place", "neighbour_id", "n_shared", "similarity")


def _collect_candidate_lists(groups: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Aggregate each group into `members` sorted by id, `offers` (packed ids and sizes), `tails` and any `extra_aggs`."""
    members = F.sort_array(
        F.collect_list(F.struct("item_id", "size", "tail", "has_busy_user"))
    )
    packed_candidates = F.arrow_udf(pack_offers, "binary")(
        "members.item_id", "members.size"
    )
    return groups.agg(members.alias("members"), *extra_aggs).withColumns(
        {"offers": packed_candidates, "tails": F.col("members.tail")}
    )


def _light_user_candidates(
    light_interactions: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each light user's candidate list with every item on it. The full list is in one row, so no self-join is needed."""
    members = repartition_by_keys(
        skew_join(light_interactions.select(INTERACTION_KEYS), items, "item_id"),
        "user_id",
    )
    return (
        _collect_candidate_lists(members.groupBy("user_id"))
        .select("*", F.inline("members"))
        .select(_OFFER)
    )


def _shortlist_candidates(offers: DataFrame, k: int) -> DataFrame:
    """Return the pairs that can reach item a's top `k`, with the number of a's candidate lists that contain b.

    `tail` identifies item b's pruned suffix if its users may add to the count, which requires item a to have a heavy user.
    """
    salt = hash_salt("user_id", F.ceil(F.col("size") / USERS_PER_LANE))
    salted_lists = offers.select(
        "item_id",
        "size",
        salt,
        "offers",
        F.when(F.col("has_busy_user"), F.col("tails")),
    )
    salted_lists = salted_lists.toDF("item_a", "size_a", "lane", "offers", "tails")

    count_cooccurrences = partial(count_meetings, k=k, max_users=USERS_PER_LANE)
    partial_counts = (
        repartition_by_keys(salted_lists, "item_a", "lane")
        .sortWithinPartitions("item_a")
        .mapInArrow(count_cooccurrences, _COUNTS)
    )
    return partial_counts.groupBy(*_SIZED_PAIR, "tail").agg(
        F.sum("n_shared").alias("n_shared")
    )


def _shortlist_with_heavy_users(
    light_interactions: DataFrame,
    heavy_interactions: DataFrame,
    items: DataFrame,
    heavy_users: DataFrame,
    k: int,
) -> DataFrame:
    """Count co-occurrences on the pruned lists, then add back the pruned interactions for shortlisted pairs."""
    heavy_interactions = materialize(skew_join(heavy_interactions, items, "item_id"))
    cutoffs = materialize(_compute_pruned_suffixes(heavy_interactions, k))
    is_pruned = (F.col("degree") >= F.col("cut")).eqNullSafe(True)
    retained = (
        enrich_by_key(heavy_interactions, cutoffs, "item_id")
        .filter(~is_pruned)
        .fillna({"tail": 0})
    )
    candidate_lists = _collect_candidate_lists(
        group_by_salted_key(retained, heavy_users, "user_id", "item_id"),
        F.max("degree").alias("degree"),
    )
    heavy_candidates = salted_join(
        heavy_interactions,
        candidate_lists,
        ["user_id"],
        key_rows="degree",
        dealt_id="item_id",
    ).select(_OFFER)
    items = enrich_by_key(items, cutoffs.drop("cut"), "item_id").fillna({"tail": 0})
    pair_counts = materialize(
        _shortlist_candidates(
            _light_user_candidates(light_interactions, items).union(heavy_candidates), k
        )
    )
    exact_counts = pair_counts.filter(F.col("tail") == 0).drop("tail")
    pair_counts = pair_counts.filter(F.col("tail") != 0)

    # Candidates with the same pruned suffix and partial count have the same final count, so keep only their top k.
    shortlist = _top_k_by_similarity(
        pair_counts, ["item_a", "tail", "n_shared"], k
    ).select(*_SIZED_PAIR, "n_shared")
    pruned = (
        skew_join(heavy_interactions, cutoffs, "item_id")
        .filter(is_pruned)
        .select("user_id", F.col("item_id").alias("item_b"))
    )
    item_a_users = heavy_interactions.select(
        "user_id", F.col("item_id").alias("item_a"), F.lit(True).alias("hit")
    )
    joined = enrich_by_key(
        enrich_by_key(shortlist, pruned, "item_b"), item_a_users, ["item_a", "user_id"]
    )
    return exact_counts.union(
        joined.groupBy(_SIZED_PAIR).agg(
            (F.max("n_shared") + F.count("hit")).alias("n_shared")
        )
    )


def _compute_pruned_suffixes(heavy_interactions: DataFrame, k: int) -> DataFrame:
    """Return (item_id, cut, tail): the minimum user degree at which an item is pruned, and that suffix's fingerprint."""
    suffix_window = Window.partitionBy("item_id").orderBy(F.desc("degree"))
    suffixes = heavy_interactions.groupBy("item_id", "size", "degree").agg(
        *fingerprint()
    )
    suffixes = suffixes.withColumns(
        {name: F.bit_xor(name).over(suffix_window) for name in FINGERPRINT}
    )
    dominated = suffixes.join(
        top_k(suffixes, FINGERPRINT, ["size", "item_id"], k + 1),
        ["item_id", "degree"],
        "left_anti",
    )
    longest_suffix = F.min_by(FINGERPRINT[0], "degree")
    return dominated.groupBy("item_id").agg(
        F.min("degree").alias("cut"), longest_suffix.alias("tail")
    )


def _top_k_by_similarity(
    pair_counts: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    return top_k(
        pair_counts.withColumn("similarity", Jaccard().score()),
        group_cols,
        [F.desc("similarity"), "item_b"],
        k,
    )
