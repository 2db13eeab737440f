"""Incrementally update item pair overlaps from a batch of new interactions, without a full search.

A pair can only become similar if its overlap grows, which requires a user with a new interaction. The batch is
therefore joined to its own users' histories. Pairs with a stored overlap just add their delta. Any other pair was
below the threshold, so its delta must be large enough to cross it. Those few candidates are checked against an upper
bound from the two items' *summaries*, and their audiences are read only if they pass.

A summary is an item's size and a bitmap in which each of its users flips one bit. The Hamming distance between two
bitmaps is at most the size of the audiences' symmetric difference (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.functions.values import sql_array, total
from corater.operators.audiences import Audiences
from corater.operators.exact_search import find_exact_similar_items
from corater.operators.lsh import passes_size_filter
from corater.operators.pairs import (
    PAIR_KEYS,
    rename_for_side,
    attach,
    order_pair_ids_numerically,
)
from corater.operators.skew import skew_join, salted_join
from corater.scratch import materialize, materialize_measured

ADDED = "added"
REMOVED = "removed"
UPDATED = "updated"

BITMAP_WORDS = 16

# Maximum fan-out (pairs per input row) when joining a batch to its users' histories. Only a user with very many new
# items can exceed it, in which case the update falls back to an exact search of related items, with the same result.
FEW_MEETINGS = 256


def get_user_histories(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the stored `interactions` of a batch's users. For a small batch, the table is scanned but not shuffled."""
    return _semi_join(interactions, users, "user_id")


def build_item_summaries(interactions: DataFrame) -> DataFrame:
    """Aggregate distinct interactions into (item_id, size, bitmap)."""
    bits = interactions.withColumn(
        "bit", F.pmod(F.xxhash64("user_id"), F.lit(64 * BITMAP_WORDS)).cast("int")
    )
    words = (
        f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(BITMAP_WORDS)
    )
    return bits.groupBy("item_id").agg(
        F.count("*").alias("size"), sql_array(words).alias("bitmap")
    )


def add_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries into one per item. The parts must cover disjoint sets of its users."""
    bitmap = sql_array(f"bit_xor(bitmap[{word}])" for word in range(BITMAP_WORDS))
    return parts.groupBy("item_id").agg(
        F.sum("size").alias("size"), bitmap.alias("bitmap")
    )


def filter_pairs_by_items(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the stored pairs that contain any of `items`, which must be distinct."""
    flagged_pairs = attach(pairs, items.withColumn("chosen", F.lit(True)), "left")
    return materialize(
        flagged_pairs.filter(F.col("chosen_a") | F.col("chosen_b")).select(
            pairs.columns
        )
    )


def update_overlaps(
    stored_overlaps: DataFrame,
    new_interactions: DataFrame,
    histories: DataFrame,
    interactions: DataFrame,
    summaries: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """(item_a, item_b, n_shared, similarity) for every similar pair with an item that the `fresh` interactions have.

    Pairs that were counted but aren't similar come too, with a null similarity, so that they aren't counted again.
    Those whose sizes are too far apart to be similar are no longer followed.

    Args:
        stale: The stored (item_a, item_b, n_shared) with such an item, which include all that were similar.
        fresh: The new interactions.
        histories: The earlier interactions of their users.
        interactions: All interactions, the fresh ones included.
        items: The `summaries` of those.
        measure: The similarity and its threshold.
    """
    rows = histories.withColumn("is_fresh", F.lit(False)).unionByName(
        new_interactions.withColumn("is_fresh", F.lit(True))
    )
    users = rows.groupBy("user_id").agg(
        F.count("*").alias("degree"), F.count_if("is_fresh").alias("n_fresh")
    )
    join_size = total(F.col("degree").cast("double") * F.col("n_fresh"))
    users, (n_join_rows, n_rows) = materialize_measured(
        users.filter(F.col("n_fresh") > 0), join_size, total("degree")
    )
    related_items = rows.select("item_id").union(_explode_pair_items(stored_overlaps))
    if n_join_rows > FEW_MEETINGS * n_rows:
        changed_items = materialize(new_interactions.select("item_id").distinct())
        return find_exact_similar_items(
            _semi_join(interactions, related_items, "item_id"),
            measure,
            focus=changed_items,
        )

    summaries = _semi_join(summaries, related_items, "item_id")
    sizes = summaries.join(
        new_interactions.groupBy("item_id").count(), "item_id", "left"
    ).fillna({"count": 0})
    sizes = sizes.select(
        "item_id", "size", (F.col("size") - F.col("count")).alias("old_size")
    )
    rows = skew_join(
        skew_join(rows, sizes, "item_id"), users.drop("n_fresh"), "user_id"
    )
    is_known = F.isnotnull("n_shared")
    overlaps = stored_overlaps.join(
        _compute_overlap_deltas(rows, measure), PAIR_KEYS, "full"
    ).filter(is_known | F.col("may_cross"))
    overlaps = overlaps.select(
        *PAIR_KEYS, (F.col("n_shared") + F.coalesce("gain", F.lit(0))).alias("n_shared")
    )
    candidates = attach(overlaps, summaries).filter(
        passes_size_filter(measure) & (is_known | _may_be_similar(measure))
    )
    candidates, (n_unknown,) = materialize_measured(
        candidates.drop("bitmap_a", "bitmap_b"), F.count_if(~is_known)
    )
    if n_unknown:
        unknown_pairs = candidates.filter(~is_known).drop("n_shared")
        audiences = Audiences.of(
            _semi_join(interactions, _explode_pair_items(unknown_pairs), "item_id")
        )
        candidates = candidates.filter(is_known).unionByName(
            audiences.with_overlap(unknown_pairs)
        )
    return candidates.select(
        *PAIR_KEYS,
        "n_shared",
        F.when(measure.is_met(), measure.score()).alias("similarity"),
    )


def diff_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each pair with a similarity in either table as 'added', 'removed' or 'updated', with old and new scores."""
    old = old.filter(F.isnotnull("similarity")).withColumnRenamed(
        "similarity", "old_similarity"
    )
    new = new.filter(F.isnotnull("similarity")).withColumnRenamed(
        "similarity", "new_similarity"
    )
    change = (
        F.when(F.isnull("old_similarity"), ADDED)
        .when(F.isnull("new_similarity"), REMOVED)
        .otherwise(UPDATED)
    )
    return old.join(new, PAIR_KEYS, "full").select(
        *PAIR_KEYS, change.alias("change"), "old_similarity", "new_similarity"
    )


def _compute_overlap_deltas(rows: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Count newly shared users for pairs that pass the size filter, as (item_a, item_b, gain, may_cross).

    `may_cross` is true if the gain could bring a previously dissimilar pair up to the threshold.
    """
    new_rows = rename_for_side(rows.filter("is_fresh"), "a", "user_id", "degree")
    all_rows = rename_for_side(rows, "b", "user_id", "degree")
    matches = salted_join(
        all_rows, new_rows, ["user_id"], key_rows="degree", dealt_id="item_b"
    )
    matches = matches.filter(
        passes_size_filter(measure)
        & (~F.col("is_fresh_b") | (F.col("item_a") < F.col("item_b")))
    )
    max_old_overlap = measure.max_shared_if_dissimilar(
        F.col("old_size_a"), F.col("old_size_b")
    )
    delta = F.count("*")
    required_delta = F.max(
        measure.min_shared(F.col("size_a"), F.col("size_b")) - max_old_overlap
    )
    return (
        order_pair_ids_numerically(matches)
        .groupBy(PAIR_KEYS)
        .agg(delta.alias("gain"), (delta >= required_delta).alias("may_cross"))
    )


def _may_be_similar(measure: SimilarityMeasure) -> Column:
    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])"
            for word in range(BITMAP_WORDS)
        )
    )
    return F.least(
        size_a, size_b, (size_a + size_b - hamming_distance) / 2
    ) >= measure.min_shared(size_a, size_b)


def _explode_pair_items(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("item_id"))


def _semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    return materialize(
        skew_join(df, materialize(keys_df.select(key).distinct()), key, "left_semi")
    )
