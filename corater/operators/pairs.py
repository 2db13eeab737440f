"""Operations on item pairs: canonical ordering, exact overlap, and evaluation against ground truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.functions.values import explode_rows
from corater.operators.matrix import INTERACTION_KEYS, degrees
from corater.operators.skew import enrich_by_key, skew_join, repartition_by_keys

PAIR_KEYS = ["item_a", "item_b"]
SIDES = ("a", "b")


def rename_for_side(items: DataFrame, side: str, *keep: str) -> DataFrame:
    """Rename columns for one side of a pair (`item_a`, `size_a` and so on), except those in `keep`."""
    renames = {
        name: f"{name.removesuffix('_id')}_{side}"
        for name in items.columns
        if name not in keep
    }
    return items.withColumnsRenamed(renames)


def attach(pairs: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table keyed by `item_id` to both sides of each pair."""
    for side in SIDES:
        pairs = skew_join(pairs, rename_for_side(items, side), f"item_{side}", how)
    return pairs


def order_pair_ids_numerically(pairs: DataFrame) -> DataFrame:
    """Put the smaller id of each pair first."""
    return pairs.withColumns(
        {"item_a": F.least(*PAIR_KEYS), "item_b": F.greatest(*PAIR_KEYS)}
    )


def order_pair_ids_lexicographically(pairs: DataFrame) -> DataFrame:
    """Order each pair's ids as strings (10 before 9), matching the pair file format."""
    string_ids = [F.col(name).cast("string") for name in PAIR_KEYS]
    return pairs.withColumns(
        {
            "item_a": F.least(*string_ids).cast("long"),
            "item_b": F.greatest(*string_ids).cast("long"),
        }
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as (item_id, neighbour_id, similarity), excluding self-pairs."""
    a, b = (F.col(name) for name in PAIR_KEYS)
    directed_pairs = explode_rows(
        [{"item_id": a, "neighbour_id": b}, {"item_id": b, "neighbour_id": a}]
    )
    return pairs.filter(a != b).select(directed_pairs, "similarity")


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct unordered pairs, smaller id first, excluding self-pairs and null ids."""
    return order_pair_ids_numerically(
        pairs.filter(F.col("item_a") != F.col("item_b")).select(PAIR_KEYS)
    ).distinct()


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate as in `deduplicate_pairs`, adding the ids in lexicographic order and total and reversed row counts."""
    valid_pairs = pairs.filter(F.col("item_a") != F.col("item_b")).withColumn(
        "reversed", F.col("item_a") > F.col("item_b")
    )
    string_ids = [F.col(name).cast("string") for name in PAIR_KEYS]
    return (
        order_pair_ids_numerically(valid_pairs)
        .groupBy(PAIR_KEYS)
        .agg(
            F.least(*string_ids).alias("text_a"),
            F.greatest(*string_ids).alias("text_b"),
            F.count("*").alias("n_rows"),
            F.count_if("reversed").alias("n_reversed"),
        )
    )


def with_set_sizes(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add each item's user count as `size_a` and `size_b`, using 0 for items with no interactions."""
    return attach(pairs, degrees(interactions, "item_id", "size"), "left").fillna(
        0, ["size_a", "size_b"]
    )


def order_pair_ids_by_size() -> tuple[Column, Column]:
    """Return a pair's item ids as (smaller, larger), ordered by `size_a` and `size_b`."""
    a = F.col("item_a")
    b = F.col("item_b")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    return F.when(a_is_smaller, a).otherwise(b), F.when(a_is_smaller, b).otherwise(a)


def join_user_sets(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row per pair and user in its smaller set, with `in_both` flagging users also in the larger set.

    `pairs` must include set sizes. The larger set is only probed, so the smaller set bounds the cost even if the
    other item is very popular. Extra `interactions` columns are retained, as `other_<name>` for the larger item.
    """
    smaller_id, larger_id = order_pair_ids_by_size()
    probes = skew_join(
        repartition_by_keys(pairs, *PAIR_KEYS).withColumn("item_id", smaller_id),
        interactions,
        "item_id",
    )
    probes = probes.withColumn("item_id", larger_id)
    lookup = interactions.withColumnsRenamed(
        {name: f"other_{name}" for name in interactions.drop(*INTERACTION_KEYS).columns}
    )
    joined = enrich_by_key(
        probes, lookup.withColumn("in_both", F.lit(True)), INTERACTION_KEYS
    )
    return joined.fillna({"in_both": False}).drop("item_id")


def filter_by_similarity(
    pair_counts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Keep pairs that share at least one user and meet the threshold, and add their `similarity`."""
    return pair_counts.filter(measure.is_met() & (F.col("n_shared") > 0)).withColumn(
        "similarity", measure.score()
    )


def compute_rating_agreement(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rescore distinct pairs with set sizes using `ratings`, which must have one row per user and item.

    Adds `rating_cosine`, the cosine similarity of the two items' rating vectors, and `mean_gap`, the mean
    absolute rating difference over their shared users.
    """
    rating = F.col("rating")
    other_rating = F.col("other_rating")
    item_norms = ratings.groupBy("item_id").agg(
        F.sqrt(F.sum(rating * rating)).alias("length")
    )
    shared_users = join_user_sets(
        attach(pairs, item_norms), ratings.select(*INTERACTION_KEYS, "rating")
    ).filter("in_both")
    norm_product = F.max(F.col("length_a") * F.col("length_b"))
    return shared_users.groupBy(pairs.columns).agg(
        F.try_divide(F.sum(rating * other_rating), norm_product).alias("rating_cosine"),
        F.avg(F.abs(rating - other_rating)).alias("mean_gap"),
    )


def match_pairs(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Label each unordered pair from either input as 'matched', 'found_only' or 'known_only'."""
    all_pairs = predicted.select(*PAIR_KEYS, F.lit(True).alias("found")).union(
        ground_truth.select(*PAIR_KEYS, F.lit(False))
    )
    status = (
        F.when(F.every("found"), "found_only")
        .when(F.some("found"), "matched")
        .otherwise("known_only")
    )
    return (
        order_pair_ids_numerically(all_pairs.filter(F.col("item_a") != F.col("item_b")))
        .groupBy(PAIR_KEYS)
        .agg(status.alias("status"))
    )


def compute_precision_recall(
    predicted: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return one row with n_found, n_truth, n_matched, precision and recall."""
    status = F.col("status")
    counts = match_pairs(predicted, ground_truth).agg(
        F.count_if(status != "known_only").alias("n_found"),
        F.count_if(status != "found_only").alias("n_truth"),
        F.count_if(status == "matched").alias("n_matched"),
    )
    return with_precision_recall(counts)


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add precision and recall from n_found, n_truth and n_matched. Each is null when its denominator is 0."""
    return counts.withColumns(
        {
            "precision": F.try_divide("n_matched", "n_found"),
            "recall": F.try_divide("n_matched", "n_truth"),
        }
    )
