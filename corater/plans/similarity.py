"""Queries that find similar items or users.

An item's user set (audience) is every user with a row for it in `ratings`, regardless of rating value. Thresholds are
inclusive, and each pair appears once, with the smaller id first.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard, SimilarityMeasure
from corater.functions.values import is_finite
from corater.jobs import erasure
from corater.jobs.pair_table import PairTable
from corater.operators import (
    bundles,
    copies,
    exact_search,
    graph,
    lsh,
    matrix,
    merging,
    nearest,
    neighbourhood,
)
from corater.operators.audiences import Audiences
from corater.operators.schemes import JACCARD_SCHEME, SIGNATURE_CAP
from corater.operators.skew import skew_join
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.folders import is_same_folder
from corater.sources.sinks import write_truth_pairs
from corater.sources.tables import read_table, write_table


def bulk_purchase_similar_parts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    min_quantity: float = 48.0,
) -> DataFrame:
    """Find parts bought in bulk by the same customers, using Jaccard LSH with capped signatures.

    A part's user set is the customers in `orders` with a `lineitem` of at least `min_quantity` for it. Returns
    (item_a, item_b, similarity) for the similar pairs that share an LSH band under the affine hash scheme.
    """
    line_items = read_table(spark, data_dir, "lineitem").toDF(
        "order_id", "item_id", "quantity"
    )
    orders = read_table(spark, data_dir, "orders").toDF("order_id", "user_id")
    purchases = skew_join(
        line_items.filter(is_finite("quantity") & (F.col("quantity") >= min_quantity)),
        orders,
        "order_id",
    )
    scheme = replace(JACCARD_SCHEME, cap=SIGNATURE_CAP)
    return lsh.similar_items(
        materialize(purchases.select(matrix.INTERACTION_KEYS)),
        Jaccard(threshold),
        scheme,
    )


def jaccard_pairs_high_recall(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find item pairs by Jaccard similarity, using LSH with seeded hashes for high recall at any data size.

    Returns (item_a, item_b, similarity). The false negative rate is about 0.1% for pairs exactly at the threshold.
    """
    return lsh.similar_items(inputs.ratings(spark, data_dir), Jaccard(threshold))


def cosine_pairs_high_recall(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find item pairs by binary cosine similarity, using LSH with seeded hashes for high recall at any data size.

    Returns (item_a, item_b, similarity). The false negative rate is at most 0.1% for pairs exactly at the threshold.
    """
    return lsh.similar_items(inputs.ratings(spark, data_dir), Cosine(threshold))


def exact_jaccard_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Find all pairs that meet the Jaccard threshold and write them to `truth` as search ground truth.

    Returns (item_a, item_b, n_shared, similarity).
    """
    return _build_ground_truth(spark, data_dir, output, Jaccard(threshold))


def exact_cosine_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Find all pairs that meet the binary cosine threshold and write them to `truth` as search ground truth.

    Returns (item_a, item_b, n_shared, similarity).
    """
    return _build_ground_truth(spark, data_dir, output, Cosine(threshold))


def top_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each item's `k` nearest neighbours by Jaccard similarity ('people also rated'), with no threshold.

    Returns (item_id, place, neighbour_id, n_shared, similarity). Ties are broken by ascending id.
    """
    return nearest.top_similar_items(inputs.ratings(spark, data_dir), k)


def similar_users(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Find all pairs of users whose item sets meet the Jaccard threshold.

    Users with fewer than `min_items` items are excluded, as one popular item would match them all. Returns (user_a,
    user_b, n_shared, similarity).
    """
    return exact_search.similar_users(
        inputs.ratings(spark, data_dir), Jaccard(threshold), min_items
    )


def similar_user_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Group users with similar histories to detect possible duplicate accounts or rating fraud rings.

    Groups are the connected components of the `similar_users` pairs. Returns (user_id, group_id, group_size) for
    groups of two or more, where `group_id` is the smallest member id.
    """
    return graph.similar_user_groups(
        inputs.ratings(spark, data_dir), Jaccard(threshold), min_items
    )


def new_item_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Match each new item to existing items by binary cosine similarity.

    An item is new if all its rows arrived in the table's latest arrival month (UTC). Returns (new_item_id,
    old_item_id, similarity).
    """
    ratings = inputs.ratings(spark, data_dir)
    matches = neighbourhood.match_against_rest(
        ratings, matrix.find_new_items(ratings), Cosine(threshold)
    )
    return matches.withColumnsRenamed(
        {"item_id": "new_item_id", "neighbour_id": "old_item_id"}
    )


def identical_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items with identical user sets, which are likely duplicate listings.

    Returns (item_id, group_id, group_size, n_users) for groups of two or more. `group_id` is the smallest member id.
    """
    groups = copies.find_identical_audiences(
        Audiences.of(inputs.ratings(spark, data_dir)).interactions
    )
    return groups.withColumnsRenamed(
        {"leader_id": "group_id", "copies": "group_size", "size": "n_users"}
    )


def similar_item_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Group related items, such as editions or episodes, into connected components of the Jaccard similarity graph.

    Returns (item_id, group_id, group_size) for every item. `group_id` is the smallest member id.
    """
    return graph.similar_item_groups(
        inputs.ratings(spark, data_dir), Jaccard(threshold)
    )


def pair_rating_agreement(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Measure rating agreement between items with similar user sets.

    Uses each user's latest finite rating of an item. Returns (item_a, item_b, n_shared, cosine, rating_cosine,
    mean_gap): the binary cosine, the cosine of the rating vectors, and the shared users' mean rating difference.
    """
    latest_ratings = matrix.get_latest_ratings(inputs.ratings(spark, data_dir))
    return neighbourhood.similar_pair_agreement(
        latest_ratings, Cosine(threshold)
    ).withColumnRenamed("similarity", "cosine")


def refresh_similar_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Build the cosine pair table without the latest month, merge that month incrementally, and return the changes.

    Returns (item_a, item_b, change, old_similarity, new_similarity), where a change is 'added', 'removed' or
    'updated'. Later months can be merged into the same output with `PairTable.add_ratings`.
    """
    ratings = inputs.ratings(spark, data_dir)
    is_recent = matrix.arrived_in_last_month(ratings)
    table = PairTable(spark, resolve_output_folder(spark, output), Cosine(threshold))
    table.add_ratings(0, ratings.filter(~is_recent))
    return table.add_ratings(1, ratings.filter(is_recent))


def item_bundle_rules(
    spark: SparkSession, data_dir: str, min_users: int = 20, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules ('users who rated these items also rated that one') from closed frequent itemsets.

    Each itemset has two or more items shared by at least `min_users` users, and adding any item would reduce its
    support. Returns (if_items, then_item, n_users, confidence, lift) for each item that the rest of its itemset
    predicts with at least `min_confidence`.
    """
    return bundles.mine_association_rules(
        inputs.ratings(spark, data_dir), min_users, min_confidence
    )


def merge_similar_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
    min_shared: int = 5,
) -> DataFrame:
    """Deduplicate items with similar user sets and remap their ratings to the surviving ids.

    An item merges into the most popular survivor that meets the Jaccard threshold and shares at least `min_shared`
    users with it. Overwrites `survivors` and `merged_ratings`. Returns (user_id, item_id, n_listings, rating): the
    number of source items merged into each row, and the user's latest finite rating of any of them.
    """
    ratings = inputs.ratings(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    survivors = write_table(
        merging.build_survivor_map(ratings, Jaccard(threshold), min_shared),
        f"{folder}/survivors",
    )
    return write_table(
        merging.merge_ratings(ratings, survivors), f"{folder}/merged_ratings"
    ).drop("rated_at")


def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_days: int = 365,
    threshold: float = 0.5,
) -> DataFrame:
    """Erase users inactive for `idle_days`, update the stored signatures and pairs, and report the impact per item.

    Writes copies of `ratings`, `holdout_ratings` and `user_factors` without those users; the sources are unchanged. The
    `signatures` and Jaccard `pairs` are built from the original data, then updated using the same hash modulus. Reruns
    are idempotent. Returns (item_id, n_erased, n_users, signature, n_gained, n_lost): each item's erased and remaining
    user counts, its signature or null, and how many similar items it gained and lost.
    """
    ratings = inputs.ratings(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    if is_same_folder(spark, folder, data_dir):
        raise ValueError(
            "The copies would replace the tables that they are read from. Choose another output folder."
        )
    inactive_users = erasure.find_inactive_users(ratings, timedelta(days=idle_days))
    index = erasure.ErasableIndex(spark, folder, Jaccard(threshold))

    def write_filtered_copy(name: str) -> DataFrame:
        return write_table(
            erasure.exclude_users(read_table(spark, data_dir, name), inactive_users),
            f"{folder}/{name}",
        )

    write_tasks = (
        partial(write_filtered_copy, name)
        for name in ("ratings", "holdout_ratings", "user_factors")
    )
    remaining_ratings, *_, interactions = run_in_parallel(
        spark, *write_tasks, partial(index.build, ratings)
    )
    item_changes = index.erase(
        1,
        skew_join(interactions, inactive_users, "user_id", "left_semi"),
        remaining_ratings,
    )
    index.drop_superseded(1)
    return item_changes


def _build_ground_truth(
    spark: SparkSession, data_dir: str, output: str | None, measure: SimilarityMeasure
) -> DataFrame:
    pairs = materialize(
        exact_search.find_exact_similar_items(inputs.ratings(spark, data_dir), measure)
    )
    write_truth_pairs(pairs, f"{resolve_output_folder(spark, output)}/truth")
    return pairs
