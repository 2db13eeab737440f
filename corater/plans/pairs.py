"""Queries that clean, score and publish the curated similar-item pairs, and evaluate searches against them.

The pairs come from `known_pairs`. They are treated as unordered and deduplicated; null ids and self-pairs are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corater.functions.measures import Cosine, Jaccard
from corater.jobs.similar_items import publish_pairs
from corater.operators import lsh, pairs, search_quality
from corater.operators.audiences import Audiences
from corater.operators.pairs import PAIR_KEYS
from corater.operators.schemes import COSINE_SCHEME, JACCARD_SCHEME
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.sources import sinks
from corater.sources.tables import read_table

SWEPT_PERCENTS = range(30, 101, 10)


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the known pairs and count their rows, ordering each pair's ids numerically and lexicographically.

    Returns (item_a, item_b, text_a, text_b, n_rows, n_reversed), where a reversed row has the larger id first.
    """
    return pairs.canonicalize_pairs(read_table(spark, data_dir, "known_pairs"))


def attach_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each known pair to the smaller of its two user sets, flagging users who interacted with both items.

    Returns (item_a, item_b, user_id, in_both).
    """
    interactions = materialize(inputs.interactions(spark, data_dir))
    pairs_with_sizes = pairs.with_set_sizes(
        inputs.known_pairs(spark, data_dir), interactions
    )
    return pairs.join_user_sets(pairs_with_sizes, interactions).select(
        *PAIR_KEYS, "user_id", "in_both"
    )


def score_known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the set sizes, overlap, Jaccard similarity and binary cosine similarity of each known pair.

    Returns (item_a, item_b, n_a, n_b, n_shared, jaccard, cosine). The scores are null if an item has no users.
    """
    score_columns = (
        measure.score().alias(measure.name) for measure in (Jaccard(), Cosine())
    )
    scored = _measured(spark, data_dir).select(
        *PAIR_KEYS, "size_a", "size_b", "n_shared", *score_columns
    )
    return scored.withColumnsRenamed({"size_a": "n_a", "size_b": "n_b"})


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each known pair.

    Returns (item_a, item_b, similarity). The similarity is null if an item has no users.
    """
    return _measured(spark, data_dir).select(
        *PAIR_KEYS, Jaccard().score().alias("similarity")
    )


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact binary cosine similarity of each known pair.

    Returns (item_a, item_b, similarity). The similarity is null if an item has no users.
    """
    return _measured(spark, data_dir).select(
        *PAIR_KEYS, Cosine().score().alias("similarity")
    )


def filter_by_similarity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Keep the known pairs whose Jaccard similarity is at least `threshold`.

    Returns (item_a, item_b, similarity).
    """
    return pairs.filter_by_similarity(
        _measured(spark, data_dir), Jaccard(threshold)
    ).select(*PAIR_KEYS, "similarity")


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the pairs from `filter_by_similarity` in output file order, with each pair's ids in lexicographic order.

    Returns (item_a, item_b, similarity).
    """
    return sinks.sort_pairs(
        pairs.order_pair_ids_lexicographically(filter_by_similarity(spark, data_dir))
    )


def preview_pairs(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Preview the first `count` pairs from `filter_by_similarity` in output file order.

    Returns (item_a, item_b, similarity).
    """
    return sinks.preview_pairs(
        pairs.order_pair_ids_lexicographically(filter_by_similarity(spark, data_dir)),
        count,
    )


def write_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Write the pairs from `filter_by_similarity` to sorted text files and read them back.

    Writes `pairs` and a `report` with the first three pairs. Returns (line_no, item_a, item_b, similarity).
    """
    output = resolve_output_folder(spark, output)
    publish_pairs(filter_by_similarity(spark, data_dir, threshold), output)
    return sinks.read_pairs(spark, f"{output}/pairs")


def matched_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compare the pairs found by the Jaccard LSH search with the known pairs.

    Returns (item_a, item_b, status), with a status of 'matched', 'found_only' or 'known_only'.
    """
    found_pairs = lsh.similar_items(
        inputs.ratings(spark, data_dir), Jaccard(threshold), JACCARD_SCHEME
    )
    return pairs.match_pairs(found_pairs, read_table(spark, data_dir, "known_pairs"))


def pair_precision_recall(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the precision and recall of the cosine search against the known pairs.

    Returns one row of (n_found, n_truth, n_matched, precision, recall).
    """
    known_pairs = read_table(spark, data_dir, "known_pairs")
    return search_quality.evaluate_search(
        inputs.ratings(spark, data_dir), known_pairs, Cosine(threshold), COSINE_SCHEME
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the known pairs for Jaccard and cosine thresholds from 0.3 to 1.

    Uses exact search to isolate the effect of the threshold from LSH error. Returns (metric, threshold_pct,
    n_found, n_matched, precision, recall).
    """
    known_pairs = read_table(spark, data_dir, "known_pairs")
    return search_quality.threshold_sweep(
        inputs.ratings(spark, data_dir), known_pairs, SWEPT_PERCENTS
    )


def _measured(spark: SparkSession, data_dir: str) -> DataFrame:
    return Audiences.of(inputs.ratings(spark, data_dir)).measure(
        inputs.known_pairs(spark, data_dir)
    )
