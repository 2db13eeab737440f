"""Queries on the stages of the LSH search, and on the cost and recall of its settings.

Unless stated otherwise, they use the Jaccard search's affine scheme on `ratings`: 51 hashes in ten bands of five
and a final band of one, with the number of users as the modulus.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard
from corater.operators import lsh, search_cost, search_quality, sketches, tuning
from corater.operators.schemes import (
    COSINE_SCHEME,
    JACCARD_SCHEME,
    SIGNATURE_CAP,
    AffineScheme,
)
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.sources.tables import write_table

SWEPT_WIDTHS = (2, 3, 5, 8)


def hash_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 51 affine hash values for each user.

    Returns (user_id, hashes).
    """
    ratings = inputs.ratings(spark, data_dir)
    return lsh.hash_users(ratings, JACCARD_SCHEME.fitted(ratings))


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user collisions per hash function to identify those that inflate the candidate set.

    Returns (hash_no, n_values, max_users, colliding_pairs): the number of distinct hash values, the maximum number
    of users sharing a value, and the number of colliding user pairs.
    """
    return search_cost.count_hash_collisions(
        inputs.ratings(spark, data_dir), JACCARD_SCHEME
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each item's 51-value MinHash signature, capped and uncapped, with the hash modulus.

    Writes `signatures` and returns (item_id, n_users, signature, full_signature). Values in `signature` are capped
    at 10000.
    """
    fitted = lsh.FittedAudiences.of(inputs.ratings(spark, data_dir), JACCARD_SCHEME)
    signatures = fitted.signatures.select(
        "item_id",
        F.col("size").alias("n_users"),
        lsh.capped("signature", SIGNATURE_CAP).alias("signature"),
        F.col("signature").alias("full_signature"),
    )
    return _write_with_modulus(
        signatures, fitted.scheme, f"{resolve_output_folder(spark, output)}/signatures"
    )


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's signature into eleven bands.

    Returns (item_id, band, band_key).
    """
    return lsh.lsh_bands(*_signatures(spark, data_dir)).drop(*lsh.BUCKET)


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the LSH buckets that contain at least two items, with their sizes.

    Returns (band, band_key, bucket_size).
    """
    return lsh.lsh_buckets(
        lsh.lsh_bands(*_signatures(spark, data_dir)), "band", "band_key"
    ).drop(*lsh.BUCKET)


def lsh_band_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inverted index from band keys to items, with bucket sizes and the hash modulus.

    Writes `band_index` and returns (item_id, band, band_key, bucket_size), including singleton buckets.
    """
    signatures, scheme = _signatures(spark, data_dir)
    index = lsh.band_index(materialize(signatures), scheme)
    return _write_with_modulus(
        index, scheme, f"{resolve_output_folder(spark, output)}/band_index"
    )


def lsh_band_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each band's cost from its bucket sizes, for both capped and uncapped signatures.

    Returns (capped, band, n_buckets, n_items, largest_bucket, n_pairs) over buckets with at least two items. No pairs
    are enumerated, so it is safe to run before a search.
    """
    signatures, scheme = _signatures(spark, data_dir)
    uncapped = materialize(signatures)
    capped = uncapped.withColumn("signature", lsh.capped("signature", SIGNATURE_CAP))
    uncapped_load = search_cost.compute_band_load(uncapped, scheme).select(
        F.lit(False).alias("capped"), "*"
    )
    capped_load = search_cost.compute_band_load(capped, scheme).select(
        F.lit(True).alias("capped"), "*"
    )
    return uncapped_load.union(capped_load)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs that share a bucket, with their exact Jaccard similarity and no threshold.

    Returns (item_a, item_b, n_bands, similarity). The result can be as large as `lsh_band_load` estimates, so use it
    to analyze a scheme rather than to search.
    """
    return lsh.candidate_pairs(inputs.ratings(spark, data_dir), JACCARD_SCHEME)


def lsh_band_sweep(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compare band widths for the Jaccard search by candidate count and recall.

    Returns (band_width, n_candidates, n_true, n_found, recall) for widths of 2, 3, 5 and 8, measured against an exact
    search.
    """
    schemes = [replace(JACCARD_SCHEME, width=width) for width in SWEPT_WIDTHS]
    return search_quality.sweep_band_widths(
        inputs.ratings(spark, data_dir), Jaccard(threshold), schemes
    )


def lsh_recall_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure LSH recall for each bin of exact cosine similarity.

    Compares the cosine search (band width 3) with an exact search. Returns (tenth, n_true, n_found, recall),
    where tenth 7 covers similarities in [0.7, 0.8).
    """
    return search_quality.compute_recall_by_similarity(
        inputs.ratings(spark, data_dir), Cosine(), COSINE_SCHEME
    )


def tune_search_settings(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    recall_target: float = 0.95,
) -> DataFrame:
    """Find the cheapest hash family and banding that meet a Jaccard recall target, without an exact search.

    Returns (family, n_bands, band_width, n_hashes, estimated_recall, n_comparisons, overcrowded, cost, meets_target,
    chosen) for each scheme evaluated. Pass the chosen scheme to the search commands as --hashes, --bands and --width.
    """
    return tuning.tune_search(
        inputs.ratings(spark, data_dir), Jaccard(threshold), recall_target
    )


def sketch_similarity_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compact sketch per item, and estimate the known pairs' Jaccard similarity from the sketches alone.

    Writes `sketches` of at most 256 values each, and returns (item_a, item_b, estimate) for the known pairs whose
    items both have users.
    """
    item_sketches = sketches.build_item_sketches(inputs.interactions(spark, data_dir))
    stored_sketches = write_table(
        item_sketches, f"{resolve_output_folder(spark, output)}/sketches"
    )
    return sketches.estimate_jaccard(
        inputs.known_pairs(spark, data_dir), stored_sketches
    )


def _signatures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, AffineScheme]:
    """Return MinHash signatures and the fitted scheme, omitting set sizes to avoid aggregating user sets."""
    ratings = inputs.ratings(spark, data_dir)
    scheme = JACCARD_SCHEME.fitted(ratings)
    return lsh.minhash_signatures(ratings, scheme), scheme


def _write_with_modulus(rows: DataFrame, scheme: AffineScheme, path: str) -> DataFrame:
    return write_table(
        rows.withColumn("modulus", F.lit(scheme.modulus).cast("long")), path
    ).drop("modulus")
