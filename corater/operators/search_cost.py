"""Cost metrics for a banded LSH search, computed without enumerating all its candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.values import sql_array, count_unordered_pairs, total
from corater.operators import lsh
from corater.operators.matrix import drop_null_ids
from corater.operators.pairs import attach
from corater.operators.schemes import AffineScheme, LSHScheme
from corater.scratch import materialize, materialize_measured


def count_hash_collisions(ratings: DataFrame, scheme: AffineScheme) -> DataFrame:
    """Return (hash_no, n_values, max_users, colliding_pairs) for each hash function, over all users.

    Functions with identical collisions are evaluated once, so each user produces only a few rows.
    """
    scheme = scheme.fitted(ratings)
    hashes = scheme.hashes()
    groups = scheme.alike_hashes()
    users = drop_null_ids(ratings).select("user_id").distinct()
    hash_values = users.select(
        F.posexplode(sql_array(hashes[group[0]] for group in groups)).alias(
            "group", "value"
        )
    )
    stats = (
        hash_values.groupBy("group", "value")
        .count()
        .groupBy("group")
        .agg(
            F.count("*").alias("n_values"),
            F.max("count").alias("max_users"),
            F.sum(count_unordered_pairs(F.col("count"))).alias("colliding_pairs"),
        )
    )
    return stats.select(
        F.explode(F.get(F.lit(groups), "group")).alias("hash_no"), "*"
    ).drop("group")


def compute_band_load(signatures: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return (band, n_buckets, n_items, largest_bucket, n_pairs) for each band, including those with no buckets."""
    buckets = lsh.lsh_buckets(lsh.lsh_bands(signatures, scheme), "band").select(
        "band", "bucket_size"
    )
    all_bands = signatures.sparkSession.range(len(scheme.runs), numPartitions=1)
    size = F.col("bucket_size")
    return (
        buckets.union(all_bands.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("band")
        .agg(
            F.count_if(size > 0).alias("n_buckets"),
            F.sum(size).alias("n_items"),
            F.max(size).alias("largest_bucket"),
            F.sum(count_unordered_pairs(size)).alias("n_pairs"),
        )
    )


def count_candidates(signatures: DataFrame, scheme: LSHScheme) -> int:
    """Return the exact number of item pairs that share a bucket, given (item_id, signature) rows.

    Items are grouped by their set of skewed buckets (`crowd`). Pairs that share a skewed bucket are
    counted by multiplying group sizes, and only the remaining pairs are enumerated.
    """
    signatures = signatures.select(
        "item_id", F.lit(1).cast("long").alias("copies"), "signature"
    )
    is_skewed = lsh.is_crowded()
    n_pairs = (F.col("copies_a") * F.col("copies_b")).alias("n")
    index = lsh.find_bucket_members(signatures, scheme)
    index, (n_entries, n_comparisons) = materialize_measured(
        index, F.count("*"), lsh.skewed_bucket_cost(F.lit(0))
    )
    if n_comparisons <= lsh.AFFORDABLE_COMPARISONS * n_entries:
        counts = lsh.generate_bucket_pairs(index).select(n_pairs)
    else:
        pairs = lsh.generate_bucket_pairs(index.filter(~is_skewed))
        buckets = F.sort_array(
            F.collect_list(F.struct(*lsh.BUCKET, "bucket_size"))
        ).alias("crowd")
        members = materialize(
            index.filter(is_skewed).groupBy("item_id", "copies").agg(buckets)
        )
        groups = members.groupBy("crowd").agg(
            F.min("item_id").alias("item_id"), F.sum("copies").alias("copies")
        )
        unskewed = attach(pairs, members.drop("copies"), "left")
        unskewed = unskewed.filter(
            ~F.arrays_overlap("crowd_a", "crowd_b").eqNullSafe(True)
        ).select(pairs.columns)
        pairs = unskewed.unionByName(
            lsh.generate_bucket_pairs(
                groups.select("item_id", "copies", F.inline("crowd"))
            )
        )
        counts = pairs.select(n_pairs).union(
            groups.select(count_unordered_pairs(F.col("copies")))
        )
    return counts.agg(total("n")).first()[0]
