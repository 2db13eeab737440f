"""Bottom-k sketches for estimating Jaccard similarity between items without their full user sets (Broder, 1997)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.pairs import attach
from corater.operators.skew import top_k

SKETCH_SIZE = 256


def build_item_sketches(interactions: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Return (item_id, sketch), where the sketch holds the item's `size` smallest user hashes in ascending order.

    Only one hash per interaction is needed, and the sketch is exact for items with at most `size` users.
    """
    hashed = interactions.select("item_id", F.xxhash64("user_id").alias("hash"))
    smallest_hashes = top_k(hashed, "item_id", ["hash"], size)
    return smallest_hashes.groupBy("item_id").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )


def estimate_jaccard(
    pairs: DataFrame, sketches: DataFrame, size: int = SKETCH_SIZE
) -> DataFrame:
    """Add a Jaccard `estimate` to pairs where both items have a sketch. Its standard error is at most 0.5 / sqrt(size).

    The smallest hashes across both sketches are a uniform sample of the union; the estimate is the fraction
    of that sample present in both.
    """
    sample = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, size)
    shared = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), sample)
    return attach(pairs, sketches).select(
        *pairs.columns, (F.size(shared) / F.size(sample)).alias("estimate")
    )
