"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance d differ in at most d blocks, so they share a bucket keyed by the remaining
blocks. Fingerprints are deduplicated before the search. Instead of being self-joined, oversized buckets are split
recursively on the bits that can still differ, which bounds the work per fingerprint without missing any pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.batches import sizes_to_offsets, split_batches, value_lengths
from corater.llm.expressions import (
    ascii_lower,
    document_key,
    let,
    index_range,
    unwrap_rows,
    text_or_empty,
    extract_words,
    wrap_rows,
)
from corater.operators.graph import connected_components
from corater.operators.skew import enrich_by_key, skew_join, top_k
from corater.scratch import materialize, materialize_measured

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BITS = 64

# Blocks per bucket key. At distance 2, three of five blocks give a 38-bit key, so chance collisions are rare even
# across billions of documents.
KEY_BLOCKS = 3

# Buckets with more distinct fingerprints than this are split again.
CROWDED_BUCKET = 64

_HASHES_PER_PORTION = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (key, fingerprint) for each row. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Shingles come from the full ASCII-lowercased text and are not deduplicated. Text shorter than `shingle_words` forms
    a single shingle. Null text and text with no words have fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(n_shingles),
            lambda start: F.xxhash64(build_shingle(words, start)),
        )

    def build_shingle(words: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(shingle_words))
        )

    hashed = docs.select(
        document_key().alias("key"),
        let(extract_words(ascii_lower(text_or_empty())), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        _compute_simhashes, hashed.select("key").schema.add("fingerprint", "long")
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return one row (a, b) per pair of distinct `fingerprint` values within Hamming distance `max_distance`."""
    if not 0 <= max_distance < N_BITS // 4:
        raise ValueError(f"The distance must be from 0 to {N_BITS // 4 - 1} bits.")
    initial_cols = {
        "bucket": F.lit(0),
        "open_bits": F.col("fingerprint"),
        "marks": F.array().cast("array<long>"),
    }
    entries = fingerprints.select("fingerprint").distinct().withColumns(initial_cols)
    n_free_bits = N_BITS
    pairs = []
    while True:
        block_bits = math.ceil(n_free_bits / (max_distance + KEY_BLOCKS))
        entries = entries.select(
            "fingerprint", F.inline(_sub_buckets(block_bits, max_distance))
        )
        shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
        needs_split = (F.col("count") > CROWDED_BUCKET) & F.lit(
            max_distance * block_bits < n_free_bits
        )
        entries, (has_splits,) = materialize_measured(
            skew_join(entries, shared_buckets, "bucket"), F.some(needs_split)
        )
        pairs.append(_verify_pairs(entries.filter(~needs_split), max_distance))
        if not has_splits:
            return reduce(DataFrame.union, pairs)
        entries = entries.filter(needs_split)
        n_free_bits = max_distance * block_bits


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row, labelling each connected component by its smallest ID.

    Documents with no words form one component. Grouping depends only on the text, even for null or duplicate IDs.
    `component_id` is null if every ID in the component is null.
    """
    members = _members(docs, shingle_words, max_distance).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return enrich_by_key(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, unchanged.

    Null IDs sort last. Ties are broken by the smaller text hash, and duplicate rows are reduced to one.
    """
    members = _members(docs, shingle_words, max_distance)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = members.groupBy("root").agg(min_key.alias("key")).select("key")
    rows = top_k(
        wrap_rows(docs, key=document_key()), "key", [F.xxhash64(F.to_json("row"))], 1
    )
    return unwrap_rows(rows.join(canonical_keys, "key", "left_semi"))


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return (key, fingerprint, root), where `root` identifies the connected component."""
    rows = materialize(compute_fingerprints(docs, shingle_words))
    parents = connected_components(find_hamming_pairs(rows, max_distance)).toDF(
        "fingerprint", "parent"
    )
    return enrich_by_key(rows, parents, "fingerprint").withColumn(
        "root", F.coalesce("parent", "fingerprint")
    )


def _sub_buckets(block_bits: int, max_distance: int) -> Column:
    """Return an entry's buckets, one per combination of free blocks (the blocks of `open_bits` allowed to differ).

    A pair that differs in fewer blocks collides under several combinations, but only the first should emit it. `marks`
    lists the free blocks in which the pair must differ; if it matches on one, an earlier combination covers the pair.
    """
    n_blocks = max_distance + KEY_BLOCKS
    shifts = [block_idx * block_bits for block_idx in range(n_blocks)]
    blocks = [
        F.shiftrightunsigned("open_bits", shift).bitwiseAND(
            (2**block_bits - 1) * (shift < N_BITS)
        )
        for shift in shifts
    ]

    def build_entry(combo_idx: int, free_indices: tuple[int, ...]) -> Column:
        key_blocks = (
            block for idx, block in enumerate(blocks) if idx not in free_indices
        )
        free_bits = sum(
            (
                F.shiftleft(blocks[idx], pos * block_bits)
                for pos, idx in enumerate(free_indices)
            ),
            F.lit(0),
        )
        must_differ = (idx for pos, idx in enumerate(free_indices) if idx > pos)
        block_hashes = (
            F.xxhash64("bucket", F.lit(idx), blocks[idx]) for idx in must_differ
        )
        return F.struct(
            F.xxhash64("bucket", F.lit(combo_idx), *key_blocks).alias("bucket"),
            free_bits.cast("long").alias("open_bits"),
            F.concat("marks", F.array(*block_hashes)).alias("marks"),
        )

    return F.array(
        *(
            build_entry(*combo)
            for combo in enumerate(combinations(range(n_blocks), max_distance))
        )
    )


def _verify_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        entries.select("bucket", "fingerprint", "marks").toDF("bucket", x, f"marks_{x}")
        for x in "ab"
    )
    pairs = left.join(right, "bucket").filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )
    return pairs.filter(~F.arrays_overlap("marks_a", "marks_b")).select("a", "b")


def _compute_simhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (key, hashes) to (key, fingerprint). Each pass counts two bit positions, one in each half of a 64-bit sum."""
    half = N_BITS // 2
    for batch in split_batches(batches, "hashes", _HASHES_PER_PORTION):
        sizes = value_lengths(batch["hashes"])
        hashes = np.append(batch["hashes"].flatten().to_numpy(), 0).view(np.uint64)
        starts = sizes_to_offsets(sizes)[:-1]
        sums = np.stack(
            [
                np.add.reduceat((hashes >> bit) & (1 << half | 1), starts)
                for bit in range(half)
            ],
            axis=1,
        )
        counts = np.hstack([sums & (2**half - 1), sums >> half]).astype(np.int64)
        is_set = (2 * counts > sizes[:, None]) & (sizes[:, None] > 0)
        packed = np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        yield pa.record_batch({"key": batch["key"], "fingerprint": packed})
