"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the smallest hash of its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser, and each such run is shuffled to the minimiser's bucket as one string
(a super-k-mer). Within a bucket, windows are sorted by their words and counted. Hashes are used only to partition
windows, never to test them for equality.

A first pass shuffles only run positions, which avoids shuffling text for minimisers that occur in a single document.
Identical strings are pre-aggregated before the shuffle. For skewed minimisers with many distinct strings, each window
is bucketed by its own hash, so bucket size does not grow with the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    value_lengths,
)
from corater.llm.expressions import (
    KEY_TYPE,
    document_key,
    let,
    optimization_barrier,
    updated_text_columns,
    unwrap_rows,
    text_or_empty,
    extract_words,
    wrap_rows,
)
from corater.operators.skew import skew_join
from corater.scratch import drop_materialized, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-gram length: long enough that unrelated texts rarely share a minimiser, and short enough to produce long runs.
MINIMISER_WORDS = 8

# Approximate number of distinct strings above which a bucket is treated as skewed.
CROWDED_BUCKET = 256

_RUN_SCHEMA = f"key {KEY_TYPE}, start int, n_windows int, minimiser long, variant int"
_STRING_SCHEMA = "bucket long, packed string, doc_id long, n long"
_COUNT_SCHEMA = (
    "bucket long, digest binary, first_doc_ids array<long>, n_copies array<long>"
)

_WORDS_PER_PORTION = 1 << 16
_BYTES_PER_PORTION = 1 << 20
_BYTES_PER_COMBINATION = 32 << 20

# Odd multipliers from the SplitMix64 generator.
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def find_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return (doc_id, start, first_doc_id, n_copies) for each window that also occurs in a document with a smaller id.

    `start` is a zero-based word offset. `n_copies` counts all occurrences of the window in rows with a non-null id.
    """
    repeats = _find_repeated_runs(
        wrap_rows(docs, key=document_key(), text=F.col("text")), window
    )
    return repeats.select("key.doc_id", F.inline("repeats"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the words covered by any window from `find_repeated_windows`, and add their count as `n_removed`.

    Each word is removed with its trailing whitespace, and `n_chars` is updated. Duplicates are detected on the original
    input. Repeats within a document, or across rows with the same id, are kept. Rows with a null id are neither
    modified nor matched against. Null texts and texts shorter than the window are unchanged.
    """
    rows = wrap_rows(docs, key=document_key(), text=F.col("text"))
    starts = F.sort_array(F.flatten(F.collect_set("repeats.start"))).alias("starts")
    rows = rows.join(
        _find_repeated_runs(rows, window).groupBy("key").agg(starts), "key", "left"
    )
    deduplicated = let(
        extract_words(F.col("text"), r"\S+\s*"),
        lambda words: _remove_covered_words(words, F.col("starts"), window),
    )
    rows = rows.select(
        "*",
        optimization_barrier(F.when(F.col("starts").isNotNull(), deduplicated)).alias(
            "cut"
        ),
    )
    text_columns = updated_text_columns(docs, F.col("cut.text"), F.col("text"))
    n_removed = F.coalesce("cut.n_removed", F.lit(0))
    return unwrap_rows(
        rows,
        doc_id=F.col("key.doc_id"),
        **text_columns,
        n_removed=n_removed.cast("long"),
    )


def _find_repeated_runs(rows: DataFrame, window: int) -> DataFrame:
    """Return (key, repeats) for each run containing a window that also occurs in a document with a smaller id."""
    super_kmers = _build_super_kmers(rows, window)
    digest = F.unhex(F.sha2("packed", 256))
    pre_aggregated = super_kmers.select("bucket", "packed", "key").mapInArrow(
        _combine_equal_strings, _STRING_SCHEMA
    )
    by_string = pre_aggregated.repartition("bucket").groupBy("bucket", "packed")
    buckets = by_string.agg(
        F.min("doc_id").alias("doc_id"), F.sum("n").alias("n"), digest.alias("digest")
    )
    window_counts = buckets.sortWithinPartitions("bucket").mapInArrow(
        partial(_count_windows, window=window), _COUNT_SCHEMA
    )

    def build_window_struct(first_doc_id: Column, index: Column) -> Column:
        start = F.col("start") + index
        n_copies = F.col("n_copies")[index]
        return F.struct(
            start.alias("start"),
            first_doc_id.alias("first_doc_id"),
            n_copies.alias("n_copies"),
        )

    occurrences = skew_join(
        super_kmers.withColumn("digest", digest).drop("packed"),
        window_counts,
        ["bucket", "digest"],
    )
    repeats = F.filter(
        F.transform("first_doc_ids", build_window_struct),
        lambda x: x["first_doc_id"] < F.col("key.doc_id"),
    )
    # Block predicate pushdown: pushing the filter down to the texts would give this branch a separate shuffle.
    return occurrences.select(
        "key", optimization_barrier(repeats).alias("repeats")
    ).filter(F.size("repeats") > 0)


def _build_super_kmers(rows: DataFrame, window: int) -> DataFrame:
    """Return (key, start, packed, bucket) for runs whose minimiser occurs under more than one document id."""
    hashes = F.transform(extract_words(text_or_empty()), lambda word: F.xxhash64(word))
    hashed = rows.filter(F.col("key.doc_id").isNotNull()).select(
        "key", hashes.alias("hashes")
    )
    find_runs = partial(
        _find_runs, window=window, minimiser_words=min(MINIMISER_WORDS, window)
    )
    runs = materialize(hashed.mapInArrow(find_runs, _RUN_SCHEMA))

    is_shared = (F.min("key.doc_id") < F.max("key.doc_id")).alias("is_shared")
    is_skewed = (F.approx_count_distinct("variant", 0.3) > CROWDED_BUCKET).alias(
        "is_crowded"
    )
    shared_minimisers = (
        runs.groupBy("minimiser").agg(is_shared, is_skewed).filter("is_shared")
    )
    candidate_runs = F.collect_set(
        F.struct("start", "n_windows", "minimiser", "is_crowded")
    ).alias("runs")
    runs_by_doc = materialize(
        skew_join(runs, shared_minimisers, "minimiser")
        .groupBy("key")
        .agg(candidate_runs)
    )
    drop_materialized(runs)
    texts = rows.select("key", "text").join(runs_by_doc, "key")

    def pack_run(words: Column, run: Column) -> Column:
        def pack_span(start: Column) -> Column:
            packed = F.array_join(F.slice(words, start + 1, step + window - 1), " ")
            minimiser = F.when(~run["is_crowded"], run["minimiser"])
            return F.struct(
                start.alias("start"), packed.alias("packed"), minimiser.alias("bucket")
            )

        step = F.when(run["is_crowded"], 1).otherwise(run["n_windows"])
        return F.transform(
            F.sequence(run["start"], run["start"] + run["n_windows"] - 1, step),
            pack_span,
        )

    spans_by_run = let(
        extract_words(F.col("text")),
        lambda words: F.transform("runs", lambda run: pack_run(words, run)),
    )
    packed_runs = texts.select("key", F.inline(F.flatten(spans_by_run)))
    return packed_runs.withColumn("bucket", F.coalesce("bucket", F.xxhash64("packed")))


def _remove_covered_words(words: Column, starts: Column, window: int) -> Column:
    def slice_gap_before(start: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(starts, index - 1) + window, F.lit(0))
        return F.slice(
            words, previous_end + 1, F.greatest(start - previous_end, F.lit(0))
        )

    def build_result(remaining: Column) -> Column:
        return F.struct(
            F.array_join(remaining, "").alias("text"),
            (F.size(words) - F.size(remaining)).alias("n_removed"),
        )

    return let(
        F.flatten(
            F.transform(F.concat(starts, F.array(F.size(words))), slice_gap_before)
        ),
        build_result,
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, minimiser_words: int
) -> Iterator[pa.RecordBatch]:
    """Map (key, hashes) to runs of consecutive windows sharing a minimiser. `variant` is a hash of the run's words."""
    for batch in split_batches(batches, "hashes", _WORDS_PER_PORTION):
        text_offsets, n_windows, starts = _window_starts(batch["hashes"], window)
        if not len(starts):
            continue
        ngram_hashes = _rolling_reduce(
            batch["hashes"].flatten().to_numpy().view(np.uint64),
            minimiser_words,
            _mix_hashes,
        )
        minimisers = _rolling_reduce(
            ngram_hashes, window - minimiser_words + 1, np.minimum
        )[starts]
        row_indices = np.repeat(np.arange(batch.num_rows), n_windows)
        run_offsets = np.flatnonzero(
            np.r_[
                True,
                (minimisers[1:] != minimisers[:-1])
                | (row_indices[1:] != row_indices[:-1]),
            ]
        )
        run_lengths = np.diff(run_offsets, append=len(starts))
        row_indices = row_indices[run_offsets]
        starts = starts[run_offsets]
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngram_hashes)])
        runs = {
            "key": batch["key"].take(row_indices),
            "start": (starts - text_offsets[row_indices]).astype(np.int32),
            "n_windows": run_lengths.astype(np.int32),
            "minimiser": minimisers[run_offsets].view(np.int64),
            "variant": (
                prefix_sums[starts + run_lengths + window - minimiser_words]
                - prefix_sums[starts]
            ).astype(np.int32),
        }
        yield pa.record_batch(runs)


def _combine_equal_strings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (bucket, packed, key) rows into the minimum document id and count per string.

    Spark's built-in aggregation would shuffle the strings twice.
    """
    for first_batch in batches:
        buffered = [first_batch]
        while sum(batch.nbytes for batch in buffered) < _BYTES_PER_COMBINATION and (
            next_batch := next(batches, None)
        ):
            buffered.append(next_batch)
        strings = (
            pa.Table.from_batches(buffered)
            .flatten()
            .rename_columns({"key.doc_id": "doc_id"})
        )
        aggregated = strings.group_by(
            ["bucket", "packed"], use_threads=False
        ).aggregate([("doc_id", "min"), ("doc_id", "count")])
        yield from aggregated.rename_columns(
            {"doc_id_min": "doc_id", "doc_id_count": "n"}
        ).to_batches()


def _count_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum document id and occurrence count for each window of each string.

    The input must be sorted by bucket. Strings with no repeated window are dropped.
    """
    for batch in _rebatch_by_bucket(
        split_batches(batches, "packed", _BYTES_PER_PORTION)
    ):
        words = pc.split_pattern(batch["packed"], " ")
        _, n_windows, starts = _window_starts(words, window)
        codes = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        ranks = _rolling_reduce(codes, window, _rank_pairs)[starts]

        first_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        n_copies = np.zeros(len(codes), np.int64)
        np.minimum.at(
            first_doc_ids, ranks, np.repeat(batch["doc_id"].to_numpy(), n_windows)
        )
        np.add.at(n_copies, ranks, np.repeat(batch["n"].to_numpy(), n_windows))
        result = batch.select(["bucket", "digest"])
        result = result.append_column(
            "first_doc_ids", to_list_array(first_doc_ids[ranks], n_windows)
        )
        result = result.append_column(
            "n_copies", to_list_array(n_copies[ranks], n_windows)
        )
        yield result.filter(
            np.maximum.reduceat(n_copies[ranks], sizes_to_offsets(n_windows)[:-1]) > 1
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*buffered, batch.slice(0, last_bucket_start)])
            buffered = []
        buffered.append(batch.slice(last_bucket_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _window_starts(
    lists: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list offsets, the window count per list, and each window's start index in the flattened values."""
    sizes = value_lengths(lists)
    offsets = sizes_to_offsets(sizes)
    n_windows = np.maximum(sizes - window + 1, 0)
    return offsets, n_windows, concat_ranges(offsets[:-1], n_windows)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values. Each step merges two spans, at most doubling the span length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MIXERS[0] + right
    return (mixed ^ (mixed >> 31)) * _MIXERS[1]


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dense rank of each pair, so equal ranks imply identical word sequences."""
    return np.unique(left << 32 | right, return_inverse=True)[1]
