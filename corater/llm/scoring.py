"""Document scoring with two models trained on the corpus: a byte-level context tree and a word unigram model.

Both models score a document by summing lookup table values, one per byte n-gram or word. The tables are built from
the full corpus and stay distributed. A bounded number of the most frequent keys are broadcast and summed map-side.
The remaining keys are looked up with a join, which therefore has no hot keys.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import total
from corater.llm.batches import (
    to_list_array,
    flatten_text_bytes,
    split_batches,
    value_lengths,
)
from corater.llm.context_tree import MAX_DEPTH, compute_gram_probabilities
from corater.llm.expressions import text_or_empty
from corater.scratch import materialize, materialize_measured

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Broadcast limits: the number of keys per lookup table and the length of a broadcast word.
MAX_BROADCAST_KEYS = 1 << 20
MAX_BROADCAST_WORD_BYTES = 32

# End-of-text token, also used to pad the context before the first byte. It cannot collide with lowercased text.
END = "E"

_PORTION_BYTES = 8 << 20
_GRAMS_PER_STEP = 1 << 21

_COUNT_SCHEMA = "word string, gram long, n_train long, n_all long"
_SUM_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long,
    word_sum double, gram_sum double, rare_word array<string>, rare_gram array<long>
"""


def score_documents(docs: DataFrame, is_held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that are not held out and score every row, using `depth` bytes of context.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes, bits_per_byte). Tokens are
    the ASCII-lowercased words followed by an end-of-text token. `base_score` is their log10 probability under a
    unigram model with add-one smoothing, and `n_known` counts the tokens seen in training. `score` is the context-tree
    log10 probability of the space-joined tokens (`n_bytes` bytes), and `bits_per_byte` is the matching code length.

    Null or empty text yields only the end-of-text token. Duplicate rows are each trained on and scored, and a null
    `is_held_out` is treated as false. With no training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes.")
    held_out = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    texts = docs.select(
        F.col("doc_id").cast("long"), held_out, text_or_empty().alias("text")
    )

    counts = texts.mapInArrow(partial(_count_keys, depth=depth), _COUNT_SCHEMA).groupBy(
        "word", "gram"
    )
    word_count = F.when(F.col("word").isNotNull(), F.col("n_train"))
    counts, (n_train, vocab_size) = materialize_measured(
        counts.agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")),
        total(word_count),
        F.count_if(word_count > 0),
    )
    words, grams = (
        counts.where(F.col(key).isNotNull()).select(key, "n_train", "n_all")
        for key in ("word", "gram")
    )
    words = words.withColumn("value", F.log10(F.col("n_train") + 1))
    grams = materialize(grams.join(compute_gram_probabilities(grams, depth), "gram"))

    sums = _sum_values(texts, words, grams, depth)
    return sums.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (
            F.col("word_sum") - F.col("n_tokens") * math.log10(n_train + vocab_size + 1)
        ).alias("base_score"),
        F.col("gram_sum").alias("score"),
        "n_bytes",
        (-math.log2(10) * F.col("gram_sum") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _sum_values(
    texts: DataFrame, words: DataFrame, grams: DataFrame, depth: int
) -> DataFrame:
    short_words = words.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    frequent = _collect_frequent_keys(short_words, "word"), _collect_frequent_keys(
        grams, "gram"
    )
    map_fn = partial(
        _sum_frequent_values,
        frequent=texts.sparkSession.sparkContext.broadcast(frequent),
        depth=depth,
    )
    sums = materialize(
        texts.mapInArrow(map_fn, _SUM_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    def sum_rare_values(table: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        matched = sums.select("row", F.explode(f"rare_{key}").alias(key)).join(
            table, key
        )
        return matched.groupBy("row").agg(
            F.sum("value").alias(f"rare_{key}_sum"), *extra_aggs
        )

    rare_word_sums = sum_rare_values(
        words.where("n_train > 0"), "word", F.count("*").alias("rare_n_known")
    )
    rows = sums.join(rare_word_sums, "row", "left").join(
        sum_rare_values(grams, "gram"), "row", "left"
    )
    sum_cols = ("n_known", "word_sum", "gram_sum")
    return rows.withColumns(
        {name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in sum_cols}
    )


def _collect_frequent_keys(table: DataFrame, key: str) -> pa.Table:
    """Collect (key, value) for the top log2 frequency buckets that together fit within `MAX_BROADCAST_KEYS`."""
    table = table.withColumn("power", F.floor(F.log2("n_all")))
    sizes = dict(table.groupBy("power").count().collect())
    top_buckets = [
        low
        for low in sizes
        if sum(n for power, n in sizes.items() if power >= low) <= MAX_BROADCAST_KEYS
    ]
    return table.where(F.col("power").isin(top_buckets)).select(key, "value").toArrow()


def _count_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        key: str, keys: pa.Array | np.ndarray, counts: np.ndarray, is_held_out: bool
    ) -> pa.RecordBatch:
        columns = {
            "word": pa.nulls(len(keys), pa.string()),
            "gram": pa.nulls(len(keys), pa.int64()),
            key: keys,
        }
        return pa.record_batch(
            columns | {"n_train": counts * (not is_held_out), "n_all": counts}
        )

    for batch in batches:
        for is_held_out in (False, True):
            subset = batch.filter(pc.equal(batch["held_out"], is_held_out))
            for sub_batch in split_batches([subset], "text", _PORTION_BYTES):
                tokens = _tokenize(sub_batch["text"])
                words, counts = pc.value_counts(tokens.flatten()).flatten()
                yield build_batch("word", words, counts.to_numpy(), is_held_out)
                for _, grams in _iter_grams(tokens, depth):
                    yield build_batch(
                        "gram", *np.unique(grams, return_counts=True), is_held_out
                    )


def _sum_frequent_values(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-document partial sums over the broadcast keys, plus lists of the remaining keys."""
    word_table, gram_table = frequent.value
    gram_index = pd.Index(gram_table["gram"].to_numpy())
    # Missing keys get index -1, which selects the appended 0.
    word_values, gram_values = (
        np.append(table["value"].to_numpy(), 0.0) for table in (word_table, gram_table)
    )

    for batch in split_batches(batches, "text", _PORTION_BYTES):
        sum_by_doc = partial(np.bincount, minlength=batch.num_rows)
        tokens = _tokenize(batch["text"])
        words = tokens.flatten()
        word_rows = pc.list_parent_indices(tokens).to_numpy()
        word_indices = pc.index_in(words, word_table["word"]).fill_null(-1).to_numpy()

        n_bytes = 0
        gram_sum = 0.0
        n_rare_grams = 0
        rare_grams = []
        for gram_rows, grams in _iter_grams(tokens, depth):
            indices = gram_index.get_indexer(grams)
            n_bytes += sum_by_doc(gram_rows)
            gram_sum += sum_by_doc(gram_rows, gram_values[indices])
            n_rare_grams += sum_by_doc(gram_rows[indices < 0])
            rare_grams.append(grams[indices < 0])

        sums = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": value_lengths(tokens),
            "n_bytes": n_bytes,
            "n_known": sum_by_doc(word_rows[word_values[word_indices] > 0]),
            "word_sum": sum_by_doc(word_rows, word_values[word_indices]),
            "gram_sum": gram_sum,
            "rare_word": to_list_array(
                words.filter(word_indices < 0), sum_by_doc(word_rows[word_indices < 0])
            ),
            "rare_gram": to_list_array(np.concatenate(rare_grams), n_rare_grams),
        }
        yield pa.record_batch(sums)


def _tokenize(texts: pa.Array) -> pa.Array:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _iter_grams(
    tokens: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and n-gram of every byte, in chunks of bounded size."""
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(END * depth, pc.binary_join(tokens, " "), "")
    )
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    int64_windows = np.ndarray(len(data), "<i8", padded, strides=1)
    is_gram_start = np.ones(len(data), bool)
    is_gram_start[offsets[1:, None] - 1 - np.arange(depth)] = False
    for start in range(0, len(data), _GRAMS_PER_STEP):
        chunk = slice(start, start + _GRAMS_PER_STEP)
        rows = np.repeat(
            np.arange(len(tokens)), np.diff(np.clip(offsets, chunk.start, chunk.stop))
        )
        yield rows[is_gram_start[chunk]], (
            int64_windows[chunk] & (256 ** (depth + 1) - 1)
        )[is_gram_start[chunk]]
