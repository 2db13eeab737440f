"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Texts are tokenized, ignoring case and punctuation, into two variants: the literal tokens, and a template in which
numbers, names and units are masked with typed placeholders. Sliding windows of both variants are hash-joined with the
benchmark windows. Aligned windows form a passage, which matches if its substitutions are consistent: a value repeated
in the item must always map to the same value in the document, and distinct values to distinct ones (Baker, 1993).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.expressions import (
    document_key,
    let,
    optimization_barrier,
    index_range,
    unwrap_rows,
    text_or_empty,
    extract_words,
    wrap_rows,
)
from corater.operators.skew import skew_join
from corater.scratch import materialize, materialize_measured

TOKEN = r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}]++"

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and currency.
UNIT_WORDS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards
    mile miles mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons ml liter liters litre
    litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    mph kph celsius fahrenheit cent cents dollar dollars euro euros yen rupee rupees
""".split()

# Common sentence starters, which are not treated as names when capitalized.
COMMON_WORDS = """
    after all an and as at before but by calculate compute determine each every explain find for from given how if in
    is it let of on so suppose that the then there these they this to we what when where which while who why with you
""".split()

# Maximum window hashes per broadcast. Larger benchmarks are split into buckets, with one corpus scan per bucket.
MAX_BROADCAST_WINDOWS = 1 << 23

# Maximum stride, in tokens, between anchors in a text. Each broadcast window adds up to this many anchor hashes.
ANCHOR_STRIDE = 4


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for contamination detection.

    A document is contaminated if consistent passages cover `min_tokens` of an item's tokens, or all of a shorter item.
    `min_consistency` is the minimum fraction of a passage's substitutions that must be one-to-one. Items shorter than
    `window` tokens are never detected, and template windows count only if at most half their tokens are placeholders.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return (doc_id, item_id, n_matched, coverage, reparameterised) for each benchmark item found in a document.

    `benchmark` has columns (item_id, text). `n_matched` and `coverage` are the count and fraction of the item's tokens
    that matched. Duplicate rows are reported once.
    """
    return (
        _find_contamination_by_key(docs, benchmark, settings)
        .withColumn("key", F.col("key.doc_id"))
        .withColumnRenamed("key", "doc_id")
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids`, their maximum `coverage`, and whether any is `reparameterised`.

    Each row is evaluated on its full text, regardless of its id. Null and empty texts on either side never match, and
    an empty benchmark flags nothing. An item with a null id still flags the row, but is omitted from `item_ids`.
    """
    matches_by_key = _find_contamination_by_key(docs, benchmark, settings).groupBy(
        "key"
    )
    contamination = matches_by_key.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.some("reparameterised").alias("reparameterised"),
    )
    return unwrap_rows(
        wrap_rows(docs, key=document_key()).join(contamination, "key", "left"),
        contaminated=F.col("coverage").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        coverage=F.coalesce("coverage", F.lit(0.0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop rows that match any benchmark item and return the rest unchanged."""
    contaminated_keys = materialize(
        _find_contamination_by_key(docs, benchmark, settings).select("key").distinct()
    )
    return unwrap_rows(
        wrap_rows(docs, key=document_key()).join(contaminated_keys, "key", "left_anti")
    )


def _find_contamination_by_key(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    def build_replacement_pair(masked_token: Column, index: Column) -> Column:
        return F.when(
            masked_token.isin(*PLACEHOLDERS),
            F.concat_ws(" ", F.col("item_tokens")[index], F.col("tokens")[index]),
        )

    def collect_array_union(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    matches = _join_matching_windows(docs, benchmark, settings.window)
    passages = matches.groupBy(
        "key", "item", "n_item_tokens", "reading", F.col("start") - F.col("item_start")
    ).agg(
        collect_array_union(
            F.array_compact(F.transform("shape", build_replacement_pair))
        ).alias("replacements"),
        collect_array_union(
            F.sequence("item_start", F.col("item_start") + settings.window - 1)
        ).alias("covered"),
    )
    item_values = F.transform(
        "replacements", lambda pair: F.substring_index(pair, " ", 1)
    )
    doc_values = F.transform(
        "replacements", lambda pair: F.substring_index(pair, " ", -1)
    )
    n_one_to_one = F.least(
        F.size(F.array_distinct(item_values)), F.size(F.array_distinct(doc_values))
    )
    consistent_passages = passages.filter(
        n_one_to_one >= settings.min_consistency * F.size("replacements")
    )

    contamination = consistent_passages.groupBy("key", "item", "n_item_tokens").agg(
        F.size(collect_array_union("covered")).cast("long").alias("n_matched"),
        F.some(item_values != doc_values).alias("reparameterised"),
    )
    contamination = contamination.filter(
        F.col("n_matched") >= F.least("n_item_tokens", F.lit(settings.min_tokens))
    )
    coverage = (F.col("n_matched") / F.col("n_item_tokens")).alias("coverage")
    return contamination.select(
        "key",
        F.col("item.doc_id").alias("item_id"),
        "n_matched",
        coverage,
        "reparameterised",
    )


def _join_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Join document and benchmark windows with the same `shape`, prefiltering by hash to reduce the shuffle."""
    items = _tokenize_variants(
        benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    )
    items = _extract_windows(items, index_range(F.size("shape") - window + 1), window)
    n_placeholders = F.size(
        F.filter("shape", lambda masked_token: masked_token.isin(*PLACEHOLDERS))
    )
    items, (n_windows,) = materialize_measured(items, F.count("*"))
    items = items.filter(2 * n_placeholders <= window)

    n_buckets = math.ceil(n_windows / MAX_BROADCAST_WINDOWS) or 1
    buckets = (
        items.filter(F.pmod("hash", F.lit(n_buckets)) == bucket_id)
        for bucket_id in range(n_buckets)
    )
    candidates = [
        materialize(_find_candidate_windows(docs, bucket, window)) for bucket in buckets
    ]

    column_mapping = {
        "key": "item",
        "n_tokens": "n_item_tokens",
        "start": "item_start",
        "tokens": "item_tokens",
    }
    return skew_join(
        reduce(DataFrame.union, candidates),
        items.withColumnsRenamed(column_mapping),
        ["hash", "reading", "shape"],
    )


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return the document windows whose hash appears in `item_windows`.

    Texts are first probed with anchors: shorter n-grams taken at a fixed stride. Anchors are sized so that every
    window contains exactly one, so checking only the windows around matching anchors gives no false negatives.
    """
    stride = min(ANCHOR_STRIDE, math.ceil(window / 2))
    size = window - stride + 1
    anchor_start = F.col("at")
    n_tokens = F.size("shape")
    item_anchors = item_windows.select(
        F.explode(
            F.array(*(_ngram_hash(offset, size) for offset in range(stride)))
        ).alias("anchor")
    )

    doc_anchors = _tokenize_variants(docs).withColumn(
        "at", F.explode(index_range(F.ceil((n_tokens - size + 1) / stride).cast("int")))
    )
    doc_anchors = doc_anchors.withColumn("at", anchor_start * stride).withColumn(
        "anchor", _ngram_hash(anchor_start, size)
    )
    doc_anchors = doc_anchors.join(
        F.broadcast(item_anchors.distinct()), "anchor", "left_semi"
    )

    min_start = F.greatest(anchor_start - stride + 1, F.lit(0))
    max_start = F.least(anchor_start, n_tokens - window)
    windows = _extract_windows(
        doc_anchors,
        F.when(min_start <= max_start, F.sequence(min_start, max_start)),
        window,
    ).drop("n_tokens")
    return windows.join(
        F.broadcast(item_windows.select("hash").distinct()), "hash", "left_semi"
    )


def _tokenize_variants(texts: DataFrame) -> DataFrame:
    """Return (key, tokens, reading, shape) for the literal and masked variants of each text.

    `reading` is the variant index (0 for literal, 1 for masked), and `shape` holds that variant's tokens.
    """

    def build_variants(written: Column) -> Column:
        tokens = F.transform(written, lambda token: F.lower(token))
        return let(
            tokens,
            lambda lowercased: F.array(
                lowercased, F.zip_with(written, lowercased, _mask_token)
            ),
        )

    variants = let(extract_words(text_or_empty(), TOKEN), build_variants)
    tokenized = texts.select(
        document_key().alias("key"), optimization_barrier(variants).alias("readings")
    )
    return tokenized.select(
        "key",
        F.col("readings")[0].alias("tokens"),
        F.posexplode("readings").alias("reading", "shape"),
    )


def _extract_windows(variants: DataFrame, starts: Column, window: int) -> DataFrame:
    """Return (key, n_tokens, reading, start, hash, shape, tokens) for each variant's windows at `starts`."""
    start = F.col("start")
    return variants.withColumn("start", F.explode(starts)).select(
        *("key", F.size("shape").alias("n_tokens"), "reading", "start"),
        _ngram_hash(start, window).alias("hash"),
        F.slice("shape", start + 1, window).alias("shape"),
        F.slice("tokens", start + 1, window).alias("tokens"),
    )


def _ngram_hash(start: Column | int, size: int) -> Column:
    return F.xxhash64(*(F.col("shape")[start + offset] for offset in range(size)))


def _mask_token(written: Column, token: Column) -> Column:
    is_name = (
        (written != token) & ~token.isin(COMMON_WORDS) & written.rlike(r"^\p{Lu}\p{Ll}")
    )
    is_number = F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS)
    return (
        F.when(is_number, NUMBER)
        .when(token.isin(UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(token)
    )
