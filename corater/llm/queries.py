"""Reports that run each operator on a full corpus directory with production settings.

Text and token IDs are reduced to digests so that runs can be compared without storing their full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm import (
    decontamination,
    licenses,
    packing,
    pii,
    quality,
    scoring,
    sharding,
    simhash,
    substrings,
)
from corater.llm.expressions import optimization_barrier, text_or_empty, extract_words
from corater.llm.license_templates import FAMILY_NAME_TEMPLATES
from corater.llm.tables import read_corpus_table
from corater.llm.tokenizing import SharedTokenizer
from corater.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four base kinds, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.with_pii_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 4,096-token training sequences."""
    return build_chunk_report(
        packing.pack_documents(
            read_corpus_table(spark, data_dir),
            SharedTokenizer.load(spark, TOKENIZER_FILE),
        )
    )


def build_chunk_report(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk of the packed sequences, with a checksum in place of its token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = packing.unpack_sequences(sequences)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages against earlier documents; report removed word counts and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=50
    )
    tokenized = deduplicated.select(
        "doc_id",
        "n_removed",
        optimization_barrier(extract_words(text_or_empty())).alias("words"),
    )
    n_words = F.size("words") + F.col("n_removed")
    digest = F.sha2(F.array_join("words", " "), 256)
    return tokenized.select(
        "doc_id", n_words.alias("n_words"), "n_removed", digest.alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into 24 shards balanced by row count."""
    text_bytes = text_or_empty().cast("binary")
    return sharding.shuffle_into_shards(
        read_corpus_table(spark, data_dir), n_shards=24
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the fixed and per-language calibrated rules."""
    signals = materialize(quality.measure(read_corpus_table(spark, data_dir)))
    results = quality.apply_quality_rules(
        signals,
        quality.calibrate_cutoffs(
            signals, read_corpus_table(spark, data_dir, "labels")
        ),
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *quality.SIGNALS, "base_failed", "kept", failed_rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log-likelihood and code length under models trained on the corpus with a 1/7 holdout."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scoring.score_documents(read_corpus_table(spark, data_dir), is_held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias(
        "item_ids"
    )
    flagged = decontamination.with_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "coverage", "reparameterised", item_ids
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license family name positions, all licenses mentioned or granted, and the top score per document."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_NAME_TEMPLATES)
    )
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        *("doc_id", "n_words"),
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


REPORTS = (
    personal_data,
    packed_pieces,
    repeated_passages,
    shuffled_shards,
    quality_verdicts,
    language_model_scores,
    benchmark_contamination,
    near_duplicates,
    license_labels,
)
