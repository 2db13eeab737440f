"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

The corpus folder contains the `documents`, `labels` and `benchmark` tables. Each stage's output is materialized in
the shared folder, so losing an executor recomputes at most the current stage. Null texts and empty tables are
supported; each operator documents how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from corater.llm import decontamination, packing, pii, quality, simhash
from corater.llm.queries import TOKENIZER_FILE, build_chunk_report
from corater.llm.tables import read_corpus_table
from corater.llm.tokenizing import SharedTokenizer
from corater.scratch import materialize, scratch_scope
from corater.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or calibrated quality rules. Null and empty texts fail the fixed rules."""
    return quality.filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the smallest ID."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep all other rows, including null texts and duplicates."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null texts stay null."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each chunk's position. A null or empty text becomes a single EOS token."""
    return build_chunk_report(_pack_sequences(spark, docs))


STAGES: list[Stage] = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final chunk report."""
    return _run_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed sequences, including token IDs, to a new directory."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        _pack_sequences(
            spark, _run_stages(STAGES[:-1], spark, args.data_dir)
        ).write.parquet(args.output)


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, SharedTokenizer.load(spark, TOKENIZER_FILE))


if __name__ == "__main__":
    main()
