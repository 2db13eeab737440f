"""Small test corpora. All texts, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.sources.tables import create_small_table

COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

# Column names that collide with those the operators use, or that need quoting.
CLASHING_NAMES = """
    row key spans words n_words kept stratum limits mark draw lane partition bounds shard slot count bucket fingerprint
    root place starts cut n_removed hashes hash start tokens coverage contaminated matches score n_tokens ids a.b
""".split()

SAMPLE_QUESTION = "Alice buys 12 kg of apples and gives 5 kg of them to Bob before noon. How many kg does Alice have left?"


def generate_text(n_words: int, seed: int) -> str:
    """Generate `n_words` pseudorandom words. Each seed gives a different, reproducible text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, and duplicate content, IDs and rows."""
    passage = generate_text(70, 1)
    long_text = generate_text(30_000, 2)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "ÉCOLE  İstanbul x 😀 ΟΔΟΣ"),
        (6, f"{generate_text(80, 3)} {passage}\n{generate_text(20, 4)}"),
        (
            7,
            f"\n{passage.replace(' ', '  ')} {generate_text(90, 5)} ü😀 a.b@mail.example.org 10.0.0.1",
        ),
        (8, long_text),
        (9, f"{long_text} more"),
        (10, f"{generate_text(200, 6)} Released under the MIT License."),
        (10, f"{generate_text(200, 6)} Released under the MIT License."),
        (10, generate_text(150, 7)),
        (None, f"{generate_text(60, 8)} {passage}"),
        (None, None),
        (-5, f"{generate_text(100, 9)}. {SAMPLE_QUESTION} {generate_text(40, 10)}"),
        (2**40, "buy now ### cheap\n" * 400),
        (12, "a " * 3000),
        (13, f"{'a ' * 120}<|endoftext|> b"),
        *((100 + i, generate_text(60 + 37 * i, 100 + i)) for i in range(20)),
    ]


def write_corpus(corpus_dir: Path, texts: list[tuple[int | None, str | None]]) -> str:
    """Write the corpus tables to `corpus_dir` and return its path. All tables are empty if `texts` is empty."""
    rows = {
        "documents": [
            (
                doc_id,
                text,
                ("en", "de", None)[len(text or "") % 3],
                ("web", None)[len(text or "") % 2],
                None,
            )
            for doc_id, text in texts
        ],
        "labels": [
            (6, 1, 0),
            (6, 0, None),
            (7, None, 1),
            (None, 1, 0),
            (10, 1, 0),
            (999, 0, 0),
        ],
        "benchmark": [
            (1, SAMPLE_QUESTION),
            (1, SAMPLE_QUESTION),
            (2, None),
            (3, ""),
            (None, generate_text(30, 11)),
        ],
    }
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows[name] if texts]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns.items())),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_small_table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each entry in `CLASHING_NAMES`, with the column name as its value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))
