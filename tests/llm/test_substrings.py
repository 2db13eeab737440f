from __future__ import annotations

import random
from collections import defaultdict

import duckdb
import pytest

from corater.llm import queries, queries_sql, substrings
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import CLASHING_NAMES, documents, generate_text

REPORT = queries.repeated_passages


def test_report_matches_reference_sql(corpus, corpus_report):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus.folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert (corpus_report.schema.names, corpus_report.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(corpus_report, collect_rows(expected))
    assert any(corpus_report["n_removed"].to_pylist()) == bool(corpus.texts)


@pytest.mark.parametrize("crowded_bucket", [0, 3, substrings.CROWDED_BUCKET])
def test_window_counts_are_exact_regardless_of_skew_threshold(
    spark, monkeypatch, configure, crowded_bucket
):
    monkeypatch.setattr(substrings, "CROWDED_BUCKET", crowded_bucket)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, window_size = random.Random(1), 12
    tokenized_docs = [rng.choices(["x", "y"], k=rng.randrange(90)) for _ in range(60)]
    positions_by_window = defaultdict(list)
    for doc_id, words in enumerate(tokenized_docs):
        for start in range(len(words) - window_size + 1):
            positions_by_window[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )

    expected = [
        (*pos, positions[0][0], len(positions))
        for positions in positions_by_window.values()
        for pos in positions
        if pos[0] > positions[0][0]
    ]
    assert_rows(
        substrings.find_repeated_windows(
            documents(spark, map(" ".join, tokenized_docs)), window_size
        ),
        expected,
    )


def test_removal_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c d",
        "one\ttwo\nb  c d three\n",
        "a b",
        "p q r p q r",
        "a b c x b c d",
        None,
    ]
    expected = [
        ("a b c d", 0),
        ("one\ttwo\nthree\n", 3),
        ("a b", 0),
        ("p q r p q r", 0),
        ("x ", 6),
        (None, 0),
    ]
    cleaned = substrings.remove_repeated_passages(documents(spark, texts), window=3)
    assert_rows(cleaned, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    passage = generate_text(60, 0)
    texts = [
        f"{generate_text(29, seed)} {seed} {passage} {seed} {generate_text(29, 5000 + seed)}"
        for seed in range(1, 1500)
    ]
    cleaned = substrings.remove_repeated_passages(documents(spark, texts))
    assert_rows(
        cleaned.select("doc_id", "n_removed"),
        [(doc_id, 60 * (doc_id > 0)) for doc_id in range(len(texts))],
    )


def test_preserves_passthrough_columns(clashing_docs):
    cleaned = substrings.remove_repeated_passages(clashing_docs).toArrow()
    passthrough_cols = [name for name in CLASHING_NAMES if name != "n_removed"]
    assert cleaned.column_names == clashing_docs.columns and set(
        collect_rows(cleaned.select(passthrough_cols))
    ) == {tuple(passthrough_cols)}
    removed_counts = {
        row for row in collect_rows(cleaned.select(["doc_id", "n_removed"])) if row[1]
    }
    assert removed_counts == {(7, 70), (9, 30000), (13, 120)}
