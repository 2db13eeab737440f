"""Tests for benchmark decontamination. All benchmark questions in this file are synthetic."""

from __future__ import annotations

import re

import pytest

from corater.llm import decontamination, queries
from corater.llm.tables import read_corpus_table
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import SAMPLE_QUESTION, documents, generate_text

REPORT = queries.benchmark_contamination

REPEATED_NAMES_TEXT = "Ann passes it to Ben and Ben returns it to Ann so Ann throws it at Ben until Ben thanks Ann warmly"
ARITHMETIC_TEXT = "1 + 2 = 3, 4 + 5 = 9, 6 + 7 = 13, 8 + 8 = 16, 10 + 11 = ?"


@pytest.fixture
def benchmark(spark):
    return create_small_table(
        spark,
        enumerate(
            [SAMPLE_QUESTION, REPEATED_NAMES_TEXT, ARITHMETIC_TEXT, "too short to tell"]
        ),
        "item_id long, text string",
    )


def test_flags_only_documents_containing_benchmark_items(spark, corpus, corpus_report):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = {
        row
        for row in collect_rows(read_corpus_table(spark, corpus.folder, "benchmark"))
        if row[1]
    }
    expected = []
    for doc_id, text in [(doc_id, normalize(text)) for doc_id, text in corpus.texts]:
        matched_ids = sorted(
            item_id for item_id, item in items if normalize(item) in text
        )
        expected.append((doc_id, bool(matched_ids), ",".join(map(str, matched_ids))))
    assert_rows(corpus_report.select(["doc_id", "contaminated", "item_ids"]), expected)
    assert any(row[1] for row in expected) == bool(corpus.texts)


@pytest.mark.parametrize("n_broadcast", [40, decontamination.MAX_BROADCAST_WINDOWS])
def test_detects_variants_only_with_consistent_substitutions(
    spark, benchmark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", n_broadcast)
    variant = (
        SAMPLE_QUESTION.replace("Alice", "Émile")
        .replace("5", "seven")
        .replace("12", "3,000.5")
    )
    names = iter("Al Bo Cy Di Ed Flo Gus Hal".split())
    texts = [
        f"{generate_text(30, 1)} {SAMPLE_QUESTION.upper().replace(' ', ' *** ')} {generate_text(30, 2)}",
        SAMPLE_QUESTION.replace("Alice", "Carol")
        .replace("12", "40")
        .replace("kg", "pounds"),
        variant,
        REPEATED_NAMES_TEXT.replace("Ann", "Zoe").replace("Ben", "Max"),
        ARITHMETIC_TEXT,
        re.sub("Ann|Ben", lambda _: next(names), REPEATED_NAMES_TEXT),
        REPEATED_NAMES_TEXT.replace("Ben", "Ann"),
        " ".join(map(str, range(100, 200))),
        " ".join(SAMPLE_QUESTION.split()[:10]),
        "too short to tell",
    ]
    matches = decontamination.find_contamination(
        documents(spark, texts), benchmark
    ).drop("n_matched")
    expected = [
        (0, 0, 1.0, False),
        (1, 0, 1.0, True),
        (2, 0, 1.0, True),
        (3, 1, 1.0, True),
        (4, 2, 1.0, False),
    ]
    assert_rows(matches, expected)


@pytest.mark.parametrize("window", [1, 5, 8])
def test_detects_single_ngram_at_any_offset(spark, window):
    item = "red green blue cyan pink grey teal plum".split()[:window]
    paddings = [
        (["x"] * n_before, ["y"] * n_after)
        for n_before in range(9)
        for n_after in range(5)
    ]
    texts = [
        " ".join([*prefix, *ngram, *suffix])
        for ngram in (item, item[1:], item[:-1])
        for prefix, suffix in paddings
    ]
    items = create_small_table(
        spark, [(0, " ".join(item))], "item_id long, text string"
    )
    matches = decontamination.find_contamination(
        documents(spark, texts),
        items,
        decontamination.ContaminationSettings(window=window),
    )
    assert_rows(
        matches.select("doc_id", "n_matched"),
        [(doc_id, window) for doc_id in range(len(paddings))],
    )


def test_flags_rows_by_text_with_null_or_duplicate_ids(spark):
    rows = [
        (1, SAMPLE_QUESTION),
        (1, SAMPLE_QUESTION),
        (1, "clean"),
        (None, REPEATED_NAMES_TEXT),
        (None, None),
    ]
    items = create_small_table(
        spark,
        [(7, SAMPLE_QUESTION), (None, REPEATED_NAMES_TEXT)],
        "item_id long, text string",
    )
    flagged = decontamination.with_contamination(
        create_small_table(spark, rows, "doc_id long, text string"), items
    )
    expected = [
        (1, True, [7]),
        (1, True, [7]),
        (1, False, []),
        (None, True, []),
        (None, False, []),
    ]
    assert_rows(flagged.select("doc_id", "contaminated", "item_ids"), expected)


def test_preserves_uncontaminated_rows(clashing_docs, benchmark):
    expected = [
        row
        for row in collect_rows(clashing_docs)
        if SAMPLE_QUESTION not in (row[1] or "")
    ]
    assert_rows(decontamination.drop_contaminated(clashing_docs, benchmark), expected)
