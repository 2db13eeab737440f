from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from corater.llm import quality, queries
from corater.llm.distributions import binomial_upper_bound, log_gamma
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text

REPORT = queries.quality_verdicts

LABEL_SCHEMA = "doc_id long, quality int"


def test_report_matches_brute_force_signals_on_full_texts(corpus, corpus_report):
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text))
        for doc_id, text in corpus.texts
    ]
    assert_rows(corpus_report.drop_columns(["kept", "failed_rules"]), expected)
    assert all(
        kept == (not base_failed and not failed_rules)
        for *_, base_failed, kept, failed_rules in collect_rows(corpus_report)
    )


def test_repetition_counts_are_exact(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "c\n", "é\r\n", "\n", "|"], k=rng.randrange(70))
        )
        for _ in range(300)
    ]
    signals = quality.measure(documents(spark, texts), stratum="doc_id").drop("stratum")
    assert_rows(
        signals,
        [
            (doc_id, *brute_force.compute_quality_signals(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_log_gamma(spark):
    values = [0.5, 1.0, 2.5, 40.0, 1e12]
    df = create_small_table(spark, zip(values), "x double")
    assert_rows(
        df.select("x", log_gamma(F.col("x"))),
        [(x, math.lgamma(x)) for x in values],
        tolerance=1e-10,
    )


def test_binomial_tail_at_upper_bound_equals_significance_level(spark):
    cases = create_small_table(
        spark,
        [(0, 50), (3, 200), (400, 900), (9, 10), (4, 4), (0, 0)],
        "k long, n long",
    )
    for k, n, rate in collect_rows(
        cases.withColumn("rate", binomial_upper_bound(F.col("k"), F.col("n"), 0.001))
    ):
        tail = sum(
            math.comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1)
        )
        assert tail == pytest.approx(0.001, rel=1e-6) if k < n else rate == 1


def test_false_rejection_rate_is_within_risk_bound_per_stratum(spark):
    """Good documents have a symbol-to-word ratio uniform on [0, 0.31] or [0, 0.6], so each cutoff's true risk is known."""
    rng, rows, labels = random.Random(0), [], []
    max_rates = {f"narrow{i}": 0.31 for i in range(10)} | {
        None: 0.31,
        "wide": 0.6,
        "few": 0.31,
    }
    for stratum, max_rate in max_rates.items():
        for i in range(30 if stratum == "few" else 8000):
            rate = rng.uniform(0, max_rate) if i % 2 else rng.uniform(0.3, 0.5)
            labels.append((len(rows), i % 2))
            rows.append((len(rows), stratum, 10_000, round(10_000 * rate), False))
    signals = create_small_table(
        spark,
        rows,
        "doc_id long, stratum string, n_words long, n_symbols long, base_failed boolean",
    )
    risk_control = quality.RiskControl(rejection_cost=1, rules=quality.RULES[:1])
    cutoffs_df = quality.calibrate_cutoffs(
        signals, create_small_table(spark, labels, LABEL_SCHEMA), risk_control
    )
    cutoffs = {row.stratum: row for row in cutoffs_df.collect()}

    assert set(cutoffs) == set(max_rates) - {"few"} and cutoffs["wide"].cutoff == 1.0
    assert sum(row.cutoff == 0.3 for row in cutoffs.values()) >= 9
    assert all(
        1 - row.cutoff / max_rates[stratum] <= row.risk_bound <= 0.05
        for stratum, row in cutoffs.items()
    )


def test_filter_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    # Deliberately corrupt every tenth document to simulate low-quality text.
    texts = [
        generate_text(60, seed).replace(" ", " | " if seed % 10 == 0 else " ")
        for seed in range(600)
    ]
    labels = create_small_table(
        spark, [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    filtered_df = quality.filter_by_quality(
        documents(spark, texts).withColumn("lang", F.lit(None).cast("string")), labels
    )
    assert_rows(
        filtered_df,
        [(doc_id, text, None) for doc_id, text in enumerate(texts) if doc_id % 10],
    )


def test_filter_applies_only_base_rules_without_labels(spark, clashing_docs):
    expected = [
        row
        for row in collect_rows(clashing_docs)
        if not brute_force.compute_quality_signals(row[1] or "")[-1]
    ]
    assert_rows(
        quality.filter_by_quality(
            clashing_docs, create_small_table(spark, [], LABEL_SCHEMA)
        ),
        expected,
    )
