from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corater.llm import queries, scoring
from corater.llm.tables import read_corpus_table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import documents

REPORT = queries.language_model_scores


def tokenize(text):
    return [*brute_force.words(brute_force.lower(text or "")), "E"]


def compute_unigram_scores(texts, holdout_mask):
    counts = Counter(
        token
        for text, is_holdout in zip(texts, holdout_mask)
        if not is_holdout
        for token in tokenize(text)
    )
    n_train = counts.total()
    for text, is_holdout in zip(texts, holdout_mask):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (n_train + len(counts) + 1))
            for count in token_counts
        )
        yield is_holdout, len(token_counts), sum(
            map(bool, token_counts)
        ), n_train, score


def test_report_matches_reference_unigram_scores(corpus, corpus_report):
    doc_ids = [doc_id for doc_id, _ in corpus.texts]
    texts = [text for _, text in corpus.texts]
    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in doc_ids
    ]
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(doc_ids, compute_unigram_scores(texts, holdout_mask))
    ]
    assert_rows(corpus_report.select(range(6)), expected)
    assert all(-math.inf < score < 0 for score in corpus_report["score"].to_pylist())


@pytest.mark.parametrize("n_broadcast", [0, 6, scoring.MAX_BROADCAST_KEYS])
def test_byte_scores_match_brute_force_context_tree_weighting(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_KEYS", n_broadcast)
    monkeypatch.setattr(scoring, "_GRAMS_PER_STEP", 13)
    texts = [
        "abab abab\nAbba",
        "ab ab ab ba é",
        None,
        "ab" * 30,
        " abab  ü ab " + "ab" * 30,
        "",
    ]
    holdout_mask, depth = [False] * 4 + [True] * 2, 2
    normalized_texts = [" ".join(tokenize(text)) for text in texts]
    train_counts = brute_force.context_tree_counts(normalized_texts[:4], depth)
    base_log_prob = brute_force.context_tree_log_probability(train_counts, depth)

    def compute_tree_scores(text):
        events = brute_force.context_tree_counts([text], depth)
        updated_log_probs = {
            event: brute_force.context_tree_log_probability(
                train_counts + Counter([event]), depth
            )
            for event in events
        }
        score = sum(
            n * (updated_log_probs[event] - base_log_prob)
            for event, n in events.items()
        )
        return (
            float(score),
            events.total(),
            float(-score * math.log2(10) / events.total()),
        )

    expected = [
        (i, *row, *compute_tree_scores(normalized_texts[i]))
        for i, row in enumerate(compute_unigram_scores(texts, holdout_mask))
    ]
    scores = scoring.score_documents(
        documents(spark, texts).coalesce(2), F.col("doc_id") >= 4, depth
    )
    assert_rows(scores, expected, tolerance=1e-8)


def test_holdout_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, small_tables):
    texts = [
        text
        for text, in collect_rows(read_corpus_table(spark, small_tables).select("text"))
        if len(text) > 500
    ]
    # Deliberately corrupt these copies by shuffling their characters.
    shuffled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:20]
    ]
    scores = scoring.score_documents(
        documents(spark, shuffled + texts), F.col("doc_id") < 40, depth=3
    )
    bits_per_byte = dict(collect_rows(scores.select("doc_id", "bits_per_byte")))
    assert (
        max(bits_per_byte[doc_id] for doc_id in range(20, 40)) < 3.5
        and min(bits_per_byte[doc_id] for doc_id in range(20)) > 5
    )


def test_untrained_model_scores_eight_bits_per_byte(clashing_docs):
    scores = scoring.score_documents(clashing_docs, F.lit(True), depth=1)
    assert_rows(
        scores.select("n_known", "train_tokens", "bits_per_byte"),
        [(0, 0, 8.0)] * clashing_docs.count(),
    )
