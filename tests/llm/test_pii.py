"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

from __future__ import annotations

import hashlib
import random

from corater.llm import pii, queries
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import CLASHING_NAMES, documents

REPORT = queries.personal_data

BASE_KINDS = ("email", "ip", "card", "phone")


def collect_pii_spans(spark, texts):
    return [
        spans
        for _, spans in sorted(
            collect_rows(
                pii.with_pii_spans(documents(spark, texts)).select("doc_id", "spans")
            )
        )
    ]


def test_report_matches_reference_base_spans(corpus, corpus_report):
    def summarize_expected_spans(text):
        spans = brute_force.find_base_pii_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_KINDS)
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    report = corpus_report.drop_columns("spans")
    assert_rows(
        report,
        [(doc_id, *summarize_expected_spans(text)) for doc_id, text in corpus.texts],
    )


def test_linear_time_regexes_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..--++  (x_é😀\n",
        "a.b",
        "@c.de",
        "1",
        "007",
        "256",
        "1.2.3.4",
        "4111111111111111",
        "+1 555 010 0199",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    actual = [
        [
            f"{span['kind']}:{span['start']}:{span['end']}"
            for span in spans
            if span["kind"] in BASE_KINDS
        ]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [brute_force.find_base_pii_spans(text) for text in texts]
    assert {span.split(":")[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_validates_matches_and_adjusts_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "4111 1111 1111 1112": [],
        "é" * 40 + " Visa 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.6)],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "DE89370400440532013000 is my account": [("iban", 1.0)],
        "DE89370400440532013001": [],
        "078-05-1120": [],
        "SSN: 078-05-1120": [("ssn", 0.6)],
        "SSN: 000-05-1120": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "recalled (555) 010-0199": [],
        "password=c7ced47da88d44a3b8": [("secret", 0.6)],
        "commit c7ced47da88d44a3b8": [],
        "+1 (555) 010-0199 4111111111111111": [
            ("phone_number", 0.6),
            ("card_number", 0.6),
        ],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_masks_overlaps_once_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing  here\n": "nothing  here\n",
        "😀 a@example.org, ü 10.0.0.1": "😀 [EMAIL], ü [IP]",
        "to x10.0.0.1y@10.0.0.2.example.org!": "to [EMAIL]!",
        "x" * 500_000: "x" * 500_000,
        "1 " * 200_000: "1 " * 200_000,
        "9" * 200_000 + ".1.1.1": "9" * 200_000 + ".1.1.1",
        "a@" + "b." * 100_000: "[EMAIL].",
        "é a@example.org" * 20_000: "é [EMAIL]" * 20_000,
    }
    assert_rows(pii.redact(documents(spark, cases)), enumerate(cases.values()))


def test_redaction_preserves_other_columns_and_updates_n_chars(clashing_docs):
    redacted = pii.redact(clashing_docs).toArrow()
    assert (
        redacted.column_names == clashing_docs.columns
        and redacted.num_rows == clashing_docs.count()
    )
    assert set(collect_rows(redacted.select(CLASHING_NAMES))) == {tuple(CLASHING_NAMES)}
    changed_rows = set(collect_rows(redacted)) - set(collect_rows(clashing_docs))
    assert [
        (doc_id, text[-12:], n_chars - len(text))
        for doc_id, text, _, _, n_chars, *_ in changed_rows
    ] == [(7, "[EMAIL] [IP]", 0)]
