from __future__ import annotations

import random
import re

from corater.llm import licenses, queries
from corater.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text, write_corpus

REPORT = queries.license_labels

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def summarize_license_mentions(text):
    words = tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower(text))
    )
    mentions = [
        (i, LICENSE_NAMES[name])
        for i in range(len(words))
        for name in LICENSE_NAMES
        if words[i : i + len(name)] == name
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_matches(spark, texts, *templates):
    return [
        matches
        for _, _, matches in sorted(
            collect_rows(licenses.scan_licenses(documents(spark, texts), *templates))
        )
    ]


def test_report_includes_all_license_family_mentions(corpus, corpus_report):
    assert_rows(
        corpus_report.select(range(6)),
        [(doc_id, *summarize_license_mentions(text)) for doc_id, text in corpus.texts],
    )
    for *_, base_labels, labels, score in collect_rows(corpus_report):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


def test_finds_license_names_in_random_keyword_sequences(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["MIT ", "license.", "Apache-", "general\n", "Public_", "é", "LICENSE "]
    texts = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
        )
    )
    report = queries.license_labels(spark, write_corpus(tmp_path, texts)).drop(
        "labels", "score"
    )
    assert_rows(
        report, [(doc_id, *summarize_license_mentions(text)) for doc_id, text in texts]
    )


def test_each_notice_matches_only_its_own_template(spark):
    actual = collect_license_matches(
        spark,
        [
            f"{generate_text(40, 1)} {notice.text} {generate_text(40, 2)}"
            for notice in NOTICE_TEMPLATES
        ],
        NOTICE_TEMPLATES,
    )
    assert [
        [(match["start"], match["label"], match["score"]) for match in matches]
        for matches in actual
    ] == [[(40, notice.label, 1.0)] for notice in NOTICE_TEMPLATES]


def test_fuzzy_match_requires_key_phrase_and_word_order(spark):
    # Synthetic license text.
    text = "the owner hereby lets anyone copy and remix this artwork provided that credit always remains with the owner"
    texts = [
        text.replace("anyone", "any single person"),
        text.split(" ", 2)[2],
        text.replace("and remix", "but never remix"),
        "copy and remix " + " ".join(sorted(text.split())),
    ]
    reworded, truncated, negated, reordered = collect_license_matches(
        spark, texts, [LicenseTemplate("art", text, ("copy and remix",))]
    )
    assert [
        (match["start"], 0.6 <= match["score"] < 1) for match in reworded + truncated
    ] == [(0, True), (0, True)]
    assert negated == reordered == []


def test_ignores_extra_columns(odd_docs, clashing_docs):
    assert_rows(
        licenses.scan_licenses(clashing_docs),
        collect_rows(licenses.scan_licenses(odd_docs)),
    )
