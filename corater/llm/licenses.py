"""Detect license notices using a positional inverted index of their rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the corpus. Each occurrence
of an indexed word votes for the offset where the template would start. Where distinct words agree on an offset, the
surrounding passage is checked for key phrases and scored. Only these candidate passages are shuffled, not full texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corater.llm.expressions import (
    ascii_lower,
    document_key,
    optimization_barrier,
    text_or_empty,
    extract_words,
)
from corater.llm.license_templates import TEMPLATES, LicenseTemplate
from corater.scratch import materialize
from corater.sources.tables import create_small_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of words indexed per template, and how many of them must agree on a start offset.
N_INDEXED_WORDS = 6
MIN_MATCHING_WORDS = 2

# A fuzzy match may extend past either end of the template by this fraction of its length.
SLACK_RATIO = 0.25


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return (doc_id, n_words, matches) per row, with `matches` a sorted array of (start, template, label, score).

    `start` is a zero-based word offset, and `template` is an index into `templates`. `score`, from 0 to 1, is the
    IDF-weighted fraction of the template's bigrams found in the passage. Matching ignores ASCII case and punctuation.
    Each row is evaluated on its full text, regardless of its id; null or empty texts have no matches.
    """
    spark = docs.sparkSession
    tokenized = docs.select(
        document_key().alias("key"),
        optimization_barrier(
            extract_words(ascii_lower(text_or_empty()), WORD_PATTERN)
        ).alias("words"),
    )
    template_doc_freq = Counter(
        word for template in templates for word in set(_words(template.text))
    )
    matched_words = F.array_intersect(
        "words", F.split(F.lit(" ".join(template_doc_freq)), " ")
    )
    doc_stats = materialize(
        tokenized.select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            matched_words.alias("known"),
        )
    )

    # Collects at most one row per template word. Templates also count as documents for IDF.
    corpus_doc_freq = Counter(
        dict(doc_stats.select(F.explode("known")).groupBy("col").count().collect())
    )
    n_docs = doc_stats.count() + len(templates)
    idf = {
        word: math.log((n_docs + 1) / count)
        for word, count in (template_doc_freq + corpus_doc_freq).items()
    }

    candidates = _find_candidate_passages(
        tokenized, _build_postings(spark, templates, idf)
    )
    matches = _verified(
        candidates, _build_template_features(spark, templates, idf), min_score
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "template", "label", "score"))
    ).alias("matches")
    rows = doc_stats.join(matches.groupBy("key").agg(sorted_matches), "key", "left")
    return rows.select(
        "key.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _build_postings(
    spark: SparkSession, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> DataFrame:
    """Build the inverted index. `vote` is a bitmask with one bit per indexed word of a template."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        n_indexed = N_INDEXED_WORDS if template.key_phrases else MIN_MATCHING_WORDS
        indexed_words = sorted(set(words), key=lambda word: (-idf[word], word))[
            :n_indexed
        ]
        template_fields = (
            template_id,
            len(words),
            _slack_word_count(template),
            min(MIN_MATCHING_WORDS, len(indexed_words)),
        )
        rows += [
            (word, position, 1 << indexed_words.index(word), *template_fields)
            for position, word in enumerate(words)
            if word in indexed_words
        ]
    schema = "word string, position int, vote int, template int, size int, slack int, quorum int"
    return create_small_table(spark, rows, schema)


def _build_template_features(
    spark: SparkSession, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> DataFrame:
    """Build a lookup table of each template's required key phrases and IDF-weighted bigrams."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        phrases = [
            _join_padded(_words(phrase))
            for phrase in template.key_phrases or [template.text]
        ]
        bigrams = list(zip(words, words[1:])) or [words]
        rows.append(
            (
                template_id,
                template.label,
                phrases,
                [
                    (_join_padded(bigram), sum(map(idf.get, bigram)))
                    for bigram in bigrams
                ],
            )
        )
    schema = "template int, label string, phrases array<string>, pairs array<struct<text string, weight double>>"
    return create_small_table(spark, rows, schema)


def _find_candidate_passages(tokenized: DataFrame, postings: DataFrame) -> DataFrame:
    """Return (key, template, start, slack, passage) where enough indexed words agree on a template's start offset."""
    hits = tokenized.select(
        "key", "words", F.posexplode("words").alias("at", "word")
    ).join(F.broadcast(postings), "word")
    start = F.col("at") - F.col("position")
    passage_start = F.greatest(start - F.col("slack"), F.lit(0))
    passage_end = start + F.col("size") + F.col("slack")
    passage = F.concat_ws(
        " ",
        F.lit(""),
        F.slice("words", passage_start + 1, passage_end - passage_start),
        F.lit(""),
    )
    hits = hits.select(
        "key",
        "template",
        start.alias("start"),
        "slack",
        passage.alias("passage"),
        "quorum",
        "vote",
    )
    candidates = hits.groupBy(hits.columns[:-1]).agg(
        F.bit_count(F.bit_or("vote")).alias("n_agreeing")
    )
    return candidates.filter("n_agreeing >= quorum")


def _verified(
    candidates: DataFrame, template_features: DataFrame, min_score: float
) -> DataFrame:
    """Keep candidates that contain all key phrases and reach `min_score`, deduplicating those within `slack` words.

    Inserted words shift the voted offset, so `start` is reset to the earliest template bigram in the passage.
    """

    def sum_weights(bigrams: Column) -> Column:
        return F.aggregate(
            bigrams["weight"], F.lit(0.0), lambda acc, weight: acc + weight
        )

    passage = F.col("passage")
    bigrams = F.col("pairs")
    matched_bigrams = F.filter(bigrams, lambda bigram: passage.contains(bigram["text"]))
    matches = candidates.join(F.broadcast(template_features), "template").withColumn(
        "score", sum_weights(matched_bigrams) / sum_weights(bigrams)
    )
    matches = matches.filter(
        F.forall("phrases", lambda phrase: passage.contains(phrase))
        & (F.col("score") >= min_score)
    )
    distance = F.col("start") - F.lag("start").over(
        Window.partitionBy("key", "template").orderBy("start")
    )
    matches = matches.withColumn(
        "is_new", F.coalesce(distance > F.col("slack"), F.lit(True))
    ).filter("is_new")
    prefix = F.left(
        passage,
        F.array_min(
            F.transform(
                matched_bigrams, lambda bigram: F.position(bigram["text"], passage)
            )
        )
        - 1,
    )
    passage_start = F.greatest(F.col("start") - F.col("slack"), F.lit(0))
    return matches.withColumn(
        "start", (passage_start + F.regexp_count(prefix, F.lit(" "))).cast("long")
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _slack_word_count(template: LicenseTemplate) -> int:
    return (
        math.ceil(SLACK_RATIO * len(_words(template.text)))
        if template.key_phrases
        else 0
    )
