"""Detect and redact PII. Regexes find candidate spans, validators filter them, and context words adjust their scores.

Detection is a single SQL expression per row, so it needs no shuffle. The patterns use possessive quantifiers and match
only at the start of a character run, which keeps matching linear and avoids stack overflows on texts of any length.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.expressions import (
    let,
    optimization_barrier,
    prefix_scan,
    updated_text_columns,
    unwrap_rows,
    text_or_empty,
    extract_words,
    wrap_rows,
)

# Context window size on each side of a span, and the score adjustments for context words found in it.
CONTEXT_BYTES = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

MIN_SCORE = 0.5


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column, fewest_digits: int = 14) -> Column:
    """Check that the digits have a valid payment card length and pass the Luhn checksum."""

    def validate(digits: Column) -> Column:
        weighted_digits = F.transform(
            extract_words(F.reverse(digits), "."),
            lambda digit, index: digit.cast("int") * (1 + index % 2),
        )
        checksum = F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, value: acc + value - 9 * (value > 9).cast("int"),
        )
        return F.length(digits).between(fewest_digits, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), validate)


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN's length and checksum: with its first four characters moved to the end, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def validate(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        return F.length(iban).between(15, 34) & (
            F.aggregate(extract_words(rotated, "."), F.lit(0), update_remainder) == 1
        )

    return let(F.regexp_replace(match, " ", ""), validate)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Matches validated by `confirms` start at `score`; `context` words boost it.

    `clue` is a cheap prefilter pattern that every match must contain. Texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] = F.isnotnull
    clue: str = "[0-9]"


_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "payment",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)
_SECRET_WORDS = (
    "apikey",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)

# Validated matches from these recognizers reach `MIN_SCORE` regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "email", "mail", "mailto"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "host", "ip"),
        _has_valid_octets,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_WORDS, passes_luhn),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_WORDS, _has_phone_length
    ),
)

# The first two match fixed formats, so they detect card and phone numbers adjacent to other digits.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "card_number",
        r"[2-6](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
        0.6,
        _CARD_WORDS,
        lambda match: passes_luhn(match, fewest_digits=13),
    ),
    Recognizer(
        "phone_number",
        r"\+[0-9]{1,3} ?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w(+-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)",
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9][A-Z0-9]{0,2})?)(?!\w)",
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("social", "ssn"),
        _is_valid_ssn,
    ),
    Recognizer(
        "access_key", r"AKIA[0-9A-Z]{16}(?!\w)", 0.8, _SECRET_WORDS, clue="AKIA"
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+[0-9][\w-]*+",
        0.3,
        _SECRET_WORDS,
        lambda match: match.rlike("[A-Za-z]"),
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with (start, end, kind, score, start_byte, end_byte) for each PII match in the full text.

    Offsets are zero-based and end-exclusive, in code points or UTF-8 bytes. Spans are sorted by start, then by
    recognizer order. Spans of the same kind never overlap, and only the first of those with identical offsets is kept.
    Each row is evaluated independently, regardless of its id; null or empty texts have no spans.
    """
    return unwrap_rows(
        _scan_documents(docs, recognizers, min_score), spans=F.col("spans")
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]` and update `n_chars`, keeping all rows and columns.

    Overlapping spans are merged and labeled with the first span's kind. Rows without spans, including those with null
    text, are unchanged.
    """
    spans = F.col("spans")
    masked = let(
        F.col("text").cast("binary"), lambda text_bytes: _mask_spans(text_bytes, spans)
    )
    rows = _scan_documents(docs, recognizers, min_score).withColumn(
        "masked", F.when(F.size(spans) > 0, masked)
    )
    return unwrap_rows(
        rows, **updated_text_columns(docs, F.col("masked"), F.col("row.text"))
    )


def _scan_documents(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    def find_spans(prefilter: str) -> Column:
        ranked_recognizers = [
            (recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
            if recognizer.clue == prefilter
        ]
        candidate_text = F.when(text.rlike(prefilter), text).otherwise("")
        return let(
            candidate_text,
            lambda search_text: F.concat(
                *(
                    _find_validated_spans(search_text, *entry)
                    for entry in ranked_recognizers
                )
            ),
        )

    text = F.col("text")
    candidates = F.concat(
        *map(find_spans, sorted({recognizer.clue for recognizer in recognizers}))
    )
    scored_spans = let(
        text.cast("binary"),
        lambda text_bytes: F.transform(
            candidates, lambda span: _score_span(span, text_bytes, recognizers)
        ),
    )
    unique_spans = let(
        F.sort_array(F.filter(scored_spans, lambda span: span["score"] >= min_score)),
        _deduplicate_spans,
    )
    sorted_entries = F.sort_array(
        F.transform(
            unique_spans,
            lambda span: F.struct(span["start"], span["rank"], span.alias("span")),
        )
    )
    spans = F.transform(sorted_entries, lambda entry: entry["span"].dropFields("rank"))
    return wrap_rows(docs, text=text_or_empty()).select(
        "row", "text", optimization_barrier(spans).alias("spans")
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return spans for the matches that pass validation. End offsets are prefix sums of the gap and match lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches,
                    lambda match, index: length_fn(gaps[index]) + length_fn(match),
                ),
                operator.add,
            )

        columns = (
            matches.alias("match"),
            compute_end_offsets(F.length).alias("end"),
            compute_end_offsets(F.octet_length).alias("end_byte"),
        )
        candidates = F.arrays_zip(*columns).cast(
            "array<struct<match string, end int, end_byte int>>"
        )
        return F.transform(
            F.filter(
                candidates, lambda candidate: recognizer.confirms(candidate["match"])
            ),
            build_span,
        )

    def build_span(candidate: Column) -> Column:
        return F.struct(
            (candidate["end"] - F.length(candidate["match"])).alias("start"),
            candidate["end"].alias("end"),
            F.lit(rank).alias("rank"),
            F.lit(recognizer.kind).alias("kind"),
            F.lit(recognizer.score).alias("score"),
            (candidate["end_byte"] - F.octet_length(candidate["match"])).alias(
                "start_byte"
            ),
            candidate["end_byte"].alias("end_byte"),
        )

    def matches_to_spans(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, recognizer.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    return let(extract_words(text, recognizer.pattern), matches_to_spans)


def _score_span(
    span: Column, text_bytes: Column, recognizers: Sequence[Recognizer]
) -> Column:
    left_context = _slice_bytes(
        text_bytes,
        F.greatest(span["start_byte"] - CONTEXT_BYTES, F.lit(0)),
        span["start_byte"],
    )
    right_context = _slice_bytes(
        text_bytes, span["end_byte"], span["end_byte"] + CONTEXT_BYTES
    )
    context_pattern = F.lit(
        [_build_keyword_pattern(recognizer.context) for recognizer in recognizers]
    )[span["rank"]]

    def adjust_score(context: Column) -> Column:
        boost = CONTEXT_BOOST * F.regexp_like(context, context_pattern).cast("int")
        penalty = CONTEXT_PENALTY * context.rlike(
            _build_keyword_pattern(NEGATIVE_CONTEXT_WORDS)
        ).cast("int")
        return F.round(F.least(span["score"] + boost - penalty, F.lit(1.0)), 2)

    return span.withField(
        "score",
        let(
            F.lower(F.make_valid_utf8(F.concat_ws(" ", left_context, right_context))),
            adjust_score,
        ),
    )


def _deduplicate_spans(spans: Column) -> Column:
    def is_first_occurrence(span: Column, index: Column) -> Column:
        previous = F.get(spans, index - 1)
        return (
            (index == 0)
            | (span["start"] != previous["start"])
            | (span["end"] != previous["end"])
        )

    return F.filter(spans, is_first_occurrence)


def _mask_spans(text_bytes: Column, spans: Column) -> Column:
    def build_masked_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start_byte"] >= previous_end,
                F.concat(
                    _slice_bytes(text_bytes, previous_end, span["start_byte"]),
                    placeholder,
                ),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            _slice_bytes(
                text_bytes, F.array_max(running_max_ends), F.length(text_bytes)
            ),
        )

    return let(prefix_scan(spans["end_byte"], F.greatest), build_masked_text)


def _slice_bytes(text_bytes: Column, start: Column, end: Column) -> Column:
    """Return the byte range [start, end) as a string. Slicing a string would rescan it from the start on every call."""
    return F.substring(text_bytes, start + 1, end - start).cast("string")


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, words)) or '(?!)'})(?!\p{{L}})"
