"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each candidate cutoff gets an exact binomial upper bound on its false rejection rate per stratum. The Bonferroni
correction makes the bounds hold simultaneously, so they remain valid after selection (Angelopoulos et al., 2021).
Cutoffs are selected greedily by gain while the sum of their bounds stays within the risk budget.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.distributions import binomial_upper_bound
from corater.llm.expressions import (
    let,
    optimization_barrier,
    unwrap_rows,
    text_or_empty,
    extract_words,
    wrap_rows,
)
from corater.scratch import materialize

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

SYMBOL_PATTERN = "[#*$%&|<>]"

# Thresholds for the fixed rules, which apply before the calibrated rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Broadcast the labelled IDs up to this count, so calibration computes signals only for labelled documents.
MAX_BROADCAST_LABELS = 1 << 23

_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose `measure` (SQL over the signals) is above a cutoff, or below it if `sign` is -1."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]
    sign: int = 1

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the document fails the rule at `cutoff`, or null if the cutoff is null."""
        return self.sign * F.expr(self.measure) > self.sign * cutoff


RULES = (
    QualityRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0),
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_words)",
        (0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.3),
    ),
    QualityRule(
        "repeats",
        "try_divide(n_repeat_words, n_words)",
        (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
    ),
    QualityRule(
        "long_words",
        "try_divide(word_chars, n_words)",
        (6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
    ),
    QualityRule(
        "short_words",
        "try_divide(word_chars, n_words)",
        (1.5, 2.0, 2.5, 3.0, 3.25, 3.5, 3.75, 4.0),
        sign=-1,
    ),
)


@dataclass(frozen=True)
class RiskControl:
    """Limits the false rejection rate in every stratum to `max_false_rejection`, with probability `confidence`.

    The rate is relative to the good documents that pass the fixed rules, and the guarantee assumes the labelled ones
    are a random sample of them. A cutoff must reject at least `rejection_cost` bad documents per good one to qualify.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 10.0
    rules: Sequence[QualityRule] = RULES


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute (doc_id, stratum, *SIGNALS, base_failed) from the full text of each row.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by repeated trigrams. Null or empty text has all-zero signals and fails the
    fixed rules.
    """
    return _measured(docs, stratum).drop("row")


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the selected cutoffs as (stratum, rule, cutoff, n_good, n_good_rejected, n_bad_rejected, risk_bound).

    `labels` has columns (doc_id, quality), where 1 means good. Null labels and IDs are ignored, a document is good if
    any of its labels is, and duplicate rows count once. Null is treated as its own stratum. Strata with too few labels
    for the guarantee get no cutoffs. Ties on gain resolve to the median cutoff, which leaves the widest margin.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    labelled = (
        signals.filter(~F.col("base_failed")).join(doc_labels, "doc_id").distinct()
    )
    candidates = materialize(_count_rejections(labelled, control.rules))
    alpha = (1 - control.confidence) / max(candidates.count(), 1)

    gain = F.col("n_bad_rejected") - control.rejection_cost * F.col("n_good_rejected")
    bound = binomial_upper_bound(F.col("n_good_rejected"), F.col("n_good"), alpha)
    scored = (
        candidates.withColumn("gain", gain)
        .filter("gain >= 0")
        .select("*", optimization_barrier(bound).alias("risk_bound"))
    )
    eligible = scored.filter(F.col("risk_bound") <= control.max_false_rejection)

    by_gain = Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"))
    ties = F.sort_array(F.collect_list(F.struct(*eligible.columns)))
    best = (
        eligible.withColumn("place", F.rank().over(by_gain))
        .filter("place = 1")
        .groupBy("stratum", "rule")
    )
    best = best.agg(ties[F.shiftright(F.size(ties), 1)].alias("middle")).select(
        "middle.*"
    )

    cumulative_risk = F.sum("risk_bound").over(
        Window.partitionBy("stratum").orderBy(F.desc("gain"), "rule")
    )
    selected = best.withColumn("spent", cumulative_risk).filter(
        F.col("spent") <= control.max_false_rejection
    )
    return materialize(selected.drop("gain", "spent"))


def apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `failed_rules` (the calibrated rules a row fails) and a `kept` flag. Values equal to a cutoff pass."""
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "limits"
    )
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("calibrated")).agg(cutoff_map)
    rows = signals.join(
        by_stratum, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
    )
    failures = (
        F.when(rule.rejects(F.col("limits")[rule.name]), rule.name) for rule in rules
    )
    rows = rows.withColumn("failed_rules", F.array_compact(F.array(*failures))).drop(
        "calibrated", "limits"
    )
    return rows.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    stratum: str = "lang",
) -> DataFrame:
    """Return the rows that pass both the fixed and the calibrated rules, unchanged.

    Signals are computed in the same pass as the filter, so document text is never shuffled.
    """
    can_broadcast = labels.count() <= MAX_BROADCAST_LABELS
    labelled = (
        docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
        if can_broadcast
        else docs
    )
    cutoffs = calibrate_cutoffs(measure(labelled, stratum), labels, control)
    return unwrap_rows(
        apply_quality_rules(_measured(docs, stratum), cutoffs, control.rules).filter(
            "kept"
        )
    )


def _measured(docs: DataFrame, stratum: str) -> DataFrame:
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_signals(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            _count_repeat_words(words),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(SIGNALS, values))
        )

    rows = wrap_rows(
        docs, doc_id=F.col("doc_id"), stratum=F.col(stratum), text=text_or_empty()
    )
    rows = rows.select(
        "row",
        "doc_id",
        "stratum",
        F.inline(F.array(let(extract_words(text), compute_signals))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return rows.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as longs, with the hash in the high bits and the position in the low bits. Only those with
    matching hashes are compared as strings.
    """

    def encode_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(word, words[pos + 1], words[pos + 2]), _POSITION_BITS
            )
            + pos
        )

    def decode_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, pos + 1, 3), " ").alias("text"), pos.alias("at")
        )

    trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_trigram
    )
    candidates = _find_duplicates(
        trigrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(duplicates["at"], lambda pos: F.sequence(pos, pos + 2))
            )
        )
    )


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must also order them by key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: key(value).isin(
                *(key(F.get(ordered, i + step)) for step in (-1, 1))
            ),
        )

    return let(F.sort_array(values), filter_adjacent_duplicates)


def _count_rejections(labelled: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count good documents, good rejections and bad rejections for each (stratum, rule, cutoff)."""

    def evaluate_rule(rule: QualityRule) -> Column:
        cutoffs = F.lit([float(cutoff) for cutoff in rule.cutoffs])
        failed = F.filter(cutoffs, lambda cutoff: rule.rejects(cutoff))
        return F.struct(
            F.lit(rule.name).alias("rule"),
            cutoffs.alias("cutoffs"),
            failed.alias("failed"),
        )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    outcomes = labelled.select(
        "stratum", "quality", F.inline(F.array(*map(evaluate_rule, rules)))
    )
    outcome_counts = (
        outcomes.groupBy(outcomes.columns)
        .count()
        .withColumn("cutoff", F.explode("cutoffs"))
    )
    is_good = F.col("quality") == 1
    is_rejected = F.array_contains("failed", F.col("cutoff"))
    return outcome_counts.groupBy("stratum", "rule", "cutoff").agg(
        count_where(is_good).alias("n_good"),
        count_where(is_good & is_rejected).alias("n_good_rejected"),
        count_where(~is_good & is_rejected).alias("n_bad_rejected"),
    )
