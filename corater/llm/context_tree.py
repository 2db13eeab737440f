"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from counts.

A byte is predicted as eight binary decisions. Each decision, identified by its bit prefix, has its own context tree over
the preceding bytes. A node averages its Krichevsky-Trofimov estimate with the product of its children, which mixes all
context depths. The weights depend only on counts, so the trees are built level by level with aggregations.

A gram is a long that packs `depth` context bytes, with the oldest in the lowest bits, and the next byte above them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.distributions import log_gamma
from corater.scratch import materialize

MAX_DEPTH = 6


def compute_gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Map distinct (gram, n_train) rows to (gram, value), the log10 probability of the gram's byte given its context.

    This is the predictive probability of the byte after observing all training data. Grams with a zero count
    do not affect the model, so any gram can be queried.
    """
    gram_bits = _explode_gram_bits(grams, depth)
    count_exprs = (
        F.sum(F.when(F.col("bit") == bit, F.col("n_train")).otherwise(0)).alias(
            f"n{bit}"
        )
        for bit in (0, 1)
    )
    leaves = (
        gram_bits.groupBy("node")
        .agg(*count_exprs)
        .withColumns({"log_weighted": _log_kt_estimate(), "own": F.lit(1.0)})
    )
    levels = [materialize(leaves)]
    for _ in range(depth):
        levels.append(materialize(_aggregate_parent_level(levels[-1])))

    mixture = _mix_predictions(
        levels.pop().withColumns(
            {"p0": F.lit(0.0), "p1": F.lit(0.0), "deeper": F.lit(1.0)}
        )
    )
    for level in reversed(levels):
        parent_mixture = mixture.withColumnRenamed("node", "parent")
        mixture = _mix_predictions(
            level.withColumn("parent", _parent_node()).join(parent_mixture, "parent")
        )
    bit_prob = F.when(F.col("bit") == 1, F.col("p1")).otherwise(F.col("p0"))
    return (
        gram_bits.join(mixture, "node")
        .groupBy("gram")
        .agg(F.sum(F.log10(bit_prob)).alias("value"))
    )


def _explode_gram_bits(grams: DataFrame, depth: int) -> DataFrame:
    """Explode each gram into eight (node, bit) rows. A node ID packs the context above a sentinel 1 and the bit prefix."""
    rows = grams.withColumn("n_later", F.explode(F.lit(list(range(8)))))
    prefix = F.expr(f"shiftright(256 + shiftright(gram, {8 * depth}), n_later)")
    node = F.shiftleft(F.col("gram").bitwiseAND(256**depth - 1), 8) + F.shiftright(
        prefix, 1
    )
    return rows.select(
        "gram", "n_train", node.alias("node"), prefix.bitwiseAND(1).alias("bit")
    )


def _parent_node() -> Column:
    """Return the parent node ID: the same bit prefix with the oldest context byte dropped."""
    return F.shiftleft(F.shiftright("node", 16), 8) + F.col("node").bitwiseAND(255)


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for a node's bit counts."""
    n0, n1 = F.col("n0"), F.col("n1")
    estimate = (
        log_gamma(n0 + 0.5)
        + log_gamma(n1 + 0.5)
        - log_gamma(n0 + n1 + 1)
        - math.log(math.pi)
    )
    return F.when(n0 + n1 > 0, estimate).otherwise(0.0)


def _aggregate_parent_level(level: DataFrame) -> DataFrame:
    """Aggregate nodes into their parent level. `own` is the fraction of a node's weighted probability from its KT estimate."""
    sum_exprs = (F.sum(name).alias(name) for name in ("n0", "n1", "log_weighted"))
    parents = (
        level.groupBy(_parent_node().alias("node"))
        .agg(*sum_exprs)
        .withColumn("log_own", _log_kt_estimate())
    )
    log_own = F.col("log_own")
    log_children = F.col("log_weighted")
    log_sum = F.greatest(log_own, log_children) + F.log1p(
        F.exp(-F.abs(log_own - log_children))
    )
    return parents.withColumns(
        {"log_weighted": log_sum - math.log(2), "own": F.exp(log_own - log_sum)}
    ).drop("log_own")


def _mix_predictions(level: DataFrame) -> DataFrame:
    """Add each node's weighted prediction to those of its ancestors. `deeper` is the weight left for longer contexts."""
    weight_per_count = F.col("deeper") * F.col("own") / (F.col("n0") + F.col("n1") + 1)
    prob_exprs = (
        (F.col(f"p{bit}") + weight_per_count * (F.col(f"n{bit}") + 0.5)).alias(
            f"p{bit}"
        )
        for bit in (0, 1)
    )
    return level.select(
        "node", *prob_exprs, (F.col("deeper") * (1 - F.col("own"))).alias("deeper")
    )
