"""Attribute matrix factorization predictions to the user's own ratings (Hu, Koren and Volinsky, 2008).

A user's optimal vector is linear in their ratings, so a prediction is a sum with one term per rated item. Solving the
user's normal equations for the *requested* item's vector gives a direction that reduces each term to one dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.kernels import (
    add_equations,
    vectors_to_matrix,
    matrix_to_vectors,
    solve_ridge,
    weighted_equations,
)
from corater.functions.vectors import dot
from corater.operators.matrix import (
    INTERACTION_KEYS,
    distinct_interactions,
    filter_valid_ratings,
)
from corater.operators.model import DEFAULT_RANK
from corater.operators.ridge import DEFAULT_PENALTY
from corater.operators.skew import auto_salted_join, skew_join, top_k
from corater.scratch import materialize

# Contributions are quantized to this step for ranking, so that floating-point error doesn't break ties.
_TIE_STEP = 1e-12

_SUMS = "key long, sums array<double>"


def explain_predictions(
    ratings: DataFrame,
    requests: DataFrame,
    item_factors: DataFrame,
    k: int = 3,
    rank: int = DEFAULT_RANK,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the top `k` contributing items for each request.

    The output columns are (user_id, item_id, place, because_item_id, contribution, prediction).

    The user vector matches `ridge.solve_users` on the valid vectors in `item_factors`, so duplicate ratings each
    count. Contributions are ranked by absolute value, with ties broken by smaller id, and the full set sums to the
    prediction. Requests are deduplicated; those without a user history or an item vector produce no rows.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be above 0, or a user with few ratings has no single best vector."
        )
    vectors = item_factors.select("item_id", "features")
    request_vectors = materialize(
        skew_join(distinct_interactions(requests), vectors, "item_id")
    )
    history = skew_join(
        filter_valid_ratings(ratings),
        request_vectors.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    history = history.groupBy(INTERACTION_KEYS).agg(
        F.sum("rating").alias("stars"), F.count("*").alias("n_rows")
    )
    history = materialize(
        skew_join(history, vectors, "item_id").withColumnRenamed(
            "item_id", "because_item_id"
        )
    )

    terms = auto_salted_join(
        history,
        materialize(_solve_directions(request_vectors, history, rank, penalty)),
        "user_id",
        "because_item_id",
    )
    contribution = F.col("stars") * dot("features", "direction", rank)
    terms = terms.select(
        *INTERACTION_KEYS,
        "because_item_id",
        contribution.alias("contribution"),
        "prediction",
    )
    top_terms = top_k(
        terms,
        INTERACTION_KEYS,
        [F.rint(F.abs("contribution") / _TIE_STEP).desc(), "because_item_id"],
        k,
    )
    return top_terms.select(
        *INTERACTION_KEYS, "place", "because_item_id", "contribution", "prediction"
    )


def _solve_directions(
    request_vectors: DataFrame, history: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Solve the normal equations for each request and return (user_id, item_id, direction, prediction).

    The equations are much wider than the input rows, so they are summed while streaming over sorted rows rather than
    held in memory for all of a task's users. The first shuffle is a rebalance, which splits skewed user partitions.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = vectors_to_matrix(batch["sums"], (rank + 1) * (rank + 2) // 2)
            gram, rhs, n_rows = np.split(sums, [-rank - 1, -1], axis=1)
            directions = solve_ridge(
                np.hstack([gram, vectors_to_matrix(batch["features"], rank), n_rows]),
                rank,
                penalty,
            )
            result = batch.select(INTERACTION_KEYS).append_column(
                "direction", matrix_to_vectors(directions)
            )
            yield result.append_column(
                "prediction", pa.array((directions * rhs).sum(axis=1))
            )

    rows = history.select(
        F.col("user_id").cast("long").alias("key"), "features", "stars", "n_rows"
    )
    rows = rows.hint("rebalance", "key").sortWithinPartitions("key")
    partial_sums = rows.mapInArrow(
        partial(weighted_equations, rank=rank), _SUMS
    ).repartition("key")
    equations = partial_sums.sortWithinPartitions("key").mapInArrow(
        partial(add_equations, rank=rank), _SUMS
    )
    schema = "user_id long, item_id long, direction array<double>, prediction double"
    return skew_join(
        request_vectors, equations.withColumnRenamed("key", "user_id"), "user_id"
    ).mapInArrow(solve_batches, schema)
