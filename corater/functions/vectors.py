"""Column expressions for factor vectors.

The rank is known when the plan is built, so sums are unrolled. Unlike `aggregate` and
`zip_with`, the unrolled expressions support whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corater.functions.values import is_finite, seeded_uniform


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two array columns in double precision, or null if an element is missing."""
    return F.expr(
        " + ".join(
            f"double(get(`{left_col}`, {dim})) * get(`{right_col}`, {dim})"
            for dim in range(rank)
        )
    )


def length(vector_col: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return F.sqrt(dot(vector_col, vector_col, rank))


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check whether an array column contains exactly `rank` finite numbers."""
    return (F.size(vector_col) == rank) & is_finite(dot(vector_col, vector_col, rank))


def scaled(vector_col: str, scalar: Column, rank: int) -> Column:
    """Multiply an array column by a scalar in double precision."""
    return F.array(
        *(F.get(vector_col, dim).cast("double") * scalar for dim in range(rank))
    )


def random_vector(key_col: str, rank: int, seed: int) -> Column:
    """Generate an initial vector with elements in [0, 1), deterministic for a given key and seed."""
    return F.array(
        *(seeded_uniform(seed * rank + dim, key_col) for dim in range(rank))
    ).cast("array<float>")
