"""Column expressions for numeric values and timestamps."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison rejects both."""
    return F.abs(value) < math.inf


def count_unordered_pairs(count: Column) -> Column:
    """Return the number of unordered pairs among `count` elements."""
    return F.shiftright(count * (count - 1), 1)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string. Duplicate rows affect the result."""
    return total(F.xxhash64(*columns).cast("decimal(28,0)")).cast("string")


def root_mean_square(value: Column) -> Column:
    """Compute the root mean square used for RMSE, returning null for empty input."""
    return F.sqrt(F.avg(value * value))


def seeded_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is independent of retries and row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions. Parsing once is much faster than making dozens of Column API calls."""
    return F.expr(f"array({', '.join(expressions)})")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per mapping of column names to expressions or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
