"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from corater.plans import (
    files,
    hashing,
    matrix,
    pairs,
    prediction,
    recommendation,
    similarity,
    streams,
    training,
)

QUERY_MODULES = (
    files,
    matrix,
    hashing,
    similarity,
    pairs,
    prediction,
    training,
    recommendation,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
