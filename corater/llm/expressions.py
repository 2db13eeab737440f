"""Text and array column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace means the space character and control characters 9 to 13.
WORD_PATTERN = r"\S+"

KEY_TYPE = "struct<doc_id long, text_hash long>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    # Cast to the type the key has when read back from a table. A cast inside a join would prevent shuffle reuse.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Referencing it directly in a lambda evaluates it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters and projections."""
    return F.explode(F.array(value))


def index_range(count: Column) -> Column:
    """Return the integers in [0, count), or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers. Stride doubling keeps the cost at O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    strides = F.lit([1 << power for power in range(31)])
    return let(
        values,
        lambda initial: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(initial)),
            initial,
            scan_step,
        ),
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, nesting each input row in a `row` struct to avoid column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input rows nested by `wrap_rows`, adding or replacing the given columns."""
    field_names = rows.schema["row"].dataType.names
    original_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in field_names
    }
    return rows.select(
        *(
            original_columns
            | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def updated_text_columns(
    docs: DataFrame, new_text: Column, old_text: Column
) -> dict[str, Column]:
    """Build `text` and, if present, `n_chars` for `unwrap_rows`. Both are unchanged where `new_text` is null."""
    columns = {"text": F.coalesce(new_text, old_text)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(
            F.length(new_text).cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
    return columns
