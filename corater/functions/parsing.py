"""Column expressions for parsing and validating comma-separated input lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept padding, exponents and literals such as NaN.
ID_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


def split_leading_fields(line: Column, n_fields: int) -> Column:
    """Split a line on commas into its first `n_fields` fields and any remainder, without quoting or trimming."""
    return F.split(line, ",", n_fields + 1)


def has_field_count(line: Column, n_fields: int) -> Column:
    """Check whether a line has exactly `n_fields` fields, ignoring trailing empty fields."""
    return line.rlike(r"\A" + "[^,]*+," * (n_fields - 1) + r"[^,]++,*+\z")


def parse_id(field: Column) -> Column:
    """Parse a signed 64-bit decimal integer, returning null if it is invalid or out of range."""
    return F.when(field.rlike(ID_PATTERN), field).try_cast("long")


def parse_number(field: Column) -> Column:
    """Parse a decimal number without an exponent, returning null if invalid. Very large values overflow to infinity."""
    # Validate before casting, since each failed cast incurs the cost of an exception.
    return F.when(field.rlike(NUMBER_PATTERN), field).cast("double")


def format_decimal(value: Column) -> Column:
    """Format a finite double as a string that round-trips through `parse_number`."""
    text = value.cast("string")
    plain_decimal = F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL))
    return F.when(text.contains("E"), plain_decimal).otherwise(text)
