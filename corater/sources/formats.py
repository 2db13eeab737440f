"""Parse comma-separated lines into typed rows, classifying each as a header, accepted or quarantined."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.parsing import (
    has_field_count,
    split_leading_fields,
    parse_id,
    parse_number,
)
from corater.functions.values import is_finite
from corater.scratch import materialize
from corater.sources.lines import (
    get_first_line,
    get_first_scanned_line,
    number_lines,
    scan_lines,
)

# Parse statuses, in the order they are checked.
HEADER, BAD_WIDTH, BAD_ID, BAD_RATING, GOOD = STATUSES = (
    "header",
    "bad_width",
    "bad_id",
    "bad_rating",
    "good",
)
ERROR_STATUSES = (BAD_WIDTH, BAD_ID, BAD_RATING)


@dataclass(frozen=True)
class LineFormat:
    """Format of a line whose first two fields are IDs.

    If `width` is set, a line must have exactly that many fields and the third is a rating. Otherwise, any
    fields after the IDs are ignored.
    """

    ids: tuple[str, str] = ("user_id", "item_id")
    width: int | None = None
    has_header: bool = True

    @property
    def columns(self) -> list[str]:
        """Names of the parsed columns."""
        return [*self.ids, "rating"] if self.width else list(self.ids)


INTERACTION_FORMAT = LineFormat()
TRAIN_FORMAT = LineFormat(width=4)
TEST_FORMAT = LineFormat(width=3)
PAIR_FORMAT = LineFormat(ids=("item_a", "item_b"), has_header=False)


class MalformedInputError(ValueError):
    """Raised when a malformed line is found in strict mode."""


@dataclass(frozen=True)
class ParsedLines:
    """Lines with their `status` and parsed values. Only malformed lines keep their raw text."""

    rows: DataFrame
    line_format: LineFormat

    @property
    def accepted(self) -> DataFrame:
        """Parsed values of the valid lines, with their source metadata columns."""
        return self.rows.filter(F.col("status") == GOOD).drop("status", "line")

    @property
    def quarantined(self) -> DataFrame:
        """Malformed lines with their raw text and a rejection `reason`."""
        malformed_df = self.rows.filter(F.col("status").isin(*ERROR_STATUSES))
        return malformed_df.drop(*self.line_format.columns).withColumnRenamed(
            "status", "reason"
        )

    def stored(self) -> ParsedLines:
        """Return a materialized copy so that repeated reads don't parse the lines again."""
        return ParsedLines(materialize(self.rows), self.line_format)

    def require_clean(self) -> None:
        """Raise `MalformedInputError` describing the first malformed line, if any."""
        first_error = self.quarantined.orderBy("line_id").first()
        if first_error is not None:
            raise MalformedInputError(
                ", ".join(
                    f"{name}={value!r}" for name, value in first_error.asDict().items()
                )
            )

    def file_summary(self) -> DataFrame:
        """Return each file's line counts by status, first malformed line ID and strict validation result."""
        status = F.col("status")
        summary_df = self.rows.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(status == name).alias(f"n_{name}") for name in STATUSES),
            F.min(F.when(status.isin(*ERROR_STATUSES), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
        return summary_df.withColumn("passes", F.col("first_bad_line_id").isNull())


def parse_lines(
    lines: DataFrame, line_format: LineFormat, header: str | None = None
) -> ParsedLines:
    """Parse and validate the `line` column of a batch or streaming DataFrame. `header` defaults to the first line."""
    if header is None and line_format.has_header:
        header = get_first_line(lines)
    return ParsedLines(_with_parsed_fields(lines, line_format, header), line_format)


def parse_files(
    spark: SparkSession, path: str, line_format: LineFormat, strict: bool = False
) -> ParsedLines:
    """Parse, number and materialize the lines of a file or folder in a single pass over the text.

    With `strict`, a malformed line raises `MalformedInputError`.
    """
    lines = scan_lines(spark, path)
    header = get_first_scanned_line(lines) if line_format.has_header else None
    parsed = ParsedLines(
        number_lines(_with_parsed_fields(lines, line_format, header)), line_format
    )
    if strict:
        parsed.require_clean()
    return parsed


def _with_parsed_fields(
    lines: DataFrame, line_format: LineFormat, header: str | None
) -> DataFrame:
    line = F.col("line")
    df = lines.withColumn(
        "fields", split_leading_fields(line, len(line_format.columns))
    )
    df = df.withColumns(
        {name: parse_id(F.get("fields", i)) for i, name in enumerate(line_format.ids)}
    )

    first_id, second_id = line_format.ids
    has_null_id = F.isnull(first_id) | F.isnull(second_id)
    status = F.when(line == F.lit(header), HEADER)
    if line_format.width:
        df = df.withColumn("rating", parse_number(F.get("fields", 2)))
        status = status.when(~has_field_count(line, line_format.width), BAD_WIDTH).when(
            has_null_id, BAD_ID
        )
        status = status.when(is_finite("rating"), GOOD).otherwise(BAD_RATING)
    else:
        status = status.when(has_null_id, BAD_ID).otherwise(GOOD)

    df = df.withColumn("status", status).drop("fields")
    return df.withColumn("line", F.when(F.col("status").isin(*ERROR_STATUSES), line))
