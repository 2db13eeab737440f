"""Read and write the Parquet tables in a data folder. Each is a file or folder named `<name>.parquet` or `<name>`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corater.sources.folders import claim_output, exists

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, rated_at timestamp, arrived_at timestamp",
    "holdout_ratings": "user_id long, item_id long, rating double",
    "known_pairs": "item_a long, item_b long",
    "user_factors": "user_id long, features array<float>",
    "item_factors": "item_id long, features array<float>",
    "rating_lines": "line_id long, file_name string, line string",
    "holdout_lines": "line_id long, file_name string, line string",
    "pair_lines": "line_id long, metric string, line string",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{_resolve_table_name(spark, data_dir, name)}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from `data_dir` as a stream that picks up files as they land."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(
        f"{data_dir}/{{{_resolve_table_name(spark, data_dir, name)}}}"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    claim_output(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def _resolve_table_name(spark: SparkSession, data_dir: str, name: str) -> str:
    for candidate in (f"{name}.parquet", name):
        if exists(spark, f"{data_dir}/{candidate}"):
            return candidate
    raise FileNotFoundError(f"{data_dir} has no table called {name}.parquet or {name}.")
