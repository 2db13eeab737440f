"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder.

Results that are read more than once are written there as Parquet. This truncates their lineage, makes them
resilient to executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from corater.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# ID cardinality is too high for Parquet dictionary encoding. Plain encoding is faster to write and keeps the
# file size closer to the in-memory size, which matters when the planner decides what to broadcast.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Local sessions fall back to a temp folder deleted when Python exits."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="corater-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch scope, or else under this application's shared subfolder."""
    parent = (
        _scope_folder.get()
        or f"{get_shared_folder(spark)}/corater-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back with `spark`, which defaults to the DataFrame's own session."""
    spark = spark or rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether this DataFrame instance came from `materialize`, so it need not be written again."""
    return df in _materialized_paths


def drop_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files of `materialize` results that are no longer needed. Other arguments are ignored."""
    for df in dfs:
        if df is not None and df in _materialized_paths:
            file_system, path = resolve_hadoop_path(
                df.sparkSession, _materialized_paths.pop(df)
            )
            file_system.delete(path, True)


def materialize_measured(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize `rows` and return the result with the values of `aggregates`, observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(agg.alias(str(i)) for i, agg in enumerate(aggregates))
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[str(i)] for i in range(len(aggregates))]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated folder that is deleted on exit.

    DataFrames created inside the block can't be used afterwards, so write results out before it exits.
    """
    folder = new_folder(spark, "scope")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(path, True)
