"""Create Spark sessions with tuned defaults and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many stages repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Python workers process bounded batches, so one that is idle this long has hung. Kill it to retry the task.
    "spark.python.worker.idleTimeoutSeconds": "600",
    "spark.python.worker.killOnIdleTimeout": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every AQE re-plan regenerates the full plan description, which is slow in the verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("corater").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own SQL settings on the same SparkContext. `spark` stays active and unchanged."""
    new_session = spark.newSession()
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def new_session_with_shuffle_cleanup(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the SQL settings of `spark` and deletes shuffle files after each action.

    Spark otherwise keeps them until the driver runs garbage collection, so a long job fills the executors' disks.
    """
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    return new_session_with_settings(
        spark, {**inherited, _SHUFFLE_CLEANUP_KEY: "true", **(settings or {})}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
