"""Collect Spark stage metrics for a block of test code from the driver's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Workload:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    read_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Workload]:
    """Yield shuffle and input metrics for jobs run in the block. The values are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Workload()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.read_rows += stage.inputRecords()
