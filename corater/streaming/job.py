"""Base class for streaming jobs, with a checkpoint in the output folder and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corater.scratch import materialize, scratch_scope

# State grows with the data, so keep it off-heap in RocksDB unless the session is configured otherwise.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that writes its tables under `output`. Restarting with the same folder resumes from the checkpoint."""

    output_mode = "append"

    # Materializing a micro-batch updates state only once, however often it is read, and moves it to the job's own
    # session, where AQE can split skewed joins. A job that only writes the batch out needs neither.
    stores_batches = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as a stateful aggregation."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        with _temporary_conf_defaults(self.spark, STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(
                materialize(batch_df, self.spark) if self.stores_batches else batch_df,
                batch_id,
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
