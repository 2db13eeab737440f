"""Streaming jobs that ingest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators.matrix import INTERACTION_KEYS, get_latest_ratings
from corater.session import run_in_parallel
from corater.sources.formats import (
    ERROR_STATUSES,
    GOOD,
    HEADER,
    TRAIN_FORMAT,
    ParsedLines,
    parse_lines,
)
from corater.sources.sinks import TRAIN_HEADER
from corater.sources.versioned import AppendTable, KeyedTable
from corater.streaming.job import StreamJob

_COUNT_COLUMNS = ("n_headers", "n_loaded", "n_quarantined")


class RatingFileIngestJob(StreamJob):
    """Ingests a stream of training lines exactly once into `ratings`, `quarantine` and a per-file audit table."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        source_ddl = "line_id long, file_name string"
        counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        self.ratings = AppendTable(
            spark,
            f"{output}/ratings",
            f"{source_ddl}, user_id long, item_id long, rating double",
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", f"{source_ddl}, line string, reason string"
        )
        self._entries = AppendTable(
            spark, f"{output}/ledger", f"file_name string, {counts_ddl}, stars double"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df, TRAIN_FORMAT, header=TRAIN_HEADER).rows

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedLines(batch_df, TRAIN_FORMAT)
        status = F.col("status")
        file_stats_df = batch_df.groupBy("file_name").agg(
            F.count_if(status == HEADER).alias("n_headers"),
            F.count_if(status == GOOD).alias("n_loaded"),
            F.count_if(status.isin(*ERROR_STATUSES)).alias("n_quarantined"),
            F.sum(F.when(status == GOOD, F.col("rating"))).alias("stars"),
        )
        run_in_parallel(
            self.spark,
            lambda: self.ratings.write(batch_id, parsed.accepted),
            lambda: self.quarantine.write(batch_id, parsed.quarantined),
        )
        self._entries.write(batch_id, file_stats_df)

    def ledger(self) -> DataFrame:
        """Return (file_name, n_headers, n_loaded, n_quarantined, mean_rating), aggregated across micro-batches."""
        return (
            self._entries.read()
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.try_divide(F.sum("stars"), F.sum("n_loaded")).alias("mean_rating"),
            )
        )


class LatestRatingsJob(StreamJob):
    """Upserts the latest rating per user and item into `table`, handling late and duplicate rows.

    The result doesn't depend on arrival order, so the table deduplicates the rows and the stream is stateless.
    """

    stores_batches = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "user_id long, item_id long, rating double, rated_at timestamp, first_arrived_at timestamp"
        self.table = KeyedTable(
            spark,
            f"{output}/ratings",
            schema,
            INTERACTION_KEYS,
            combine=self._one_per_pair,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumnRenamed("arrived_at", "first_arrived_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, self._one_per_pair(batch_df))

    @staticmethod
    def _one_per_pair(df: DataFrame) -> DataFrame:
        return get_latest_ratings(
            df, F.min("first_arrived_at").alias("first_arrived_at")
        )
