"""Streaming jobs that serve and monitor a fixed factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.values import utc_day
from corater.operators.matrix import INTERACTION_KEYS, filter_valid_ratings
from corater.operators.model import SCORED, FactorModel, to_prediction_requests
from corater.scratch import materialize
from corater.sources.versioned import AppendTable, KeyedTable
from corater.streaming.job import StreamJob


class PredictionJob(StreamJob):
    """Scores a stream of requests, writing predictions to `scored` and unscorable requests to `unanswered`."""

    def __init__(self, spark: SparkSession, output: str, model: FactorModel) -> None:
        super().__init__(spark, output)
        schema = "user_id long, item_id long, status string, prediction double"
        self.scored = AppendTable(spark, f"{output}/scored", schema)
        self.unanswered = AppendTable(spark, f"{output}/unanswered", schema)
        self._model = model

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_prediction_requests(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = materialize(self._model.answer(batch_df))
        self.scored.write(batch_id, predictions.filter(F.col("status") == SCORED))
        self.unanswered.write(batch_id, predictions.filter(F.col("status") != SCORED))

    def answers(self) -> DataFrame:
        """Return (user_id, item_id, status, prediction) for every request processed so far."""
        return self.scored.read().union(self.unanswered.read())


class DailyModelErrorJob(StreamJob):
    """Tracks prediction error on incoming ratings per UTC day of `rated_at` to monitor model drift.

    Ratings are deduplicated without a watermark, so the state store holds every distinct event.
    The table stores running sums, so late rows can update their day's totals.
    """

    _SUMS = ("n_events", "n_scored", "squared_error")

    def __init__(self, spark: SparkSession, output: str, model: FactorModel) -> None:
        super().__init__(spark, output)
        schema = "day date, n_events long, n_scored long, squared_error double"
        self._table = KeyedTable(spark, f"{output}/days", schema, ["day"])
        self._model = model

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_ratings(stream_df)
            .filter(F.isnotnull("rated_at"))
            .select(*INTERACTION_KEYS, "rating", "rated_at")
            .distinct()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            self._model.answer(batch_df)
            .groupBy(utc_day("rated_at").alias("day"))
            .agg(
                F.count("*").alias("n_events"),
                F.count("prediction").alias("n_scored"),
                F.sum((F.col("rating") - F.col("prediction")) ** 2).alias(
                    "squared_error"
                ),
            )
        )
        affected_days_df = batch_df.select(utc_day("rated_at").alias("day")).distinct()
        existing_df = self._table.read(before=batch_id).join(
            affected_days_df, "day", "left_semi"
        )
        totals_df = (
            batch_totals_df.unionByName(existing_df)
            .groupBy("day")
            .agg(*(F.sum(name).alias(name) for name in self._SUMS))
        )
        self._table.merge(batch_id, totals_df)

    def days(self) -> DataFrame:
        """Return (day, n_events, n_scored, rmse) for every day with events."""
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        return self._table.read().select(
            "day", "n_events", "n_scored", rmse.alias("rmse")
        )
