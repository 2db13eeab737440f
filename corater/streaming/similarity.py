"""Streaming jobs that incrementally update the similarity search tables."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from corater.functions.measures import SimilarityMeasure
from corater.jobs.pair_table import PairTable
from corater.operators.lsh import minhash_signatures
from corater.operators.matrix import INTERACTION_KEYS
from corater.operators.schemes import AffineScheme, LSHScheme, SeededScheme
from corater.sources.folders import is_complete
from corater.sources.sinks import read_report, write_report
from corater.sources.versioned import KeyedTable
from corater.streaming.job import StreamJob

_SCHEMES_BY_FAMILY = {scheme.family: scheme for scheme in (AffineScheme, SeededScheme)}


class ItemSignaturesJob(StreamJob):
    """Maintains each item's MinHash signature in `table`. State holds the running minimums, so no rating is reread.

    Signatures are only comparable if they use the same hash functions. The first run therefore saves its scheme,
    fitted to the ratings in `fit_to` if provided, and restarts reuse it regardless of their arguments.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scheme: LSHScheme,
        fit_to: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark,
            f"{output}/signatures",
            "item_id long, signature array<long>",
            ["item_id"],
        )
        self._scheme, self._fit_to = scheme, fit_to

    def transform(self, stream_df: DataFrame) -> DataFrame:
        path = f"{self.output}/scheme"
        if is_complete(self.spark, path):
            scheme_config = read_report(self.spark, path)
            return minhash_signatures(
                stream_df,
                _SCHEMES_BY_FAMILY[scheme_config["family"]](
                    **scheme_config["settings"]
                ),
            )
        scheme = (
            self._scheme if self._fit_to is None else self._scheme.fitted(self._fit_to)
        )
        signatures = minhash_signatures(stream_df, scheme)
        write_report(
            self.spark, {"family": scheme.family, "settings": asdict(scheme)}, path
        )
        return signatures

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(before=batch_id).join(
            batch_df.select("item_id"), "item_id", "left_semi"
        )
        self.table.merge(
            batch_id, batch_df.join(existing_df, batch_df.columns, "left_anti")
        )


class SimilarItemsJob(StreamJob):
    """Maintains the exact similar pairs in `table`, inserting, updating and deleting them after each micro-batch."""

    def __init__(
        self, spark: SparkSession, output: str, measure: SimilarityMeasure
    ) -> None:
        super().__init__(spark, output)
        self.table = PairTable(spark, output, measure)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(INTERACTION_KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_ratings(batch_id, batch_df)
