"""A persisted table of exact similar pairs, maintained by incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.operators import incremental
from corater.operators.exact_search import find_exact_similar_items
from corater.operators.matrix import INTERACTION_KEYS, distinct_interactions
from corater.operators.pairs import PAIR_KEYS
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.folders import is_complete
from corater.sources.sinks import read_report, write_report
from corater.sources.versioned import AppendTable, KeyedTable


class PairTable:
    """The `pairs` table under `path`, with its supporting `interactions`, item summaries and `overlaps` counts.

    The first batch sets the measure and threshold. Opening the table with different settings raises `ValueError`.
    """

    def __init__(
        self, spark: SparkSession, path: str, measure: SimilarityMeasure
    ) -> None:
        self._spark = spark
        self._measure = measure
        self._settings_path = f"{path}/settings"
        self._interactions = AppendTable(
            spark, f"{path}/interactions", "user_id long, item_id long"
        )
        summary_schema = "item_id long, size long, bitmap array<long>"
        pair_schema = "item_a long, item_b long, similarity double"
        self._items = KeyedTable(
            spark,
            f"{path}/items",
            summary_schema,
            ["item_id"],
            combine=incremental.add_summaries,
        )
        self._overlaps = KeyedTable(
            spark, f"{path}/overlaps", f"{pair_schema}, n_shared long", PAIR_KEYS
        )
        self._pairs = KeyedTable(spark, f"{path}/pairs", pair_schema, PAIR_KEYS)
        if is_complete(spark, self._settings_path):
            self._hold_to_settings()

    def read(self) -> DataFrame:
        """Return the current pairs, equivalent to a full search over all ratings added so far."""
        return self._pairs.read()

    def add_ratings(self, version: int, ratings: DataFrame) -> DataFrame:
        """Merge a batch of ratings, and return (item_a, item_b, change, old_similarity, new_similarity).

        Each version depends only on earlier versions, so rerunning it is idempotent, even after an interruption.
        """
        self._hold_to_settings()
        old_overlaps, new_overlaps = self._count(
            version, distinct_interactions(ratings)
        )
        changes = materialize(incremental.diff_pairs(old_overlaps, new_overlaps))
        overlap_updates = (
            old_overlaps.select(PAIR_KEYS)
            .join(new_overlaps, PAIR_KEYS, "full")
            .withColumn("deleted", F.isnull("n_shared"))
        )
        pair_updates = changes.withColumns(
            {
                "similarity": F.col("new_similarity"),
                "deleted": F.isnull("new_similarity"),
            }
        )
        run_in_parallel(
            self._spark,
            lambda: self._overlaps.merge(version, overlap_updates),
            lambda: self._pairs.merge(version, pair_updates),
        )
        return changes

    def _count(self, version: int, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write a batch's new interactions and return the old and new overlaps for pairs involving the affected items."""
        overlaps = self._overlaps.read(before=version)
        if not self._interactions.versions(before=version):
            return overlaps, materialize(
                find_exact_similar_items(self._store(version, batch), self._measure)
            )

        histories = incremental.get_user_histories(
            batch, self._interactions.read(before=version)
        )
        new_interactions = self._store(
            version, batch.join(histories, INTERACTION_KEYS, "left_anti")
        )
        old_overlaps = incremental.filter_pairs_by_items(
            materialize(new_interactions.select("item_id").distinct()), overlaps
        )
        snapshots = (
            table.read(before=version + 1)
            for table in (self._interactions, self._items)
        )
        return old_overlaps, materialize(
            incremental.update_overlaps(
                old_overlaps, new_interactions, histories, *snapshots, self._measure
            )
        )

    def _store(self, version: int, new_interactions: DataFrame) -> DataFrame:
        new_interactions = self._interactions.write(version, new_interactions)
        self._items.merge(version, incremental.build_item_summaries(new_interactions))
        return new_interactions

    def _hold_to_settings(self) -> None:
        settings = {"measure": self._measure.name, "threshold": self._measure.threshold}
        if not is_complete(self._spark, self._settings_path):
            write_report(self._spark, settings, self._settings_path)
        elif (
            stored_settings := read_report(self._spark, self._settings_path)
        ) != settings:
            raise ValueError(
                f"These pairs were found with {stored_settings}, not {settings}. Start a new output folder."
            )
