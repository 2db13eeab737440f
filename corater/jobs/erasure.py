"""Erase users from the tables that reference them and from the derived signatures and pairs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.operators.audiences import Audiences
from corater.operators.exact_search import OrderedAudiences, find_exact_similar_items
from corater.operators.lsh import FittedAudiences
from corater.operators.matrix import degrees, distinct_interactions
from corater.operators.pairs import PAIR_KEYS, attach
from corater.operators.schemes import JACCARD_SCHEME, AffineScheme
from corater.operators.skew import skew_join
from corater.scratch import materialize, materialize_measured
from corater.session import run_in_parallel
from corater.sources.versioned import AppendTable

_SIGNATURE_SCHEMA = "item_id long, signature array<long>, n_users long, modulus long"
_PAIR_SCHEMA = "item_a long, item_b long, similarity double"


def find_inactive_users(ratings: DataFrame, max_idle_time: timedelta) -> DataFrame:
    """Return the materialized IDs of users whose latest row of any kind arrived over `max_idle_time` before the table's latest."""
    users = ratings.groupBy("user_id").agg(
        F.max(F.unix_micros("arrived_at")).alias("last_seen")
    )
    users, (latest_arrival,) = materialize_measured(users, F.max("last_seen"))
    is_inactive = F.lit(latest_arrival).cast("long") - F.col(
        "last_seen"
    ) > max_idle_time // timedelta(microseconds=1)
    return materialize(
        users.filter(is_inactive & F.isnotnull("user_id")).select("user_id")
    )


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Remove the given users' rows. Other rows are preserved, including duplicates and those with a null `user_id`."""
    return skew_join(df, users, "user_id", "left_anti")


class ErasableIndex:
    """A persisted index of item `signatures` and similar `pairs` that supports user erasure without a rebuild.

    Each version is a full snapshot rather than a delta, since a signature reveals a user ID and must not be retained
    once superseded. An erasure reads the preceding version, so it can be retried after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measure: SimilarityMeasure,
        scheme: AffineScheme = JACCARD_SCHEME,
    ) -> None:
        self._spark = spark
        self._measure = measure
        self._scheme = scheme
        self._signatures = AppendTable(spark, f"{path}/signatures", _SIGNATURE_SCHEMA)
        self._pairs = AppendTable(spark, f"{path}/pairs", _PAIR_SCHEMA)

    def signatures(self, before: int | None = None) -> DataFrame:
        """Read the latest (item_id, signature, n_users, modulus) snapshot, optionally before a given version."""
        return _read_latest_version(self._signatures, before)

    def pairs(self, before: int | None = None) -> DataFrame:
        """Read the latest (item_a, item_b, similarity) snapshot, optionally before a given version."""
        return _read_latest_version(self._pairs, before)

    def build(self, ratings: DataFrame) -> DataFrame:
        """Write version 0 and return its source interactions, which are cheaper to reread than the ratings.

        The modulus is computed here and is not changed by later erasures.
        """
        ordered_audiences = OrderedAudiences.of(ratings, self._measure)
        interactions = ordered_audiences.audiences.interactions
        run_in_parallel(
            self._spark,
            lambda: self._signatures.write(
                0,
                _compute_signatures(
                    ordered_audiences.audiences, self._scheme.fitted(interactions)
                ),
            ),
            lambda: self._pairs.write(
                0, find_exact_similar_items(ordered_audiences, self._measure)
            ),
        )
        return interactions

    def erase(
        self, version: int, erased_rows: DataFrame, remaining_ratings: DataFrame
    ) -> DataFrame:
        """Write `version` of the index from `remaining_ratings`, which must exclude all rows of the erased users.

        Signatures and pairs are recomputed only for items in `erased_rows`. Returns the impact on each previously indexed
        item as (item_id, n_erased, n_users, signature, n_gained, n_lost); the last two count similar items added and removed.
        """
        if not (self._signatures.versions(version) and self._pairs.versions(version)):
            raise FileNotFoundError(
                f"There is no finished index before version {version}. Build one first."
            )
        erased_counts = materialize(
            degrees(distinct_interactions(erased_rows), "item_id", "n_erased")
        )
        affected_items = erased_counts.select("item_id")
        ordered_audiences = OrderedAudiences.of(remaining_ratings, self._measure)
        signatures, change_counts = run_in_parallel(
            self._spark,
            lambda: self._repair_signatures(
                version, affected_items, ordered_audiences.audiences
            ),
            lambda: self._repair_pairs(version, affected_items, ordered_audiences),
        )
        impact = signatures.join(
            erased_counts.join(change_counts, "item_id", "full"), "item_id", "full"
        ).fillna(0)
        return impact.select(
            "item_id", "n_erased", "n_users", "signature", "n_gained", "n_lost"
        )

    def drop_superseded(self, version: int) -> None:
        """Delete the versions this instance wrote before `version`. Versions from earlier runs are left to retention policies."""
        self._signatures.drop_own_versions(before=version)
        self._pairs.drop_own_versions(before=version)

    def _repair_signatures(
        self, version: int, affected_items: DataFrame, audiences: Audiences
    ) -> DataFrame:
        old_signatures = self.signatures(before=version)
        first_row = old_signatures.select("modulus").first()
        scheme = replace(self._scheme, modulus=first_row.modulus if first_row else 0)
        new_signatures = _compute_signatures(audiences, scheme, among=affected_items)
        return self._signatures.write(
            version,
            old_signatures.join(affected_items, "item_id", "left_anti").unionByName(
                new_signatures
            ),
        )

    def _repair_pairs(
        self, version: int, affected_items: DataFrame, audiences: OrderedAudiences
    ) -> DataFrame:
        """Write the updated pairs and return (item_id, n_gained, n_lost) for items whose similar items changed."""
        old_pairs = attach(
            self.pairs(before=version),
            affected_items.withColumn("touched", F.lit(True)),
            "left",
        )
        is_stale = F.coalesce("touched_a", "touched_b", F.lit(False))
        new_pairs = materialize(
            find_exact_similar_items(
                audiences, self._measure, focus=affected_items
            ).select(self._pairs.columns)
        )
        self._pairs.write(
            version,
            old_pairs.filter(~is_stale).select(new_pairs.columns).union(new_pairs),
        )

        comparison = (
            old_pairs.filter(is_stale)
            .withColumnRenamed("similarity", "old")
            .join(new_pairs, PAIR_KEYS, "full")
        )
        is_added = F.isnull("old")
        is_removed = F.isnull("similarity")
        item_changes = comparison.filter(is_added | is_removed).withColumn(
            "item_id", F.explode(F.array(*PAIR_KEYS))
        )
        count_exprs = F.count_if(is_added).alias("n_gained"), F.count_if(
            is_removed
        ).alias("n_lost")
        return materialize(item_changes.groupBy("item_id").agg(*count_exprs))


def _compute_signatures(
    ratings: DataFrame | Audiences, scheme: AffineScheme, among: DataFrame | None = None
) -> DataFrame:
    """Compute signatures from ratings or materialized audiences, optionally only for the items in `among`."""
    audiences = ratings if isinstance(ratings, Audiences) else Audiences.of(ratings)
    if among is not None:
        audiences = replace(
            audiences, rows=skew_join(audiences.rows, among, "item_id", "left_semi")
        )
    signatures = FittedAudiences(audiences, scheme).signatures.withColumnRenamed(
        "size", "n_users"
    )
    return signatures.withColumn("modulus", F.lit(scheme.modulus).cast("long"))


def _read_latest_version(table: AppendTable, before: int | None) -> DataFrame:
    return table.read_versions(table.versions(before)[-1:]).drop("version")
