"""A matrix factorization model stored as two factor tables, keyed by the original 64-bit user and item ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.values import is_finite
from corater.functions.vectors import dot, is_valid_vector
from corater.operators.matrix import (
    INTERACTION_KEYS,
    ENTITY_KINDS,
    select_entity_kind,
    drop_null_ids,
)
from corater.operators.skew import skew_join
from corater.sources.folders import (
    VERSION_PREFIX,
    claim_output,
    list_complete_versions,
    is_complete,
    get_version_folder,
)
from corater.sources.tables import write_table

DEFAULT_RANK = 10
DEFAULT_PENALTY = 0.5

SCORED = "scored"


def filter_valid_vectors(factors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Keep rows whose `features` contain exactly `rank` values, all finite."""
    return factors.filter(is_valid_vector("features", rank))


def count_invalid_vectors(factors: DataFrame, rank: int = DEFAULT_RANK) -> int:
    """Count the rows that `filter_valid_vectors` drops."""
    return factors.filter(~is_valid_vector("features", rank).eqNullSafe(True)).count()


def explode_vectors(factors: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
    """Explode vectors into one row per element: (`id_col`, dim, value) plus any `extra_cols`."""
    return factors.select(
        id_col, F.posexplode("features").alias("dim", "value"), *extra_cols
    )


def to_prediction_requests(holdout: DataFrame) -> DataFrame:
    """Select (user_id, item_id) from each holdout row, keeping duplicates and omitting the rating."""
    return holdout.select(INTERACTION_KEYS)


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `users` (user_id, features) and `items` (item_id, features). All vectors must be valid."""

    users: DataFrame
    items: DataFrame
    rank: int = DEFAULT_RANK

    @classmethod
    def from_tables(
        cls, users: DataFrame, items: DataFrame, rank: int = DEFAULT_RANK
    ) -> FactorModel:
        """Build a model from unvalidated factor tables. Ids with an invalid vector are treated as unknown."""
        return cls(
            filter_valid_vectors(users, rank), filter_valid_vectors(items, rank), rank
        )

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> FactorModel:
        """Build a model from a single table of (kind, entity_id, features)."""
        return cls(
            select_entity_kind(vectors, "user"),
            select_entity_kind(vectors, "item"),
            rank,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rank: int | None = None
    ) -> FactorModel:
        """Load a model written by `save`, or the latest complete version from `publish`. Never reads partial writes."""
        if versions := list_complete_versions(spark, path):
            path = get_version_folder(path, versions[-1])
        if not is_complete(spark, path):
            raise FileNotFoundError(f"There is no complete model at {path}.")
        vectors = spark.read.parquet(path)
        if rank is None:
            first_row = vectors.first()
            rank = len(first_row.features) if first_row else DEFAULT_RANK
        return cls.from_vectors(vectors, rank)

    @property
    def vectors(self) -> DataFrame:
        """The union of user and item factors, as (kind, entity_id, features)."""
        users, items = (
            factors.select(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_id").alias("entity_id"),
                "features",
            )
            for kind, factors in zip(ENTITY_KINDS, (self.users, self.items))
        )
        return users.union(items)

    def save(self, path: str) -> FactorModel:
        """Overwrite `path` and return the saved model. A single write keeps user and item factors consistent."""
        return FactorModel.from_vectors(write_table(self.vectors, path), self.rank)

    def publish(self, path: str) -> FactorModel:
        """Save the model as the next version under `path`. `load` returns the previous one until the write completes."""
        spark = self.users.sparkSession
        claim_output(spark, path, prefixes=(VERSION_PREFIX, "."))
        return self.save(
            get_version_folder(
                path, max(list_complete_versions(spark, path), default=0) + 1
            )
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `prediction`, the raw dot product. Rows with an unknown user or item are dropped."""
        return self._with_vectors(drop_null_ids(requests), "inner").select(
            *requests.columns, "prediction"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `prediction` without dropping any rows, plus a `status` that explains null predictions."""
        status = (
            F.when(F.isnull("user_id") | F.isnull("item_id"), "invalid")
            .when(F.isnull("user_vector"), "unknown_user")
            .when(F.isnull("item_vector"), "unknown_item")
            .otherwise(SCORED)
        )
        return self._with_vectors(requests, "left").select(
            *requests.columns, status.alias("status"), "prediction"
        )

    def score(self, holdout: DataFrame) -> DataFrame:
        """Return the holdout rows with a finite rating and known ids, adding `prediction` for evaluation."""
        return self.predict(holdout.filter(is_finite("rating")))

    def _with_vectors(self, requests: DataFrame, how: str) -> DataFrame:
        joined = skew_join(
            requests,
            self.users.select("user_id", F.col("features").alias("user_vector")),
            "user_id",
            how,
        )
        joined = skew_join(
            joined,
            self.items.select("item_id", F.col("features").alias("item_vector")),
            "item_id",
            how,
        )
        return joined.withColumn(
            "prediction", dot("user_vector", "item_vector", self.rank)
        )
