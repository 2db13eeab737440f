"""Train factor models with alternating least squares (Zhou, Wilkinson, Schreiber and Pan, 2008).

Ratings are materialized twice, in *blocks* partitioned by user and by item, and are not reshuffled between iterations.
Each half-iteration writes a vector once per *group* of blocks that needs it. A block's index within its group is its
*seat*. Each block's task streams its group's messages, keeps the vectors it needs, and solves for the other side's
factors. Skewed users and items are salted across several blocks, and their partial normal equations are summed in their
*home* block. Factors are initialised from a hash of the ids, so the model is independent of the number of blocks,
groups and tasks, up to floating-point rounding.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.als_blocks import (
    MAX_SEATS,
    SCHEMA,
    HalfRound,
    bundle,
    pack,
    unpack_vectors,
)
from corater.functions.vectors import length, scaled
from corater.operators.matrix import (
    INTERACTION_KEYS,
    ENTITY_KINDS,
    entity_degrees,
    select_entity_kind,
    filter_valid_ratings,
)
from corater.operators.model import DEFAULT_PENALTY, DEFAULT_RANK, FactorModel
from corater.operators.skew import enrich_by_key, hash_salt
from corater.scratch import drop_materialized, materialize, materialize_measured
from corater.session import (
    run_in_parallel,
    get_shuffle_partitions,
    new_session_with_shuffle_cleanup,
)

# Target ratings per salt bucket (lane) of a skewed user or item. Each bucket goes to a different block.
ROWS_PER_LANE = 100_000

# Each additional block needs its own copy of many vectors, so use one block per core, within these size limits.
MIN_ROWS_PER_BLOCK = 30_000
MAX_ROWS_PER_BLOCK = 10_000_000

# At or above this rating count, up to `MAX_SEATS` blocks form a group. This writes fewer copies of each vector, but
# every block in the group reads each copy, and the query plan has one branch per seat.
MIN_ROWS_FOR_GROUPS = 1_000_000

# Checkpoint interval in half-iterations. Bounds the query plan size, the shuffle files on disk and the recomputation
# after an executor is lost.
HALF_ROUNDS_PER_CHECKPOINT = 8

# A half-iteration shuffles up to one vector per rating. Once shuffle files may hold this many vectors, the next item
# vectors are also checkpointed, so a large fit keeps only one iteration's messages on disk.
VECTORS_PER_CHECKPOINT = 3_000_000

# The training loop has a fixed plan and a few large rows, so AQE and code generation would only add overhead.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.maxSinglePartitionBytes": "1t",
    "spark.sql.ui.explainMode": "simple",
    # Each block in a group must still run as a separate task.
    "spark.sql.unionOutputPartitioning": "false",
}

_ENTITY = ["kind", "entity_id"]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The loss per row is its squared error plus `penalty` times both vectors' squared L2 norms."""

    rank: int = DEFAULT_RANK
    iterations: int = 20
    penalty: float = DEFAULT_PENALTY
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.penalty) <= 0:
            raise ValueError(
                f"The rank, iterations and penalty must be above 0: {self}"
            )


class TrainingSet:
    """Valid ratings, materialized in blocks once and reused across fits. Duplicate ratings count separately."""

    def __init__(self, ratings: DataFrame) -> None:
        self._spark = ratings.sparkSession
        spark = new_session_with_shuffle_cleanup(ratings.sparkSession)
        tagged = filter_valid_ratings(ratings).select(
            *INTERACTION_KEYS, "rating", F.monotonically_increasing_id().alias("tag")
        )
        rows = materialize(tagged, spark)
        self.n_rows = rows.count()
        n_cores = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        parallelism = max(1, min(n_cores, self.n_rows // MIN_ROWS_PER_BLOCK))
        self._n_blocks = parallelism * max(
            1, math.ceil(self.n_rows / MAX_ROWS_PER_BLOCK / parallelism)
        )
        self._n_groups = self._n_blocks
        if self.n_rows >= MIN_ROWS_FOR_GROUPS and self._n_blocks > 1:
            self._n_groups = max(2, math.ceil(self._n_blocks / MAX_SEATS))
        self._loop_session = new_session_with_shuffle_cleanup(
            spark,
            _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(self._n_blocks)},
        )

        entities = entity_degrees(rows, "n_rows").withColumn(
            "lanes", F.ceil(F.col("n_rows") / ROWS_PER_LANE)
        )
        split_kinds = F.collect_set(F.when(F.col("lanes") > 1, F.col("kind")))
        self._entities, (self._split_kinds,) = materialize_measured(
            entities, F.concat_ws(" ", split_kinds)
        )
        assignments = self._dealt(rows)
        self._blocks = run_in_parallel(
            spark,
            *(
                partial(self._packed, assignments, *kinds)
                for kinds in (ENTITY_KINDS, ENTITY_KINDS[::-1])
            ),
        )
        drop_materialized(rows)

    @classmethod
    def of_interactions(cls, interactions: DataFrame) -> TrainingSet:
        """Build a training set for `fit_implicit` from distinct interactions, giving each a rating of 1."""
        return cls(interactions.withColumn("rating", F.lit(1.0)))

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Fit an explicit-feedback model whose dot product predicts the rating."""
        return self._fit(settings, confidence=None)

    def refine(self, item_factors: DataFrame, settings: AlsSettings) -> FactorModel:
        """Warm-start training from (item_id, features), solving for users first and using double precision.

        `item_factors` must contain a vector for every rated item.
        """
        return self._fit(settings, confidence=None, start=item_factors)

    def fit_implicit(
        self,
        settings: AlsSettings = AlsSettings(iterations=10, penalty=0.1),
        confidence: float = 40.0,
        preference_weight: float = 4.0,
    ) -> FactorModel:
        """Fit an implicit-feedback model whose dot product ranks how likely a user is to interact with an item.

        The score is log(item's user count) + `preference_weight` * cosine similarity of the user and item factors from
        implicit ALS (Hu, Koren and Volinsky, 2008). The last dimension is reserved for popularity, because a few
        factors can't represent both popularity and preference across a long tail of items.
        """
        base_model = self._fit(replace(settings, rank=settings.rank - 1), confidence)

        def build_features(weight: float, bias: Column) -> Column:
            scale = F.coalesce(
                F.try_divide(F.lit(weight), length("features", base_model.rank)),
                F.lit(0.0),
            )
            return F.array_append(
                scaled("features", scale, base_model.rank), bias
            ).cast("array<float>")

        items = base_model.items.join(
            select_entity_kind(self._entities, "item"), "item_id"
        )
        return FactorModel(
            base_model.users.select(
                "user_id",
                build_features(preference_weight, F.lit(1.0)).alias("features"),
            ),
            items.select(
                "item_id", build_features(1.0, F.log("n_rows")).alias("features")
            ),
            settings.rank,
        )

    def describe(self, model: FactorModel) -> DataFrame:
        """Return each vector with its training row count, as (kind, entity_id, n_rows, features)."""
        return model.vectors.join(self._entities, _ENTITY).select(
            *_ENTITY, "n_rows", "features"
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Assign ratings to blocks by adding `user` and `item` struct columns of (key, home, is_split, block)."""
        for kind in ENTITY_KINDS:
            key = F.col(f"{kind}_id").cast("long")
            n_salts = F.lit(1)
            if kind in self._split_kinds:
                # Small enough to broadcast: there is at most one skewed id per `ROWS_PER_LANE` ratings.
                skewed_keys = F.broadcast(
                    select_entity_kind(
                        self._entities.filter(F.col("lanes") > 1).drop("n_rows"), kind
                    )
                )
                rows = enrich_by_key(rows, skewed_keys, f"{kind}_id")
                n_salts = F.coalesce("lanes", n_salts)
            home_block = self._home(key)
            block = ((home_block + hash_salt("tag", n_salts)) % self._n_blocks).cast(
                "int"
            )
            assignment = F.struct(
                key.alias("key"),
                home_block.alias("home"),
                (n_salts > 1).alias("is_split"),
                block.alias("block"),
            )
            rows = rows.withColumn(kind, assignment).drop("lanes")
        return rows

    def _packed(self, assignments: DataFrame, kind: str, other_kind: str) -> DataFrame:
        """Materialize one row per block, containing its ratings and the destination blocks of each vector it owns."""
        target = F.col(f"{other_kind}.block")
        other_columns = [
            F.col(f"{other_kind}.key").alias("other"),
            (target - F.col(f"{other_kind}.home")).alias("offset"),
        ]
        ratings = assignments.select(
            f"{kind}.*",
            target.alias("target"),
            *other_columns,
            F.col("rating").cast("double"),
        )
        bundles = ratings.mapInArrow(bundle, SCHEMA)
        if kind in self._split_kinds:
            routes = (
                assignments.filter(f"{kind}.is_split")
                .select(f"{kind}.home", f"{kind}.key", target)
                .distinct()
            )
            bundles = bundles.union(
                routes.toDF("block", "key", "target").mapInArrow(bundle, SCHEMA)
            )
        n_groups = self._n_groups
        packed = (
            self._by_block(bundles)
            .groupBy("block")
            .applyInArrow(lambda rows: pack(rows, n_groups), SCHEMA)
        )
        return materialize(packed, self._loop_session)

    def _fit(
        self,
        settings: AlsSettings,
        confidence: float | None,
        start: DataFrame | None = None,
    ) -> FactorModel:
        seats = {
            kind: self._seated(blocks)
            for kind, blocks in zip(ENTITY_KINDS, self._blocks)
        }
        try:
            return self._alternate(seats, settings, confidence, start)
        finally:
            for cached in seats["user"] + seats["item"]:
                cached.unpersist()

    def _seated(self, blocks: DataFrame) -> list[DataFrame]:
        """Return one cached DataFrame per seat, with that seat's block from each group as (stored_group, stored)."""
        # Caching preserves the blocks' partitioning. Each fit has its own cache so that fits can run concurrently.
        fit_id = F.lit(uuid.uuid4().hex)
        block = F.col("block")
        n_groups = self._n_groups
        seats = []
        for first_block in range(0, self._n_blocks, n_groups):
            rows = blocks.filter(
                block.between(first_block, first_block + n_groups - 1)
            ).select(block % n_groups, "payload", fit_id)
            seats.append(
                rows.toDF("stored_group", "stored", "fit")
                .repartitionById(n_groups, "stored_group")
                .persist()
            )
        return seats

    def _alternate(
        self,
        seats: dict[str, list],
        settings: AlsSettings,
        confidence: float | None,
        start: DataFrame | None,
    ) -> FactorModel:
        base_step = HalfRound(
            settings.rank,
            settings.penalty,
            self._n_groups,
            confidence,
            in_doubles=start is not None,
        )
        user_blocks, item_blocks = self._blocks
        if start is None:
            solve_order = ["item", "user"]
            element_type = "float"
            messages = user_blocks.mapInArrow(
                partial(base_step.start, seed=settings.seed), SCHEMA
            )
        else:
            solve_order = ["user", "item"]
            element_type = "double"
            key = F.col("item_id").cast("long")
            initial_factors = self._by_block(
                start.select(
                    self._home(key).alias("block"), key.alias("key"), "features"
                )
            )
            cogrouped = (
                self._by_block(item_blocks)
                .groupBy("block")
                .cogroup(initial_factors.groupBy("block"))
            )
            messages = cogrouped.applyInArrow(
                lambda block, vectors: base_step.resume(block, vectors), SCHEMA
            )
        kinds = solve_order * (settings.iterations if self.n_rows else 1)
        checkpoint = None
        checkpoint_index = 0
        for index, kind in enumerate(kinds):
            step = replace(
                base_step,
                send=index < len(kinds) - 1,
                keep=kind if index >= len(kinds) - 2 else None,
            )
            should_checkpoint = step.send and self._is_checkpoint_due(
                kind, index - checkpoint_index
            )
            step = replace(step, hold=should_checkpoint or kind in self._split_kinds)
            messages = self._solved(messages, seats[kind], step)
            if should_checkpoint:
                previous_checkpoint = checkpoint
                checkpoint = materialize(messages)
                checkpoint_index = index
                drop_materialized(previous_checkpoint)
                messages = checkpoint
            if step.hold:
                messages = self._finished(messages, step)

        vectors = messages.mapInArrow(
            unpack_vectors,
            f"kind string, entity_id long, features array<{element_type}>",
        )
        model = FactorModel.from_vectors(
            materialize(vectors, self._spark), settings.rank
        )
        drop_materialized(checkpoint)
        return model

    def _is_checkpoint_due(self, kind: str, steps_since_checkpoint: int) -> bool:
        # Each seat's branch duplicates the upstream plan, so with multiple seats, truncate the lineage every iteration.
        is_large = (
            self._n_groups < self._n_blocks
            or (steps_since_checkpoint + 1) * self.n_rows > VECTORS_PER_CHECKPOINT
        )
        return steps_since_checkpoint >= HALF_ROUNDS_PER_CHECKPOINT or (
            is_large and kind == "item"
        )

    def _solved(
        self, messages: DataFrame, seats: list[DataFrame], step: HalfRound
    ) -> DataFrame:
        """Solve each block in a separate task. Messages are shuffled once, and all seats reuse that shuffle."""
        shuffled = messages.withColumn(
            "group", F.col("block") % self._n_groups
        ).repartitionById(self._n_groups, "group")
        # Payloads are never null, so no rows match and the join only co-locates both sides in one task. A cogroup
        # would sort and buffer all of the group's messages in that task.
        join_condition = (F.col("group") == F.col("stored_group")) & F.isnull("payload")
        joined = (
            shuffled.join(blocks.hint("shuffle_hash"), join_condition, "full")
            for blocks in seats
        )
        joined = (rows.select("block", "payload", "kept", "stored") for rows in joined)
        solved = (
            rows.mapInArrow(partial(step.solve, seat=seat), SCHEMA)
            for seat, rows in enumerate(joined)
        )
        return reduce(DataFrame.union, solved)

    def _finished(self, partial_results: DataFrame, step: HalfRound) -> DataFrame:
        return (
            self._by_block(partial_results)
            .groupBy("block")
            .applyInArrow(lambda messages: step.finish(messages), SCHEMA)
        )

    def _home(self, key: Column | str) -> Column:
        return hash_salt(key, F.lit(self._n_blocks)).cast("int")

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, "block")


def train(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a single ALS model to the valid ratings."""
    return TrainingSet(ratings).fit(settings)
