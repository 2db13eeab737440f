"""User segmentation by k-means clustering of factor vectors.

Candidate centres are sampled from all users in proportion to their squared distance from previous candidates
(k-means||, Bahmani et al., 2012), so small outlying clusters are found. Trying many initializations on those candidates
needs no table scan. Only the best initialization is refined, on all users, until it passes the convergence check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.centres import best_start, label_vectors
from corater.functions.values import sql_array, seeded_uniform
from corater.operators.model import DEFAULT_RANK, filter_valid_vectors
from corater.scratch import materialize

# Number of sampling rounds, and number of candidate centres sampled per segment in each round.
DRAWS = 3
CANDIDATES_PER_SEGMENT = 10

# Convergence tolerance: the maximum fraction of users that are closer to another segment's centre than to their own.
MAX_MISPLACED = 0.01


@dataclass(frozen=True)
class Segments:
    """`centres` as (segment_id, segment_size, centre), and `members` as (user_id, segment_id, segment_size, distance).

    A segment's id is its smallest user id, and its centre is the mean of its users' vectors.
    """

    centres: DataFrame
    members: DataFrame


def cluster_users(
    users: DataFrame, k: int = 20, rank: int = DEFAULT_RANK, seed: int = 42
) -> Segments:
    """Cluster (user_id, features) rows into `k` non-empty segments, or one per distinct vector if there are fewer.

    Users with identical vectors share a segment and are counted individually. Users with invalid vectors are dropped.
    """
    if k < 1:
        raise ValueError("There must be at least one segment.")
    points = materialize(
        filter_valid_vectors(users, rank).select("user_id", "features")
    )
    labelled = _assign_segments(points, _fit_centres(points, k, rank, seed))
    aggs = (
        F.min("user_id").alias("segment_id"),
        F.count("*").alias("segment_size"),
        _mean(rank).alias("centre"),
    )
    centres = materialize(labelled.groupBy("label").agg(*aggs))

    distance = F.sqrt(
        sum((F.col("features")[dim] - F.col("centre")[dim]) ** 2 for dim in range(rank))
    )
    members = labelled.join(F.broadcast(centres), "label").withColumn(
        "distance", distance
    )
    return Segments(
        centres.drop("label"),
        members.select("user_id", "segment_id", "segment_size", "distance"),
    )


def _fit_centres(points: DataFrame, k: int, rank: int, seed: int) -> np.ndarray:
    """Run k-means to convergence and return the centres. Each iteration lowers the cost, so the loop terminates."""
    candidates = _sample_candidate_centres(points, k, rank, seed)
    if len(candidates) <= k:
        return candidates if len(candidates) else np.zeros((1, rank))
    means, sizes, _ = _update_centres(points, candidates, None)
    earlier = None
    centres = best_start(means, sizes, k, seed)
    while True:
        means, sizes, n_reassigned = _update_centres(points, centres, earlier)
        if earlier is not None and n_reassigned <= MAX_MISPLACED * sizes.sum():
            return earlier
        earlier, centres = centres, means
        if len(means) < k:
            earlier = None
            centres = np.vstack(
                [means, _sample_by_cost(points, means, k - len(means), seed)]
            )


def _sample_candidate_centres(
    points: DataFrame, k: int, rank: int, seed: int
) -> np.ndarray:
    """Sample more than `k` distinct vectors, or all of them if there are at most `k`."""
    candidates = np.empty((0, rank))
    for round_no in count(1):
        sampled = _sample_by_cost(
            points, candidates, CANDIDATES_PER_SEGMENT * k, seed + round_no
        )
        candidates = np.vstack([candidates, sampled])
        if not len(sampled) or (round_no >= DRAWS and len(candidates) > k):
            return candidates


def _sample_by_cost(
    points: DataFrame, centres: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Sample up to `n_samples` distinct vectors, weighting each user by squared distance to the nearest centre."""
    weighted = (
        _assign_segments(points, centres).filter("cost > 0")
        if len(centres)
        else points.withColumn("cost", F.lit(1.0))
    )
    sampling_key = -F.log1p(-seeded_uniform(seed, "user_id")) / F.col("cost")
    sampled = weighted.orderBy(sampling_key, "user_id").limit(n_samples).collect()
    return np.array(sorted({tuple(row.features) for row in sampled})).reshape(
        -1, centres.shape[1]
    )


def _update_centres(
    points: DataFrame, centres: np.ndarray, earlier: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration and return each non-empty segment's mean and size, plus the number of reassigned users."""
    segments = _assign_segments(points, centres, earlier).groupBy("label")
    rows = segments.agg(
        _mean(centres.shape[1]), F.count("*"), F.count_if("misplaced")
    ).collect()
    _, means, sizes, reassigned_counts = zip(*sorted(rows))
    return np.array(means), np.array(sizes), sum(reassigned_counts)


def _assign_segments(
    points: DataFrame, centres: np.ndarray, earlier: np.ndarray | None = None
) -> DataFrame:
    schema = f"{points.schema.toDDL()}, label int, cost double, misplaced boolean"
    return points.mapInArrow(
        partial(label_vectors, centres=centres, earlier=earlier), schema
    )


def _mean(rank: int) -> Column:
    return sql_array(f"avg(features[{dim}])" for dim in range(rank))
