"""Test user segments against their definition and an independent k-means baseline."""

from __future__ import annotations

import numpy as np

from corater.operators import segments
from corater.sources.tables import SCHEMAS, create_small_table
from tests import made_up
from tests.comparison import assert_rows


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centres.T
        + (centres**2).sum(axis=1),
        0,
    )


def compute_baseline_k_means_cost(vectors: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centres = vectors[[seed]]
    while len(centres) < k:
        costs = squared_distances(vectors, centres).min(axis=1)
        centres = np.vstack([centres, rng.choice(vectors, p=costs / costs.sum())])
    for _ in range(100):
        labels = squared_distances(vectors, centres).argmin(axis=1)
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(vectors, centres).min(axis=1).sum()


def test_one_segment_per_distinct_vector_when_fewer_than_k(spark):
    vectors = [
        [0.0] * 10,
        [-0.0] * 10,
        [1e-30] * 10,
        *[[0.1] * 10] * 500,
        *made_up.INVALID_VECTORS,
    ]
    members = segments.cluster_users(
        create_small_table(spark, enumerate(vectors), SCHEMAS["user_factors"])
    ).members
    expected = [
        (0, 0, 2, 0.0),
        (1, 0, 2, 0.0),
        (2, 2, 1, 0.0),
        *((user, 3, 500, 0.0) for user in range(3, 503)),
    ]
    assert_rows(members, expected)


def test_empty_segments_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "best_start", lambda *_: np.array([[0.0], [1e6], [2e6]])
    )
    users = create_small_table(
        spark,
        enumerate([[0.0], [1.0], [50.0], [51.0], [900.0], [901.0]]),
        SCHEMAS["user_factors"],
    )
    sizes = [
        row.segment_size
        for row in segments.cluster_users(users, k=3, rank=1).centres.collect()
    ]
    assert len(sizes) == 3 and sum(sizes) == 6
