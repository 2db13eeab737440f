"""NumPy kernels for k-means: per-batch cluster assignment and initialization from a small weighted candidate set.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from corater.functions.kernels import vectors_to_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of k-means++ restarts on the candidates, trials per centre, and Lloyd iterations per restart.
_STARTS, _TRIALS, _REFINEMENTS = 32, 5, 25

# Relative tolerance, so that floating-point error alone never makes a centre count as nearer.
_MARGIN = 1e-12


def label_vectors(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, earlier: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Add the `label` of the centre nearest to `features`, the squared distance as `cost`, and a `misplaced` flag.

    A vector is misplaced if its label under the `earlier` centres no longer refers to one of its nearest centres.
    """
    for batch in batches:
        columns = np.ascontiguousarray(
            vectors_to_matrix(batch["features"], centres.shape[1]).T
        )
        labels, costs = _find_nearest_centres(columns, centres)
        previous_labels = (
            labels if earlier is None else _find_nearest_centres(columns, earlier)[0]
        )
        misplaced = sum((columns - centres[previous_labels].T) ** 2) > costs * (
            1 + _MARGIN
        )
        for name, values in {
            "label": labels,
            "cost": costs,
            "misplaced": misplaced,
        }.items():
            batch = batch.append_column(name, pa.array(values))
        yield batch


def best_start(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost `k` centres from several greedy k-means++ runs on distinct weighted candidates."""
    rng = np.random.default_rng(seed)
    sq_distances = _squared_distances(candidates, candidates)

    def fit_centres() -> np.ndarray:
        selected = [rng.choice(len(weights), p=weights / weights.sum())]
        while len(selected) < k and (costs := sq_distances[selected].min(axis=0)).any():
            trials = rng.choice(
                len(weights), _TRIALS, p=weights * costs / (weights @ costs)
            )
            selected.append(
                trials[np.argmin(np.minimum(sq_distances[trials], costs) @ weights)]
            )
        centres = candidates[selected]
        for _ in range(_REFINEMENTS):
            labels = _squared_distances(centres, candidates).argmin(axis=0)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centres = (
                member_weights @ candidates / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    runs = (fit_centres() for _ in range(_STARTS))
    return min(
        runs,
        key=lambda centres: _squared_distances(centres, candidates).min(axis=0)
        @ weights,
    )


def _find_nearest_centres(
    columns: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (labels, costs), summing elementwise instead of by matmul so equal vectors share a label in any batch."""
    labels = np.zeros(columns.shape[1], np.int32)
    costs = np.full(columns.shape[1], np.inf)
    for label, centre in enumerate(centres):
        sq_distances = sum((columns - centre[:, None]) ** 2)
        labels[sq_distances < costs] = label
        costs = np.minimum(costs, sq_distances)
    return labels, costs


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T))
