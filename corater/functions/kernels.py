"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of shuffled data.

The module is pickled by value, so executors need NumPy, pandas and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of arrays of length `width` to a float64 matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, width)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normal_equation_terms(features: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Return each row's normal equation terms: the Gram matrix's upper triangle, right-hand side and a count of 1."""
    features = np.ascontiguousarray(features.T, dtype=np.float64)
    upper_triangle = (features[row] * features[row:] for row in range(len(features)))
    return np.vstack([*upper_triangle, features * ratings, np.ones(len(ratings))]).T


def solve_ridge(
    sums: np.ndarray, rank: int, penalty: float, base_gram: np.ndarray | float = 0.0
) -> np.ndarray:
    """Solve ridge regression per row of summed `normal_equation_terms`, adding `base_gram` to each Gram matrix."""
    rows, columns = np.triu_indices(rank)
    packed_indices = np.empty((rank, rank), dtype=int)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    gram = sums[:, packed_indices] + base_gram
    gram[:, range(rank), range(rank)] += penalty * sums[:, -1:]
    return np.linalg.solve(gram, sums[:, len(rows) : -1, None])[:, :, 0]


def build_normal_equations(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate the `normal_equation_terms` of (key, features, rating) rows, sorted by key, into (key, sums)."""

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        return normal_equation_terms(
            vectors_to_matrix(batch["features"], rank), batch["rating"].to_numpy()
        )

    for keys, sums in _sum_by_key(
        (batch["key"].to_numpy(), compute_terms(batch)) for batch in batches
    ):
        yield pa.record_batch({"key": keys, "sums": matrix_to_vectors(sums)})


def weighted_equations(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Like `build_normal_equations`, for (key, features, stars, n_rows) rows where `stars` sums `n_rows` ratings."""

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        terms = normal_equation_terms(
            vectors_to_matrix(batch["features"], rank), batch["stars"].to_numpy()
        )
        terms[:, -1] = batch["n_rows"].to_numpy()
        terms[:, : -rank - 1] *= terms[:, -1:]
        return terms

    for keys, sums in _sum_by_key(
        (batch["key"].to_numpy(), compute_terms(batch)) for batch in batches
    ):
        yield pa.record_batch({"key": keys, "sums": matrix_to_vectors(sums)})


def add_equations(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial (key, sums) aggregates, sorted by key, into one row per key."""
    chunks = (
        (
            batch["key"].to_numpy(),
            vectors_to_matrix(batch["sums"], (rank + 1) * (rank + 2) // 2),
        )
        for batch in batches
    )
    for keys, sums in _sum_by_key(chunks):
        yield pa.record_batch({"key": keys, "sums": matrix_to_vectors(sums)})


def solve_equations(
    batches: Iterator[pa.RecordBatch], rank: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Merge partial `build_normal_equations` sums, sorted by key, and yield ridge solutions (key, features, n_rows)."""
    chunks = (
        (
            batch["key"].to_numpy(),
            vectors_to_matrix(batch["sums"], (rank + 1) * (rank + 2) // 2),
        )
        for batch in batches
    )
    for keys, sums in _sum_by_key(chunks):
        features = matrix_to_vectors(solve_ridge(sums, rank, penalty))
        yield pa.record_batch(
            {"key": keys, "features": features, "n_rows": sums[:, -1].astype(np.int64)}
        )


def _sum_by_key(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum consecutive rows with the same key, including runs that span chunk boundaries."""
    pending = None
    for keys, values in chunks:
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys = keys[starts]
        sums = np.add.reduceat(values, starts)
        if pending is not None:
            pending_keys, pending_sums = pending
            if pending_keys[-1] == keys[0]:
                sums[0] += pending_sums[-1]
                pending = pending_keys[:-1], pending_sums[:-1]
            yield pending
        pending = keys, sums
    if pending is not None:
        yield pending


def contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract (node, parent) edges, about `max_edges` at a time, into star graphs rooted at their smallest nodes."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= max_edges:
            yield _build_star_forest(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_forest(np.hstack(buffer))


def _build_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    ids, positions = np.unique(edges.ravel(), return_inverse=True)
    endpoints = positions.reshape(edges.shape)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_child], "parent": ids[root[is_child]]})


def pack_offers(items: pa.Array, sizes: pa.Array) -> pa.Array:
    """Encode lists of ascending ids and their sizes as bytes, using one (id delta, size) pair of varints per item."""
    list_offsets = np.r_[0, np.cumsum(items.value_lengths().to_numpy())]
    ids = items.flatten().to_numpy().astype(np.int64)
    deltas = np.diff(ids, prepend=0)
    deltas[list_offsets[:-1]] = ids[list_offsets[:-1]]
    values = (
        np.column_stack([deltas, sizes.flatten().to_numpy()]).ravel().view(np.uint64)
    )

    widths = 1 + np.searchsorted(
        2 ** np.arange(7, 64, 7, dtype=np.uint64), values, side="right"
    )
    starts = np.r_[0, np.cumsum(widths)]
    data = np.empty(starts[-1], np.uint8)
    for byte_pos in range(widths.max(initial=0)):
        indices = np.flatnonzero(widths > byte_pos)
        data[starts[indices] + byte_pos] = (values[indices] >> 7 * byte_pos).astype(
            np.uint8
        ) | 128
    data[starts[1:] - 1] &= 127
    byte_offsets = starts[2 * list_offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(items), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )


def _unpack_candidates(
    candidates: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of `pack_offers` into flattened ids, flattened sizes and the length of each list."""
    packed = candidates.to_pylist()
    data = np.frombuffer(b"".join(packed), np.uint8)
    starts = np.r_[0, np.flatnonzero(data < 128) + 1]
    values = (data[starts[:-1]] & 127).astype(np.int64)
    widths = np.diff(starts)
    for byte_pos in range(1, widths.max(initial=0)):
        indices = np.flatnonzero(widths > byte_pos)
        values[indices] |= (data[starts[indices] + byte_pos] & 127).astype(
            np.int64
        ) << 7 * byte_pos

    list_offsets = np.searchsorted(starts, np.cumsum([0, *map(len, packed)])) // 2
    # Deltas and their prefix sums may overflow, but both wrap around the same way, so the ids decode correctly.
    prefix_sums = np.r_[0, np.cumsum(values[::2])]
    lengths = np.diff(list_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[list_offsets[:-1]], lengths),
        values[1::2],
        lengths,
    )


def count_meetings(
    batches: Iterator[pa.RecordBatch], k: int, max_users: int
) -> Iterator[pa.RecordBatch]:
    """Count item pair co-occurrences from the packed candidate lists in `offers`, sorted by (item_a, size_a).

    An `item_a` contained in a single batch is pruned to the pairs that can be in its top `k`. The first and last
    items of a batch, and those with more than `max_users` users, may have lists elsewhere and are not pruned.
    The candidates' `tails` are null for any `item_a` whose counts they cannot increase.
    """
    for batch in batches:
        ids, sizes, lengths = _unpack_candidates(batch["offers"])
        items_a, code_a = _index_items(
            {name: batch[name].to_numpy() for name in ("item_a", "size_a")}
        )
        items_b, code_b = _index_items({"item_b": ids, "size_b": sizes})
        n_items_a = len(items_a["item_a"])
        n_items_b = len(items_b["item_b"])
        pairs, n_shared = np.unique(
            np.repeat(code_a, lengths) * n_items_b + code_b, return_counts=True
        )
        a, b = np.divmod(pairs, n_items_b)
        jaccard = n_shared / (items_a["size_a"][a] + items_b["size_b"][b] - n_shared)

        has_tails = batch["tails"].is_valid().to_numpy(zero_copy_only=False)
        item_has_tails = np.zeros(n_items_a, bool)
        tails = np.zeros(n_items_b, np.int64)
        item_has_tails[code_a] = has_tails
        tails[code_b[np.repeat(has_tails, lengths)]] = (
            batch["tails"].flatten().to_numpy()
        )
        tail = np.where(item_has_tails[a], tails[b], 0)

        is_partial = (
            (a == 0) | (a == n_items_a - 1) | (items_a["size_a"][a] > max_users)
        )
        # Use k + 1 because an item can be its own candidate, and that self-pair takes one of the top slots.
        is_candidate = is_partial | (tail != 0) | _approx_top_k_mask(a, jaccard, k + 1)
        selected = np.flatnonzero(
            is_candidate & (items_a["item_a"][a] != items_b["item_b"][b])
        )
        counts = {name: values[a[selected]] for name, values in items_a.items()}
        counts |= {name: values[b[selected]] for name, values in items_b.items()}
        counts |= {"tail": tail[selected], "n_shared": n_shared[selected]}

        # A deferred tail may still increase a count, so rank such pairs only within the same tail and count.
        groups = np.stack(
            [
                np.where(counts["tail"] == 0, 0, counts["n_shared"]),
                counts["tail"],
                a[selected],
            ]
        )
        yield pa.record_batch(counts).filter(
            is_partial[selected] | (_rank_within_groups(groups, jaccard[selected]) < k)
        )


def _index_items(
    columns: dict[str, np.ndarray],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the columns deduplicated and sorted by the first column's ids, and each input row's index into them."""
    codes, ids = pd.factorize(next(iter(columns.values())), sort=True)
    rows = np.empty(len(ids), dtype=np.int64)
    rows[codes] = np.arange(len(codes))
    return {name: values[rows] for name, values in columns.items()}, codes


def _approx_top_k_mask(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores per group, including ties after rounding. `groups` must be ascending.

    Scores are in [0, 1], so group and score fit into one sort key and a single sort ranks all groups.
    """
    sort_keys = 2.0 * groups - scores
    sizes = np.bincount(groups)
    cutoff_indices = np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1
    return sort_keys <= np.sort(sort_keys)[cutoff_indices[groups]]


def _rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each score's zero-based descending rank among equal columns of `groups`. Ties keep their input order."""
    order = np.lexsort([-scores, *groups])
    positions = np.arange(len(scores))
    is_group_start = np.r_[True, np.diff(groups[:, order]).any(axis=0)]
    ranks = np.empty_like(positions)
    ranks[order] = positions - np.maximum.accumulate(
        np.where(is_group_start, positions, 0)
    )
    return ranks


def top_k_dot_products(
    queries: np.ndarray,
    targets: np.ndarray,
    min_scores: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, score) of each query's top `k` targets that meet its minimum score and aren't `excluded`."""
    approx_scores = queries @ targets.T
    approx_scores[excluded] = -np.inf

    # Rounding in a matrix product varies by position. Shortlist candidates within a tolerance and recompute
    # their scores in element order, so that equal vectors tie in every tile.
    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(targets, axis=1).max(initial=0)
    )
    cutoff = np.maximum(min_scores, np.finfo(np.float64).min / 2) - tolerance
    active_rows = np.flatnonzero(approx_scores.max(axis=1) >= cutoff)
    approx_scores = approx_scores[active_rows]
    tolerance = tolerance[active_rows]
    is_candidate = approx_scores >= cutoff[active_rows, None]
    if (exceeds_k := is_candidate.sum(axis=1) > k).any():
        scores = approx_scores[exceeds_k]
        is_candidate[exceeds_k] &= (
            scores
            >= (np.partition(scores, -k, axis=1)[:, -k] - tolerance[exceeds_k])[:, None]
        )
    row, column = np.divmod(np.flatnonzero(is_candidate), len(targets))
    return top_k_per_row(
        active_rows[row],
        column,
        sum((queries[active_rows[row]] * targets[column]).T),
        k,
    )


def top_k_per_row(
    row: np.ndarray, column: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` entries per row, sorted by row and descending score, breaking ties by smaller column."""
    order = np.lexsort((column, -score, row))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k
    ]
    return row[top_indices], column[top_indices], score[top_indices]
