"""Small routing trees that partition vectors into cells and select the cells to search for each query.

The module-level functions implement the search within a cell and the steps of `operators.cells`. Each step takes a
subset of one cell's rows and that cell's tree. Like `kernels`, the module is pickled by value.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from corater.functions.kernels import (
    vectors_to_matrix,
    matrix_to_vectors,
    top_k_per_row,
    top_k_dot_products,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = 1

# A cell id encodes its path with one digit per level. The base is odd so that an id that overflows acts as a hash.
_PATH_BASE = 2**16 + 1

# Relative tolerance for floating-point error in norms and bounds.
_SLACK = 1e-9

# Maximum number of queries and targets per matrix multiplication within a task.
_QUERIES_PER_STEP = 4096
_TARGETS_PER_STEP = 512

_TILE_DEPTH = 10


@dataclass(frozen=True)
class CellTree:
    """A binary tree of cells, where cell c has children 2c and 2c + 1.

    A cell stores the vectors whose norm exceeds its `keep_above` and splits the rest by direction. High-norm
    vectors tend to have the largest inner products, so most queries are resolved at the root. If all norms
    are equal, every vector ends up in a leaf and the structure reduces to a k-d tree.
    """

    rotation: np.ndarray
    keep_above: np.ndarray
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, per_cell: int, max_depth: int) -> CellTree:
        """Fit splits that leave at most `per_cell` sample vectors in each cell, subject to `max_depth`."""
        directions, norms = _normalize_vectors(sample)
        centred = directions - directions.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1]
        directions = directions @ rotation

        splits = {}
        stack = [(ROOT, np.arange(len(sample)))]
        while stack:
            cell, indices = stack.pop()
            if len(indices) <= per_cell or cell >= 2**max_depth:
                continue
            keep_above = np.sort(norms[indices])[-per_cell - 1] * (1 + _SLACK)
            remaining = indices[norms[indices] <= keep_above]
            axis = directions[remaining].var(axis=0).argmax()
            values = directions[remaining, axis]
            cut = (
                np.median(values) if np.median(values) < values.max() else values.mean()
            )
            splits[cell] = keep_above, axis, cut
            stack += [
                (2 * cell, remaining[values <= cut]),
                (2 * cell + 1, remaining[values > cut]),
            ]

        split_table = np.tile(
            [-np.inf, 0, 0], (2 ** (max(splits, default=0).bit_length() + 1), 1)
        )
        for cell, split in splits.items():
            split_table[cell] = split
        return cls(
            rotation,
            split_table[:, 0],
            split_table[:, 1].astype(int),
            split_table[:, 2],
        )

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors' unit directions in the tree's rotated basis, and their norms."""
        directions, norms = _normalize_vectors(vectors)
        return directions @ self.rotation, norms

    def descend(
        self, directions: np.ndarray, norms: np.ndarray, keep_above: np.ndarray
    ) -> np.ndarray:
        """Return the first cell on each vector's path from the root where its norm exceeds `keep_above`."""
        cells = np.full(len(norms), ROOT)
        while len(active := np.flatnonzero(norms <= keep_above[cells])):
            parents = cells[active]
            cells[active] = 2 * parents + (
                directions[active, self.axis[parents]] > self.cut[parents]
            )
        return cells


class CellBounds:
    """Bounding boxes over the directions and norms of all vectors in each cell's subtree."""

    def __init__(
        self, tree: CellTree, cells: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """`low` and `high` have one row per non-empty cell: its direction bounds followed by its norm bound."""
        size = len(tree.cut)
        self.tree = tree
        self.filled = np.isin(np.arange(size), cells)
        self.low = np.full((size, low.shape[1]), np.inf)
        self.high = np.full((size, low.shape[1]), -np.inf)
        self.low[cells], self.high[cells] = low, high
        for level in reversed(range(1, size.bit_length() - 1)):
            children = np.arange(2**level, 2 ** (level + 1))
            np.minimum.at(self.low, children // 2, self.low[children])
            np.maximum.at(self.high, children // 2, self.high[children])

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's home cell: the first non-empty cell in its direction, where the search starts."""
        directions, _ = self.tree.polar(queries)
        norm_thresholds = np.where(self.filled, -np.inf, self.tree.keep_above)
        return self.tree.descend(directions, np.zeros(len(queries)), norm_thresholds)

    def rivals(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, cell) for all cells whose score upper bound is at least the query's minimum score."""
        directions, norms = self.tree.polar(queries)
        candidates = [np.empty((2, 0), dtype=np.int64)]
        query = np.arange(len(queries))
        cell = np.full(len(queries), ROOT)
        while len(query):
            query, cell = np.stack([query, cell])[:, np.isfinite(self.high[cell, -1])]
            low, high = self.low[cell], self.high[cell]
            delta = directions[query] - np.clip(
                directions[query], low[:, :-1], high[:, :-1]
            )
            cosine = 1 + _SLACK - (delta**2).sum(axis=1) / 2
            is_candidate = (
                norms[query] * np.maximum(cosine * low[:, -1], cosine * high[:, -1])
                >= min_scores[query]
            )
            candidates.append(
                np.stack([query, cell])[:, is_candidate & self.filled[cell]]
            )
            should_expand = is_candidate & np.isfinite(self.tree.keep_above[cell])
            query = np.repeat(query[should_expand], 2)
            cell = (2 * cell[should_expand, None] + [0, 1]).ravel()
        query, cell = np.hstack(candidates)
        return query, cell


def fit(sample: pa.Table, per_cell: int, max_depth: int) -> pa.Table:
    """Return (cell, tree) fitted on a sample of a cell's `count` targets, aiming for `per_cell` targets per subcell."""
    samples_per_cell = max(1, per_cell * sample.num_rows // sample["count"][0].as_py())
    tree = CellTree.fit(
        _vectors(sample.sort_by("target_id")), samples_per_cell, max_depth
    )
    return pa.table({"cell": sample["cell"][:1], "tree": [cloudpickle.dumps(tree)]})


def place(targets: pa.Table, trees: pa.Table) -> pa.Table:
    """Assign targets to subcells, adding the `parent` cell, the subcell index `part` and the `polar` coordinates."""
    tree = _deserialize_tree(trees)
    directions, norms = tree.polar(_vectors(targets))
    parts = tree.descend(directions, norms, tree.keep_above)
    assigned = (
        _assign_subcells(targets, parts)
        .append_column("parent", targets["cell"])
        .append_column("part", pa.array(parts))
    )
    return assigned.append_column(
        "polar", matrix_to_vectors(np.column_stack([directions, norms]))
    )


def bound(boxes: pa.Table, trees: pa.Table) -> pa.Table:
    """Attach the (part, low, high) bounding boxes of the non-empty subcells to a tree."""
    bounds = CellBounds(
        _deserialize_tree(trees),
        boxes["part"].to_numpy(),
        _vectors(boxes, "low"),
        _vectors(boxes, "high"),
    )
    return pa.table({"cell": trees["cell"], "tree": [cloudpickle.dumps(bounds)]})


def to_home(probes: pa.Table, trees: pa.Table) -> pa.Table:
    """Route each query to its home subcell, which is searched first."""
    return _assign_subcells(probes, _deserialize_tree(trees).home(_vectors(probes)))


def to_rivals(probes: pa.Table, trees: pa.Table) -> pa.Table:
    """Replicate queries to all subcells that may score at least `floor`. `is_home` stays true on the `to_home` path."""
    bounds = _deserialize_tree(trees)
    vectors = _vectors(probes)
    rows, parts = bounds.rivals(vectors, probes["floor"].to_numpy())
    is_home = probes["is_home"].to_numpy()[rows] & (parts == bounds.home(vectors)[rows])
    return _assign_subcells(
        probes.drop_columns("is_home").take(rows), parts
    ).append_column("is_home", pa.array(is_home))


def top_k_in_tile(tile: pa.Table, rank: int, k: int) -> pa.Table:
    """Return each query's top `k` targets in a tile as (query_id, target_id, score), breaking ties by smaller id.

    A tile contains queries (query_id, vector, floor), targets (target_id, vector) and excluded pairs
    (query_id, target_id). Targets that score below a query's minimum score, `floor`, are omitted.
    """
    is_target, is_query = (
        tile[name].is_null().to_numpy() for name in ("query_id", "target_id")
    )
    queries = tile.filter(is_query).sort_by("query_id")
    targets = tile.filter(is_target).sort_by("target_id")
    excluded = tile.filter(~is_target & ~is_query)
    query_ids = queries["query_id"].to_numpy()
    target_ids = targets["target_id"].to_numpy()
    query_vectors = vectors_to_matrix(queries["vector"], rank)
    min_scores = queries["floor"].to_numpy()
    batch_ids, rows = np.divmod(
        np.searchsorted(query_ids, excluded["query_id"].to_numpy()), _QUERIES_PER_STEP
    )
    columns = np.searchsorted(target_ids, excluded["target_id"].to_numpy())

    hits = [(query_ids[:0], target_ids[:0], np.empty(0))]
    if len(target_ids):
        index = _TileIndex(vectors_to_matrix(targets["vector"], rank))
        for batch_id, start in enumerate(
            range(0, len(query_vectors), _QUERIES_PER_STEP)
        ):
            span = slice(start, start + _QUERIES_PER_STEP)
            in_batch = batch_ids == batch_id
            row, column, score = index.best(
                query_vectors[span],
                min_scores[span],
                rows[in_batch],
                columns[in_batch],
                k,
            )
            hits.append((query_ids[span][row], target_ids[column], score))
    return pa.table(
        dict(zip(("query_id", "target_id", "score"), map(np.concatenate, zip(*hits))))
    )


class _TileIndex:
    """A tree index over a tile's targets, used to prune subcells that cannot reach a query's minimum score."""

    def __init__(self, vectors: np.ndarray) -> None:
        tree = CellTree.fit(vectors, _TARGETS_PER_STEP, _TILE_DEPTH)
        directions, norms = tree.polar(vectors)
        self._vectors = vectors
        self._part_of = tree.descend(directions, norms, tree.keep_above)
        self._columns = _group_indices_by_value(self._part_of)
        polar = np.column_stack([directions, norms])
        low, high = (
            np.array([agg(polar[idx], axis=0) for idx in self._columns.values()])
            for agg in (np.min, np.max)
        )
        self._bounds = CellBounds(tree, np.array(list(self._columns)), low, high)

    def best(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        k: int,
    ) -> tuple:
        """Return `top_k_dot_products` of the queries and all targets, excluding the pairs at `rows` and `columns`."""
        min_scores, exclusions_by_part = min_scores.copy(), _group_indices_by_value(
            self._part_of[columns]
        )
        hits = [(rows[:0], columns[:0], np.empty(0))]

        def search_subcells(query_indices: np.ndarray, parts: np.ndarray) -> tuple:
            for part, positions in _group_indices_by_value(parts).items():
                active = np.sort(query_indices[positions])
                excl = exclusions_by_part.get(part, rows[:0])
                for start in range(
                    0, len(self._columns.get(part, ())), _TARGETS_PER_STEP
                ):
                    block = self._columns[part][start : start + _TARGETS_PER_STEP]
                    skip = excl[
                        np.isin(rows[excl], active)
                        & (block[0] <= columns[excl])
                        & (columns[excl] <= block[-1])
                    ]
                    excluded = np.searchsorted(active, rows[skip]), np.searchsorted(
                        block, columns[skip]
                    )
                    top_k = top_k_dot_products(
                        queries[active],
                        self._vectors[block],
                        min_scores[active],
                        excluded,
                        k,
                    )
                    hits.append((active[top_k[0]], block[top_k[1]], top_k[2]))
            return top_k_per_row(*map(np.concatenate, zip(*hits)), k)

        home_cells = self._bounds.home(queries)
        row, _, score = search_subcells(np.arange(len(queries)), home_cells)
        is_kth = np.arange(len(row)) - np.searchsorted(row, row) == k - 1
        min_scores[row[is_kth]] = np.maximum(min_scores[row[is_kth]], score[is_kth])
        query_indices, parts = self._bounds.rivals(queries, min_scores)
        is_unvisited = parts != home_cells[query_indices]
        return search_subcells(query_indices[is_unvisited], parts[is_unvisited])


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _assign_subcells(rows: pa.Table, parts: np.ndarray) -> pa.Table:
    return rows.drop_columns("cell").append_column(
        "cell", pa.array(rows["cell"].to_numpy() * _PATH_BASE + parts)
    )


def _deserialize_tree(trees: pa.Table) -> CellTree | CellBounds:
    return cloudpickle.loads(trees["tree"][0].as_buffer())


def _vectors(rows: pa.Table, column: str = "vector") -> np.ndarray:
    return vectors_to_matrix(rows[column], len(rows[column][0]))


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
