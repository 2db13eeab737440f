from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corater.functions import cell_tree
from corater.functions.cell_tree import CellBounds, CellTree
from corater.functions.vectors import random_vector
from corater.operators import cells, retrieval
from corater.plans import recommendation
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.made_up import read_rows
from tests.workload import measured


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(cells, "TARGETS_PER_CELL", 24)
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 48)
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 12)
    monkeypatch.setattr(cells, "ROUTED_ROWS", 100)
    monkeypatch.setattr(retrieval, "TILE_ROWS", 40)


def generate_discrete_vectors(rng, count, rank, centre=0):
    """Generate vectors from a small set of values so that ties, duplicates and zero vectors all occur."""
    return (
        (rng.integers(-2, 3, size=(count, rank)) + centre)
        * rng.integers(0, 4, size=(count, 1))
        / 2
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(1, 5),
    st.integers(0, 3),
    st.integers(0, 6),
)
@settings(max_examples=200, deadline=None)
def test_pruning_keeps_cells_that_can_reach_score_threshold(
    seed, n_targets, rank, centre, max_depth
):
    rng = np.random.default_rng(seed)
    targets = generate_discrete_vectors(rng, n_targets, rank, centre)
    queries = generate_discrete_vectors(rng, 20, rank)
    tree = CellTree.fit(targets[::3], per_cell=3, max_depth=max_depth)
    directions, norms = tree.polar(targets)
    target_cells = tree.descend(directions, norms, tree.keep_above)
    polar = np.column_stack([directions, norms])
    cell_ids = np.unique(target_cells)
    low, high = (
        np.array([agg_fn(polar[target_cells == cell], axis=0) for cell in cell_ids])
        for agg_fn in (np.min, np.max)
    )
    bounds = CellBounds(tree, cell_ids, low, high)

    scores = queries @ targets.T
    thresholds = scores[np.arange(20), rng.integers(n_targets, size=20)]
    visited = set(zip(*bounds.rivals(queries, thresholds)))
    assert {
        (query, target_cells[target])
        for query, target in np.argwhere(scores >= thresholds[:, None])
    } <= visited


@pytest.mark.parametrize(
    ("centre", "max_depth", "many"), [(0, 15, 1000), (3, 2, 1000), (1, 15, 2)]
)
def test_top_k_by_dot_product_matches_brute_force(
    spark, monkeypatch, small_cells, centre, max_depth, many
):
    monkeypatch.setattr(cells, "TREE_DEPTH", max_depth)
    monkeypatch.setattr(retrieval, "MANY_COPIES", many)
    monkeypatch.setattr(retrieval, "MANY_ZEROS", many)
    rng = np.random.default_rng(centre)
    queries = dict(enumerate(generate_discrete_vectors(rng, 120, 4)))
    targets = dict(enumerate(generate_discrete_vectors(rng, 600, 4, centre), 2**62))
    # Exclude all targets for query 0 and nearly all for query 1.
    excluded = {
        (q, t)
        for q in queries
        for t in targets
        if rng.random() < {0: 1, 1: 0.995}.get(q, 0.1)
    }

    def create_vectors_df(vectors):
        rows = [(key, vector.tolist()) for key, vector in vectors.items()]
        return spark.createDataFrame(rows, "id long, features array<float>")

    excluded_df = spark.createDataFrame(
        [*excluded, *excluded, (999, 2**62), (5, 5)], "query long, target long"
    )
    matches = retrieval.top_k_by_dot_product(
        create_vectors_df(queries),
        create_vectors_df(targets),
        rank=4,
        k=10,
        excluded=excluded_df,
    )
    assert_rows(matches, brute_force.best_matches(queries, targets, 10, excluded))


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_factor_neighbours_are_in_exact_top_ten(request, spark, small_cells, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = brute_force.filter_valid_vectors(read_rows(data_dir, "item_factors"))
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in vectors.items()
        if vector.any()
    }
    expected = brute_force.best_matches(
        unit_vectors, unit_vectors, 10, {(item, item) for item in unit_vectors}
    )
    cutoff_scores = {item: score for item, _, _, score in expected}

    actual = sorted(collect_rows(recommendation.factor_neighbours(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        {(item, neighbour) for item, _, neighbour, _ in actual if item != neighbour}
    ) == len(actual)
    assert all(
        abs(score - unit_vectors[item] @ unit_vectors[neighbour]) < 1e-12
        for item, _, neighbour, score in actual
    )
    assert all(score >= cutoff_scores[item] - 1e-12 for item, _, _, score in actual)


@pytest.mark.parametrize("n_targets", [400, 8000])
def test_cell_size_is_bounded_beyond_single_tree_capacity(
    spark, monkeypatch, small_cells, n_targets
):
    monkeypatch.setattr(cells, "TREE_DEPTH", 3)
    targets = (
        spark.range(n_targets)
        .select("id", random_vector("id", rank=3, seed=0))
        .toDF("target_id", "vector")
    )
    sizes = [
        size
        for _, size in collect_rows(
            cells.CellIndex.of(targets, rank=3).targets.groupBy("cell").count()
        )
    ]
    assert sum(sizes) == n_targets and max(sizes) <= cells.MAX_CELL_ROWS


def test_exact_search_shuffles_few_rows_per_item(spark):
    vectors = np.random.default_rng(0).normal(size=(30_000, 10))
    items = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "item_id long, features array<double>"
    )
    with measured(spark) as metrics:
        actual = collect_rows(retrieval.find_factor_neighbours(items, rank=10, k=3))
    assert 0 < metrics.shuffled_rows < 20 * len(vectors)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors[::300] @ unit_vectors.T, axis=1)[:, 1:4]
    assert [
        row[2] for row in sorted(actual) if row[0] % 300 == 0
    ] == nearest.ravel().tolist()


@pytest.mark.parametrize("centre", [0, 1, 3])
def test_top_k_in_tile_handles_ties_and_exclusions_across_batches(monkeypatch, centre):
    monkeypatch.setattr(cell_tree, "_QUERIES_PER_STEP", 17)
    monkeypatch.setattr(cell_tree, "_TARGETS_PER_STEP", 12)
    rng = np.random.default_rng(centre)
    queries, targets = (
        dict(enumerate(generate_discrete_vectors(rng, count, 4, centre)))
        for count in (60, 500)
    )
    excluded = {
        (q, t)
        for q in queries
        for t in targets
        if rng.random() < {0: 1, 1: 0.995}.get(q, 0.1)
    }
    rows = [(key, None, vector.tolist(), -np.inf) for key, vector in queries.items()]
    rows += [(None, key, vector.tolist(), None) for key, vector in targets.items()]
    rows += [(*pair, None, None) for pair in excluded]
    tile = pa.table(
        list(map(list, zip(*rows))), names=["query_id", "target_id", "vector", "floor"]
    )
    expected = brute_force.best_matches(queries, targets, 10, excluded)
    assert_rows(
        cell_tree.top_k_in_tile(tile, rank=4, k=10),
        [(query, *hit) for query, _, *hit in expected],
    )
