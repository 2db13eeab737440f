from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from corater import scratch
from corater.operators import graph
from corater.plans import matrix as plans
from tests import brute_force
from tests.comparison import assert_rows
from tests.made_up import create_interactions_df, read_rows


@pytest.fixture
def tables_written(monkeypatch):
    spy = Mock(wraps=scratch.new_folder)
    monkeypatch.setattr(scratch, "new_folder", spy)
    return spy


def test_connected_components_converge_quickly_on_long_chains_with_small_batches(
    spark, configure, monkeypatch, tables_written
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(graph, "EDGES_PER_CONTRACTION", 4)
    chains = [
        random.Random(0).sample(range(-1000, 1000), 400),
        list(range(2000, 2400)),
        [5000, 5001],
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (7000, 7000),
        (5001, 5000),
    ]

    parents_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_rows(
        parents_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
    assert tables_written.call_count < 25


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_k_core_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    audiences = brute_force.group_users_by_item(read_rows(data_dir, "ratings"))
    assert_rows(
        plans.dense_core(spark, data_dir), brute_force.compute_k_core(audiences, 5)
    )


def test_k_core_prunes_long_chain_and_preserves_ring(
    spark, monkeypatch, tables_written
):
    monkeypatch.setattr(graph, "PASSES_PER_SHORTCUT", 2)
    chain = {item: set(range(item, item + 5)) for item in range(1000)}
    ring = {
        5000 + item: {5000 + (item + offset) % 50 for offset in range(5)}
        for item in range(50)
    }
    ring[5000].add(0)
    core_df = graph.find_k_core(create_interactions_df(spark, chain | ring))
    assert_rows(core_df, brute_force.compute_k_core(ring, 5))
    assert core_df.count() == 250 and tables_written.call_count < 15
