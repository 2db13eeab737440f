"""Iterative graph algorithms: connected components of similar items and the k-core of the interaction matrix.

Each iteration is materialized to the shared scratch directory, so query plans stay short and a lost executor costs
at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.kernels import contract_edges
from corater.functions.measures import SimilarityMeasure
from corater.functions.values import explode_rows
from corater.operators.exact_search import find_link_terms
from corater.operators.links import Links, union_signed_terms
from corater.operators.matrix import (
    INTERACTION_KEYS,
    ENTITY_KINDS,
    entity_degrees,
    select_entity_kind,
    transpose,
)
from corater.operators.pairs import PAIR_KEYS
from corater.operators.skew import enrich_by_key, skew_join
from corater.scratch import drop_materialized, materialize, materialize_measured

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CONTRACTION = 2_000_000

# Pruning usually converges in a few iterations. At this interval, it removes long cascades in a single step.
PASSES_PER_SHORTCUT = 8

_ENTITY = ["entity_id", "kind"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for every node in the two-column `edges` except the smallest of each component.

    Each iteration contracts edges locally within each task, then applies the large-star and small-star
    steps (Kiveris et al., 2014), which collapse paths of any length in logarithmically many iterations.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    contract = partial(contract_edges, max_edges=EDGES_PER_CONTRACTION)
    contracted_edges = large_star_edges = None
    while True:
        drop_materialized(contracted_edges)
        contracted_edges = materialize(
            edges.hint("rebalance", "parent").mapInArrow(
                contract, "node long, parent long"
            )
        )
        drop_materialized(large_star_edges)
        if _is_star_forest(contracted_edges):
            return contracted_edges
        large_star_edges = materialize(_large_star(contracted_edges))
        edges = _small_star(large_star_edges)


def similar_item_groups(ratings: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return (item_id, group_id, group_size) for all items, grouped by connected component of the similarity graph."""
    return _label_components(find_link_terms(ratings, measure))


def similar_user_groups(
    ratings: DataFrame, measure: SimilarityMeasure, min_items: int = 5
) -> DataFrame:
    """Return (user_id, group_id, group_size) for users with at least `min_items` items, excluding singleton groups."""
    groups = _label_components(
        find_link_terms(transpose(ratings), measure, min_users=min_items)
    )
    return groups.filter(F.col("group_size") > 1).withColumnRenamed(
        "item_id", "user_id"
    )


def find_k_core(interactions: DataFrame, min_degree: int = 5) -> DataFrame:
    """Find the largest subgraph in which every user and item has at least `min_degree` interactions.

    Returns (user_id, item_id, n_user_items, n_item_users). The edges are materialized once; each iteration rewrites
    only the degrees of the remaining nodes, subtracting their edges to dropped nodes.
    """
    edges = materialize(interactions.select(INTERACTION_KEYS))
    entities = entity_degrees(edges, "degree")
    is_below_min = F.col("degree") < min_degree
    previous_entities = None
    for iteration in count(1):
        entities, (any_below_min,) = materialize_measured(
            entities, F.some(is_below_min)
        )
        drop_materialized(previous_entities)
        previous_entities = entities
        if not any_below_min:
            break
        dropped = entities.filter(is_below_min)
        remaining = entities.filter(~is_below_min)
        if iteration % PASSES_PER_SHORTCUT == 0:
            dropped = materialize(_find_cascading_removals(edges, entities, min_degree))
            remaining = entities.join(dropped, _ENTITY, "left_anti")
        remaining = remaining.join(
            _count_dropped_neighbours(edges, dropped), _ENTITY, "left"
        ).fillna({"lost": 0})
        entities = remaining.select(
            *_ENTITY, (F.col("degree") - F.col("lost")).alias("degree")
        )

    core = skew_join(
        edges,
        select_entity_kind(entities, "user").withColumnRenamed(
            "degree", "n_user_items"
        ),
        "user_id",
    )
    return skew_join(
        core,
        select_entity_kind(entities, "item").withColumnRenamed(
            "degree", "n_item_users"
        ),
        "item_id",
    )


def _label_components(terms: Sequence[Links]) -> DataFrame:
    """Label each item with the smallest id and the size of its connected component."""
    # Duplicate edges don't affect connectivity, so negative terms can be skipped.
    edges = union_signed_terms(
        [term for term in terms if term.sign > 0],
        lambda term: term.copies.spanning_pairs(term.rows),
    )
    parents = connected_components(edges.select(PAIR_KEYS)).toDF("item_id", "parent")
    members = enrich_by_key(
        terms[0].interactions.select("item_id").distinct(), parents, "item_id"
    )
    members = members.select(
        "item_id", F.coalesce("parent", "item_id").alias("group_id")
    )
    return enrich_by_key(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )


def _count_dropped_neighbours(edges: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count each user's and item's neighbours in `dropped`, as (entity_id, kind, lost)."""
    items, users = (
        skew_join(
            edges,
            select_entity_kind(dropped.select(_ENTITY), kind),
            f"{kind}_id",
            "left_semi",
        ).select(F.col(f"{other}_id").alias("entity_id"), F.lit(other).alias("kind"))
        for kind, other in (ENTITY_KINDS, reversed(ENTITY_KINDS))
    )
    return items.union(users).groupBy(_ENTITY).agg(F.count("*").alias("lost"))


def _find_cascading_removals(
    edges: DataFrame, entities: DataFrame, min_degree: int
) -> DataFrame:
    """Find nodes below `min_degree`, plus the chains of nodes at exactly `min_degree` connected to them."""
    candidates = entities.filter(F.col("degree") <= min_degree)
    candidates = materialize(
        candidates.withColumn("node", F.monotonically_increasing_id())
    )
    for kind in ENTITY_KINDS:
        edges = skew_join(
            edges,
            select_entity_kind(candidates, kind).select(
                f"{kind}_id", F.col("node").alias(kind)
            ),
            f"{kind}_id",
        )
    components = candidates.join(
        connected_components(edges.select(*ENTITY_KINDS)), "node", "left"
    )
    components = components.withColumn("chain", F.coalesce("parent", "node"))
    return skew_join(
        components,
        components.filter(F.col("degree") < min_degree).select("chain").distinct(),
        "chain",
        "left_semi",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        explode_rows(
            {"id": F.col(name), "is_child": name == "node"}
            for name in ("node", "parent")
        )
    )
    nodes = endpoints.groupBy("id").agg(
        F.some("is_child").alias("is_child"), F.count("*").alias("n_edges")
    )
    return nodes.filter(F.col("is_child") & (F.col("n_edges") > 1)).isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    enriched_edges = enrich_by_key(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return enriched_edges.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return enrich_by_key(edges, _min_parents(edges), "node").select(
        child.alias("node"), F.col("lowest").alias("parent")
    )
