"""Exact top-k retrieval over a factor model, without scoring every user against every item.

*Targets* are partitioned into cells by norm and direction. Each *query* is first scored against one
cell, and its k-th best score there becomes its pruning threshold (`floor`). It then probes only the cells
whose upper bounds reach that threshold. Each task repeats this pruning on small blocks of its cell, so the
many probes that an exact search needs never become rows.

Bounds can't prune tied scores, and trained models have many: users with the same single rating get the same
vector, and those who only gave 0 stars get a zero vector. Both kinds of large tie are broken by id instead.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.cell_tree import top_k_in_tile
from corater.functions.vectors import dot, length, scaled
from corater.operators.cells import CellIndex
from corater.operators.matrix import INTERACTION_KEYS, drop_null_ids
from corater.operators.model import FactorModel
from corater.operators.numbering import with_position
from corater.operators.skew import skew_join, hash_salt, repartition_by_keys, top_k
from corater.operators.unseen import top_k_unseen, get_unseen_after_positions
from corater.scratch import materialize, materialize_measured
from corater.session import run_in_parallel

# Maximum number of queries, and of targets, that a task holds at once.
TILE_ROWS = 49_152

# Duplicate target vectors are pruned before indexing once any vector occurs this many times.
MANY_COPIES = 64

# Zero-vector queries are handled separately once there are this many. Below that, they probe every cell.
MANY_ZEROS = 256

# Below this many second-pass probes per query, exclusions are prefiltered to the queries in that pass.
FEW_VISITS = 0.25

_HITS = "query_id long, target_id long, score double"
_BEST_FIRST = ["query_id", "place", "target_id", "score"]


def recommend_top_items(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's exact top `k` unseen items as (user_id, place, item_id, score)."""
    seen = drop_null_ids(ratings).select("user_id", "item_id")
    return top_k_by_dot_product(model.users, model.items, model.rank, k, seen).toDF(
        "user_id", "place", "item_id", "score"
    )


def recommend_top_users(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each item's exact top `k` users who haven't rated it, as (item_id, place, user_id, score)."""
    seen = drop_null_ids(ratings).select("item_id", "user_id")
    return top_k_by_dot_product(model.items, model.users, model.rank, k, seen).toDF(
        "item_id", "place", "user_id", "score"
    )


def find_factor_neighbours(items: DataFrame, rank: int, k: int = 10) -> DataFrame:
    """Return each item's `k` nearest neighbours by cosine similarity as (item_id, place, neighbour_id, similarity).

    Results are exact. Zero vectors have no direction and are excluded.
    """
    nonzero_items = items.withColumn("length", length("features", rank)).filter(
        F.col("length") > 0
    )
    normalized = materialize(
        nonzero_items.select(
            "item_id", scaled("features", 1 / F.col("length"), rank).alias("features")
        )
    )
    matches = top_k_by_dot_product(
        normalized, normalized, rank, k, normalized.select("item_id", "item_id")
    )
    return matches.toDF("item_id", "place", "neighbour_id", "similarity")


def top_k_by_dot_product(
    queries: DataFrame, targets: DataFrame, rank: int, k: int, excluded: DataFrame
) -> DataFrame:
    """Return each query's top `k` targets by dot product as (query_id, place, target_id, score).

    `queries` and `targets` must each have a unique id and a valid vector. `excluded` holds the
    (query id, target id) pairs to skip. Ties are broken by the smaller target id.
    """
    excluded = excluded.toDF("query_id", "target_id")
    is_zero = length("vector", rank) == 0
    targets, (queries, (n_zeros,)) = run_in_parallel(
        queries.sparkSession,
        partial(materialize, targets.toDF("target_id", "vector")),
        partial(
            materialize_measured,
            queries.toDF("query_id", "vector"),
            F.count_if(is_zero),
        ),
    )
    if n_zeros >= MANY_ZEROS:
        zero_score_matches = _match_zero_score_queries(
            queries.filter(is_zero), targets, k, excluded
        )
        return top_k_by_dot_product(
            queries.filter(~is_zero), targets, rank, k, excluded
        ).union(zero_score_matches)
    if (
        targets.groupBy(F.xxhash64("vector"))
        .count()
        .filter(F.col("count") >= MANY_COPIES)
        .isEmpty()
    ):
        return _rank_hits(_search_cells(queries, targets, rank, k, excluded), k)

    # Among duplicate vectors, only the k smallest ids can reach the top k, unless some of them are excluded.
    pruned_targets = materialize(
        top_k(targets, "vector", ["target_id"], k).drop("place")
    )
    hits = _search_cells(queries, pruned_targets, rank, k, excluded)
    fallback_hits = skew_join(
        _score_targets_after_excluded(queries, targets, rank, k, excluded),
        pruned_targets,
        "target_id",
        "left_anti",
    )
    return _rank_hits(hits.unionByName(fallback_hits), k)


def _match_zero_score_queries(
    queries: DataFrame, targets: DataFrame, k: int, excluded: DataFrame
) -> DataFrame:
    """Return the first `k` non-excluded targets by id for queries that score 0 against every target."""
    ranking = with_position(targets.select("target_id").toDF("item_id"), "item_id")
    matches = top_k_unseen(
        queries.select("query_id").toDF("user_id"),
        ranking,
        excluded.toDF(*INTERACTION_KEYS).distinct(),
        k,
    )
    return matches.select("user_id", "place", "item_id", F.lit(0.0)).toDF(*_BEST_FIRST)


def _score_targets_after_excluded(
    queries: DataFrame, targets: DataFrame, rank: int, k: int, excluded: DataFrame
) -> DataFrame:
    """Score the `k` targets after each excluded one, ordered by vector and id so that duplicates are adjacent."""
    ranking = with_position(targets.toDF("item_id", "target"), "target", "item_id")
    seen = excluded.toDF(*INTERACTION_KEYS).distinct()
    candidates = get_unseen_after_positions(
        skew_join(seen, ranking.drop("target"), "item_id"), ranking, seen, k
    )
    with_vectors = skew_join(candidates, queries.toDF("user_id", "query"), "user_id")
    return with_vectors.select(*INTERACTION_KEYS, dot("query", "target", rank)).toDF(
        "query_id", "target_id", "score"
    )


def _search_cells(
    queries: DataFrame, targets: DataFrame, rank: int, k: int, excluded: DataFrame
) -> DataFrame:
    """Return a superset of each query's top `k` by probing its home cell, then any cells that could do better."""
    cells = CellIndex.of(targets, rank)
    home_hits = _score_cells(cells.homes(queries), cells.targets, excluded, rank, k)
    if not cells.levels:
        return home_hits

    # A tile's top k hits for a query are colocated, so the threshold is computed without shuffling them.
    home_hits = materialize(home_hits)
    thresholds = home_hits.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    bounded_queries = materialize(
        queries.join(thresholds, "query_id", "left").fillna({"floor": -math.inf})
    )
    probes = cells.rivals(bounded_queries)
    if probes.count() < FEW_VISITS * bounded_queries.count():
        probes = materialize(probes)
        excluded = skew_join(
            excluded, probes.select("query_id"), "query_id", "left_semi"
        )
    return home_hits.unionByName(_score_cells(probes, cells.targets, excluded, rank, k))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, "query_id", [F.desc("score"), "target_id"], k).select(
        _BEST_FIRST
    )


def _score_cells(
    probes: DataFrame, targets: DataFrame, excluded: DataFrame, rank: int, k: int
) -> DataFrame:
    """Score each probe against its cell. Cells are salted into tiles to limit the queries and targets a task holds."""

    def count_salts(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(f"{side}_lanes")
        )

    salt_counts = materialize(
        count_salts(probes, "query").join(count_salts(targets, "target"), "cell")
    )
    excluded = skew_join(excluded, targets.select("target_id", "cell"), "target_id")
    excluded = skew_join(
        excluded, probes.select("query_id", "cell"), ["query_id", "cell"], "left_semi"
    ).distinct()
    rows = probes.unionByName(targets, allowMissingColumns=True).unionByName(
        excluded, allowMissingColumns=True
    )
    rows = skew_join(rows, salt_counts, "cell")
    for side in ("query", "target"):
        key = f"{side}_id"
        n_salts = F.col(f"{side}_lanes")
        salts = F.when(F.isnotnull(key), F.array(hash_salt(key, n_salts))).otherwise(
            F.sequence(F.lit(0), n_salts - 1)
        )
        rows = rows.withColumn(f"{side}_lane", F.explode(salts))

    tile_keys = ["cell", "query_lane", "target_lane"]
    tiles = repartition_by_keys(rows.drop("query_lanes", "target_lanes"), *tile_keys)
    return tiles.groupBy(tile_keys).applyInArrow(
        lambda table: top_k_in_tile(table, rank, k), _HITS
    )
