"""Tune the LSH hash family and banding parameters without running an exact search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure
from corater.functions.values import sql_array, total
from corater.operators import lsh
from corater.operators.audiences import Audiences
from corater.operators.pairs import (
    PAIR_KEYS,
    SIDES,
    rename_for_side,
    attach,
    filter_by_similarity,
)
from corater.operators.schemes import AffineScheme, LSHScheme, SeededScheme
from corater.operators.search_quality import fit_shared_scheme
from corater.operators.skew import skew_join, hash_salt
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.tables import create_small_table

DEFAULT_SCHEME_GRID = tuple(
    family(bands, width)
    for family in (AffineScheme, SeededScheme)
    for bands, width in ((5, 1), (5, 2), (10, 2), (20, 2), (10, 3), (20, 3), (10, 5))
)

# The pilot search must use different hashes from the schemes being evaluated, or both would miss the same pairs.
PILOT_SEED = -1

_RESULT_SCHEMA = (
    "family string, n_bands int, band_width int, n_hashes int, estimated_recall double, "
    "n_comparisons long, overcrowded boolean, cost long, meets_target boolean, chosen boolean"
)


@dataclass(frozen=True)
class _Trial:
    scheme: LSHScheme
    recall: float
    n_comparisons: int
    is_overcrowded: bool
    cost: int


def tune_search(
    ratings: DataFrame,
    measure: SimilarityMeasure,
    recall_target: float = 0.95,
    scheme_grid: Sequence[LSHScheme] = DEFAULT_SCHEME_GRID,
) -> DataFrame:
    """Return the estimated recall and cost of each scheme; `chosen` flags the cheapest that meets the target.

    Recall is estimated from the similar pairs found by a single pilot search with near-perfect recall.
    `n_comparisons` is the number of user comparisons needed to score every pair in every bucket. `cost` adds the
    number of hashes to compute. If the index would be `overcrowded`, the search enumerates pairs only in buckets
    within the size limit, and a fixed cost per interaction replaces the comparisons for the oversized buckets.
    If no scheme meets the target, the one with the highest recall is chosen.
    """
    spark = ratings.sparkSession
    index = lsh.SearchIndex.build(
        ratings, replace(SeededScheme.for_measure(measure), seed=PILOT_SEED)
    )
    pilot, paired = _sample_pilot_pairs(index, measure)

    schemes_by_family = defaultdict(list)
    for scheme in scheme_grid:
        schemes_by_family[scheme.hash_family].append(scheme)
    tasks = (
        partial(_evaluate_hash_family, index.audiences, pilot, paired, schemes)
        for schemes in schemes_by_family.values()
    )
    trials = list(chain.from_iterable(run_in_parallel(spark, *tasks)))

    best_trial = min(
        trials, key=lambda trial: (-min(trial.recall, recall_target), trial.cost)
    )
    rows = (
        (
            trial.scheme.family,
            trial.scheme.bands,
            trial.scheme.width,
            trial.scheme.n_hashes,
        )
        + (trial.recall, trial.n_comparisons, trial.is_overcrowded, trial.cost)
        + (trial.recall >= recall_target, trial is best_trial)
        for trial in trials
    )
    return create_small_table(spark, rows, _RESULT_SCHEMA)


def _sample_pilot_pairs(
    index: lsh.SearchIndex, measure: SimilarityMeasure
) -> tuple[DataFrame, Audiences]:
    """Sample similar pairs with a `weight` whose sum over any subset is an unbiased estimate of its pair count.

    Oversized buckets are salted into n random sub-buckets, and a collision in one of them counts n times.
    Dividing by the pair's number of matching bands gives a weight of exactly 1 when no bucket is oversized.

    Also returns the user sets of the sampled items. Signatures are wide, so they are joined only for those items.
    """
    members = index.members.withColumn(
        "lanes", F.ceil(F.col("bucket_size") / lsh.CROWDED_BUCKET)
    )
    members = members.withColumn(
        "lane", hash_salt(F.struct("item_id", *lsh.BUCKET), "lanes")
    )
    join_keys = [*lsh.BUCKET, "lane", "lanes"]
    a, b = (
        rename_for_side(members.select("item_id", "size", *join_keys), side, *join_keys)
        for side in SIDES
    )
    candidates = a.join(b, join_keys).filter(
        (F.col("item_a") < F.col("item_b")) & lsh.passes_size_filter(measure)
    )
    candidates = candidates.groupBy(*PAIR_KEYS, "size_a", "size_b").agg(
        F.sum("lanes").alias("n_met")
    )
    similar_pairs = materialize(
        filter_by_similarity(index.audiences.with_overlap(candidates), measure).select(
            *PAIR_KEYS, "n_met"
        )
    )
    items = similar_pairs.select(
        F.explode(F.array(*PAIR_KEYS)).alias("item_id")
    ).distinct()
    paired = replace(
        index.audiences,
        rows=materialize(
            skew_join(index.audiences.rows, items, "item_id", "left_semi")
        ),
    )
    similar_pairs = attach(
        similar_pairs, lsh.FittedAudiences(paired, index.scheme).signatures.drop("size")
    )
    weight = F.col("n_met") / lsh.count_matching_bands(index.scheme)
    return materialize(similar_pairs.select(*PAIR_KEYS, weight.alias("weight"))), paired


def _evaluate_hash_family(
    audiences: Audiences,
    pilot: DataFrame,
    paired: Audiences,
    schemes: Sequence[LSHScheme],
) -> list[_Trial]:
    """Evaluate all schemes in one hash family, reusing the signatures of the scheme with the most hashes."""
    interactions = audiences.interactions
    shared_scheme = fit_shared_scheme(interactions, schemes)
    signatures, paired_signatures = (
        lsh.FittedAudiences(user_sets, shared_scheme).signatures
        for user_sets in (audiences, paired)
    )
    hit_aggs = (
        total(F.when(lsh.is_candidate_pair(scheme), F.col("weight")))
        for scheme in schemes
    )
    total_weight, *hit_weights = (
        attach(pilot, paired_signatures.drop("size"))
        .agg(total("weight"), *hit_aggs)
        .first()
    )
    band_loads = _compute_band_loads(
        signatures, sorted({band for scheme in schemes for band in scheme.runs})
    )
    n_interactions = interactions.count()
    fixed_cost = lsh.AFFORDABLE_COMPARISONS * n_interactions

    trials = []
    for scheme, hit_weight in zip(schemes, hit_weights):
        n_comparisons, small_bucket_cost, oversized_cost = map(
            sum, zip(*(band_loads.get(band, (0, 0, 0)) for band in scheme.runs))
        )
        is_overcrowded = oversized_cost > fixed_cost
        cost = scheme.n_hashes * n_interactions + round(
            small_bucket_cost + fixed_cost if is_overcrowded else n_comparisons
        )
        trials.append(
            _Trial(
                scheme,
                hit_weight / total_weight if total_weight else 1.0,
                round(n_comparisons),
                is_overcrowded,
                cost,
            )
        )
    return trials


def _compute_band_loads(
    signatures: DataFrame, band_slices: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], list[float]]:
    """Return each band's total comparisons, comparisons in buckets within the size limit, and oversized-bucket cost."""
    keys = sql_array(
        f"xxhash64(slice(signature, {start + 1}, {length}))"
        for start, length in band_slices
    )
    entries = signatures.select("size", F.posexplode(keys).alias("run", "key"))
    # Putting the key first keeps the bytes that vary between rows contiguous, which improves shuffle compression.
    buckets = entries.groupBy("key", "run").agg(
        F.count("*").alias("bucket_size"), F.sum("size").alias("size")
    )
    n_items = F.col("bucket_size")
    size = F.col("size")
    comparisons = (n_items - 1) / 2 * size
    cost = n_items / 2 * (size + n_items * lsh.COMPARISONS_PER_PAIR)
    metrics = (
        comparisons,
        F.when(~lsh.is_crowded(), comparisons),
        F.when(lsh.is_crowded(), cost),
    )
    return {
        band_slices[i]: load
        for i, *load in buckets.groupBy("run").agg(*map(total, metrics)).collect()
    }
