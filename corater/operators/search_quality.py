"""Precision and recall of similarity searches against the exact pairs or a curated ground truth.

Pairs are counted from links rather than enumerated, so duplicate items and highly active users add no work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard, SimilarityMeasure
from corater.functions.values import explode_rows, count_unordered_pairs, total
from corater.operators import lsh
from corater.operators.exact_search import OrderedAudiences, find_link_terms
from corater.operators.links import (
    Links,
    count_pairs,
    pairs_per_link,
    union_signed_terms,
)
from corater.operators.pairs import (
    PAIR_KEYS,
    rename_for_side,
    attach,
    deduplicate_pairs,
    filter_by_similarity,
    order_pair_ids_numerically,
    with_precision_recall,
)
from corater.operators.schemes import LSHScheme
from corater.operators.search_cost import count_candidates
from corater.operators.skew import auto_salted_join, skew_join
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.tables import create_small_table

_COUNTS = ("n_true", "n_found")


def fit_shared_scheme(
    interactions: DataFrame, schemes: Sequence[LSHScheme]
) -> LSHScheme:
    """Fit a scheme whose signatures are long enough for all `schemes`, which may differ only in their banding."""
    if len({scheme.hash_family for scheme in schemes}) != 1:
        raise ValueError("The schemes must share one family of hashes.")
    return max(schemes, key=lambda scheme: scheme.n_hashes).fitted(interactions)


def shared_signatures(
    interactions: DataFrame, schemes: Sequence[LSHScheme], *more: Column
) -> DataFrame:
    """Compute and materialize MinHash signatures using the scheme from `fit_shared_scheme`."""
    return materialize(
        lsh.minhash_signatures(
            interactions, fit_shared_scheme(interactions, schemes), *more
        )
    )


def sweep_band_widths(
    ratings: DataFrame, measure: SimilarityMeasure, schemes: Sequence[LSHScheme]
) -> DataFrame:
    """Return (band_width, n_candidates, n_true, n_found, recall) for schemes that differ only in their banding."""
    terms, signatures = _build_terms_and_signatures(ratings, measure, schemes)
    class_terms = [term for term in terms if term.by_class]

    # Signatures are wide, so join them to the explicit links once for all schemes.
    explicit_links = attach(
        union_signed_terms(
            [term for term in terms if not term.by_class], lambda links: links.rows
        ),
        signatures,
    )
    n_pairs = F.col("sign") * pairs_per_link()
    hit_aggs = (
        total(F.when(lsh.is_candidate_pair(scheme), n_pairs)) for scheme in schemes
    )
    n_explicit, *hit_counts = explicit_links.agg(total(n_pairs), *hit_aggs).first()

    def compute_metrics(scheme: LSHScheme, n_hits: int) -> tuple[int, ...]:
        n_true = n_found = 0
        if class_terms:
            n_true, n_found = (
                _with_pair_counts(class_terms, signatures, scheme)
                .agg(*map(total, _COUNTS))
                .first()
            )
        return (
            scheme.width,
            count_candidates(signatures, scheme),
            n_explicit + n_true,
            n_hits + n_found,
        )

    rows = run_in_parallel(
        ratings.sparkSession,
        *(partial(compute_metrics, *args) for args in zip(schemes, hit_counts)),
    )
    sweep = create_small_table(
        ratings.sparkSession,
        rows,
        "band_width int, n_candidates long, n_true long, n_found long",
    )
    return sweep.withColumn("recall", F.try_divide("n_found", "n_true"))


def compute_recall_by_similarity(
    ratings: DataFrame, measure: SimilarityMeasure, scheme: LSHScheme
) -> DataFrame:
    """Return (tenth, n_true, n_found, recall) per similarity bin of width 0.1, from the measure's threshold up."""
    similarity_bin = sum(
        replace(measure, threshold=tenth / 10).is_met().cast("int")
        for tenth in range(1, 11)
    )
    binned = _with_pair_counts(
        *_build_terms_and_signatures(ratings, measure, [scheme]), scheme
    ).withColumn("reached", similarity_bin)
    rows = (
        {"tenth": tenth}
        | {
            name: total(F.when(binned.reached == tenth, binned[name]))
            for name in _COUNTS
        }
        for tenth in range(int(measure.threshold * 10), 11)
    )
    return binned.agg(explode_rows(rows)).withColumn(
        "recall", F.try_divide("n_found", "n_true")
    )


def evaluate_search(
    ratings: DataFrame,
    ground_truth: DataFrame,
    measure: SimilarityMeasure,
    scheme: LSHScheme,
) -> DataFrame:
    """Return one row with n_found, n_truth, n_matched, precision and recall for a banded LSH search."""
    index = lsh.SearchIndex.build(ratings, scheme)
    if index.is_overcrowded:
        signatures = index.signatures.drop("size")
        verified_pairs = filter_by_similarity(
            index.audiences.measure(deduplicate_pairs(ground_truth)), measure
        )
        n_matched = (
            attach(verified_pairs, signatures)
            .filter(lsh.is_candidate_pair(index.scheme))
            .count()
        )
        links = _with_pair_counts(
            _materialize_terms(find_link_terms(index.audiences.interactions, measure)),
            signatures,
            index.scheme,
        )
        counts = links.agg(
            total("n_found").alias("n_found"),
            F.lit(n_matched).cast("long").alias("n_matched"),
        )
    else:
        links = index.links(measure).with_known_counts(ground_truth)
        counts = links.agg(
            count_pairs().alias("n_found"), total("n_known").alias("n_matched")
        )
    return with_precision_recall(
        counts.select("n_found", _count_truth_pairs(ground_truth), "n_matched")
    )


def threshold_sweep(
    ratings: DataFrame, ground_truth: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return (metric, threshold_pct, n_found, n_matched, precision, recall) for exact Jaccard and cosine searches.

    Jaccard similarity never exceeds cosine, so one cosine search at the lowest threshold finds every pair.
    """

    def count_by_size_and_overlap(links: Links) -> DataFrame:
        """Aggregate links with equal sizes and overlap, since they pass the same thresholds."""
        grouped = links.with_known_counts(ground_truth).groupBy(
            "size_a", "size_b", "n_shared"
        )
        return grouped.agg(
            count_pairs().alias("n_pairs"), F.sum("n_known").alias("n_known")
        )

    counts = union_signed_terms(
        find_link_terms(ratings, Cosine(min(threshold_pcts) / 100)),
        count_by_size_and_overlap,
    )
    settings = [
        (measure_cls(pct / 100), pct)
        for measure_cls in (Jaccard, Cosine)
        for pct in threshold_pcts
    ]
    rows = (
        {
            "metric": measure.name,
            "threshold_pct": pct,
            "n_found": total(
                F.when(measure.is_met(), F.col("sign") * F.col("n_pairs"))
            ),
            "n_matched": total(
                F.when(measure.is_met(), F.col("sign") * F.col("n_known"))
            ),
        }
        for measure, pct in settings
    )
    return with_precision_recall(
        counts.agg(explode_rows(rows)).select("*", _count_truth_pairs(ground_truth))
    ).drop("n_truth")


def _build_terms_and_signatures(
    ratings: DataFrame, measure: SimilarityMeasure, schemes: Sequence[LSHScheme]
) -> tuple[list[Links], DataFrame]:
    terms = find_link_terms(OrderedAudiences.of(ratings, measure), measure)
    build_signatures = partial(shared_signatures, terms[0].interactions, schemes)
    return tuple(
        run_in_parallel(
            ratings.sparkSession, partial(_materialize_terms, terms), build_signatures
        )
    )


def _materialize_terms(terms: Sequence[Links]) -> list[Links]:
    return [replace(term, rows=materialize(term.rows)) for term in terms]


def _with_pair_counts(
    terms: Sequence[Links], signatures: DataFrame, scheme: LSHScheme
) -> DataFrame:
    """Return each link's sizes and overlap, with signed counts of its pairs (`n_true`) and candidates (`n_found`)."""

    def count_link_pairs(links: Links) -> DataFrame:
        if links.by_class:
            rows = order_pair_ids_numerically(links.rows).join(
                _count_candidates_by_class(links, signatures, scheme), PAIR_KEYS, "left"
            )
        else:
            rows = attach(links.rows, signatures).withColumn(
                "n", F.when(lsh.is_candidate_pair(scheme), pairs_per_link())
            )
        return rows.select(
            "size_a",
            "size_b",
            "n_shared",
            pairs_per_link().alias("n_true"),
            F.col("n").alias("n_found"),
        )

    return union_signed_terms(terms, count_link_pairs).withColumns(
        {name: F.col("sign") * F.col(name) for name in _COUNTS}
    )


def _count_candidates_by_class(
    links: Links, signatures: DataFrame, scheme: LSHScheme
) -> DataFrame:
    """Count candidate item pairs between linked classes as (item_a, item_b, n), smaller representative id first.

    Items in a class are grouped by their set of skewed buckets (`crowd`). Pairs that qualify through those buckets
    alone are counted by multiplying group sizes, and only pairs that share a non-skewed bucket are enumerated.
    """
    linked_classes = links.neighbours().select("leader_id").distinct()
    index = lsh.find_bucket_members(
        skew_join(
            links.copies.with_leader(signatures),
            linked_classes,
            "leader_id",
            "left_semi",
        ),
        scheme,
    )
    index = materialize(index)
    buckets = F.sort_array(F.collect_list(F.xxhash64(*lsh.BUCKET))).alias("crowd")
    members = materialize(
        index.filter(lsh.is_crowded()).groupBy("item_id", "leader_id").agg(buckets)
    )
    groups = materialize(
        members.groupBy("leader_id", "crowd").count().toDF("item_id", "crowd", "n")
    )
    n_skewed = F.coalesce(
        F.array_size(F.array_intersect("crowd_a", "crowd_b")), F.lit(0)
    )

    with_group_a = materialize(
        auto_salted_join(
            order_pair_ids_numerically(links.rows.select(PAIR_KEYS)),
            rename_for_side(groups, "a"),
            "item_a",
            "item_b",
        )
    )
    group_pairs = auto_salted_join(
        with_group_a, rename_for_side(groups, "b"), "item_b", "crowd_a"
    ).filter("item_a < item_b OR crowd_a <= crowd_b")
    n_pairs = F.when(
        F.expr("item_a = item_b AND crowd_a = crowd_b"),
        count_unordered_pairs(F.col("n_a")),
    )
    skewed_counts = group_pairs.filter(n_skewed >= scheme.min_bands).select(
        *PAIR_KEYS, n_pairs.otherwise(F.expr("n_a * n_b"))
    )

    item_pairs = attach(
        lsh.generate_bucket_pairs(index.filter(~lsh.is_crowded())),
        members.drop("leader_id"),
        "left",
    )
    item_pairs = item_pairs.filter(
        (n_skewed < scheme.min_bands)
        & (n_skewed + F.col("n_bands") >= scheme.min_bands)
    )
    item_pairs = order_pair_ids_numerically(
        item_pairs.select("leader_a", "leader_b", F.lit(1).cast("long")).toDF(
            *PAIR_KEYS, "n"
        )
    )
    return item_pairs.union(skewed_counts).groupBy(PAIR_KEYS).agg(F.sum("n").alias("n"))


def _count_truth_pairs(ground_truth: DataFrame) -> Column:
    return deduplicate_pairs(ground_truth).agg(F.count("*")).scalar().alias("n_truth")
