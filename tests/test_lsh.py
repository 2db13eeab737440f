from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard
from corater.operators import exact_search, lsh, search_cost, sketches, skew, tuning
from corater.operators.schemes import (
    COSINE_SCHEME,
    JACCARD_SCHEME,
    AffineScheme,
    SeededScheme,
)
from corater.plans import hashing, inputs, pairs_sql, similarity, similarity_sql
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.made_up import (
    WORKED_EXAMPLE,
    create_interactions_df,
    generate_random_audiences,
)


def test_minhash_signatures_match_worked_example(spark):
    interactions_df = create_interactions_df(spark, WORKED_EXAMPLE)
    signatures = dict(
        collect_rows(
            lsh.minhash_signatures(
                interactions_df, JACCARD_SCHEME.fitted(interactions_df)
            )
        )
    )
    assert [
        (signatures[item][:5], signatures[item][30], signatures[item][50])
        for item in (2, 4, 8)
    ] == [
        ([0, 1, 0, 1, 0], 0, 0),
        ([4, 5, 2, 2, 0], 4, 2),
        ([2, 3, 6, 1, 4], 2, 6),
    ]


def test_affine_scheme_requires_modulus():
    with pytest.raises(ValueError, match="modulus"):
        JACCARD_SCHEME.hashes()


@pytest.mark.parametrize(
    ("measure", "scheme", "crowded_above"),
    [
        (Jaccard(), JACCARD_SCHEME, 1000),
        (Jaccard(), replace(JACCARD_SCHEME, cap=9), 4),
        (Cosine(), COSINE_SCHEME, 6),
        (Cosine(), COSINE_SCHEME, 1),
    ],
    ids=["roomy", "capped", "mixed", "all crowded"],
)
def test_skewed_buckets_do_not_change_results(
    spark, monkeypatch, measure, scheme, crowded_above
):
    monkeypatch.setattr(lsh, "CROWDED_BUCKET", crowded_above)
    monkeypatch.setattr(lsh, "AFFORDABLE_COMPARISONS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 4)
    audiences = generate_random_audiences(seed=5, n_users=301)
    candidates = brute_force.find_affine_candidates(
        audiences, scheme.width, scheme.cap or math.inf
    )
    true_pairs = brute_force.find_similar_pairs(audiences, measure)
    expected = [(a, b, score) for a, b, _, score in true_pairs if (a, b) in candidates]
    assert len(expected) < len(true_pairs)

    interactions_df = create_interactions_df(spark, audiences)
    assert_rows(lsh.similar_items(interactions_df, measure, scheme), expected)
    signatures_df = lsh.minhash_signatures(
        interactions_df, scheme.fitted(interactions_df)
    )
    assert search_cost.count_candidates(signatures_df, scheme) == len(candidates)


@pytest.mark.parametrize(
    "measure", [Jaccard(0.3), Jaccard(), Jaccard(1), Cosine(), Cosine(0.8)], ids=str
)
def test_default_schemes_use_fewest_bands_for_target_false_negative_rate(measure):
    scheme = SeededScheme.for_measure(measure)
    assert scheme.miss_chance(measure.min_jaccard) <= 0.001
    if scheme.bands > scheme.min_bands:
        assert (
            replace(scheme, bands=scheme.bands - 1).miss_chance(measure.min_jaccard)
            > 0.001
        )


@pytest.mark.parametrize(
    ("measure", "larger"), [(Jaccard(), 6), (Cosine(), 12)], ids=str
)
def test_recall_stays_high_for_pairs_exactly_at_threshold(spark, measure, larger):
    sizes = list(enumerate((3, larger)))
    audiences = {
        2 * n + offset: set(range(20 * n, 20 * n + size))
        for n in range(1000)
        for offset, size in sizes
    }
    assert (
        lsh.similar_items(create_interactions_df(spark, audiences), measure).count()
        >= 990
    )


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (similarity.jaccard_pairs_high_recall, similarity_sql.EXACT_JACCARD_PAIRS),
        (similarity.cosine_pairs_high_recall, similarity_sql.EXACT_COSINE_PAIRS),
    ],
    ids=["jaccard", "cosine"],
)
def test_high_recall_searches_meet_recall_target_without_false_positives(
    spark, medium_tables, query, exact
):
    true_pairs = {
        (a, b, score) for a, b, _, score in collect_rows(run_sql(exact, medium_tables))
    }
    found_pairs = collect_rows(query(spark, medium_tables))
    assert (
        {pair for pair in true_pairs if pair[2] == 1} <= set(found_pairs) <= true_pairs
    )
    assert len(found_pairs) == len(set(found_pairs)) >= 0.99 * len(true_pairs)


def test_sketches_estimate_jaccard_for_known_pairs(spark, medium_tables, tmp_path):
    exact_scores = {
        (a, b): score
        for a, b, score in collect_rows(
            run_sql(pairs_sql.JACCARD_SCORES, medium_tables)
        )
    }
    estimates = collect_rows(
        hashing.sketch_similarity_estimates(spark, medium_tables, str(tmp_path))
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        pair for pair, score in exact_scores.items() if score is not None
    )
    assert max(abs(estimate - exact_scores[a, b]) for a, b, estimate in estimates) < 0.1
    assert (
        spark.read.parquet(str(tmp_path / "sketches"))
        .agg(F.max(F.size("sketch")))
        .first()[0]
        == 256
    )


def test_sketches_estimate_jaccard_for_large_audiences(spark):
    audiences = {
        item: set(range(150 * item, 150 * item + 3000)) for item in range(1, 22)
    } | {0: set(range(150, 3150))}
    pairs_df = spark.createDataFrame(
        [(0, item) for item in range(1, 22)], "item_a long, item_b long"
    )
    sketches_df = sketches.build_item_sketches(create_interactions_df(spark, audiences))
    estimates = {
        item: estimate
        for _, item, estimate in collect_rows(
            sketches.estimate_jaccard(pairs_df, sketches_df)
        )
    }
    assert (estimates[1], estimates[21]) == (1, 0)
    exact_scores = {
        item: brute_force.jaccard(audiences[0], audiences[item])
        for item in range(1, 22)
    }
    assert estimates == pytest.approx(exact_scores, abs=0.1)


def test_tuning_selects_lowest_cost_scheme_meeting_recall_target(spark, medium_tables):
    rows = hashing.tune_search_settings(spark, medium_tables).collect()
    (chosen,) = (row for row in rows if row.chosen)
    assert chosen.cost == min(row.cost for row in rows if row.meets_target)

    scheme_cls = {"affine": AffineScheme, "seeded": SeededScheme}[chosen.family]
    scheme = scheme_cls(chosen.n_bands, chosen.band_width)
    pairs_df = lsh.similar_items(
        inputs.interactions(spark, medium_tables), Jaccard(), scheme
    )
    recall = (
        pairs_df.count()
        / run_sql(similarity_sql.EXACT_JACCARD_PAIRS, medium_tables).num_rows
    )
    assert recall >= 0.95 and recall == pytest.approx(
        chosen.estimated_recall, abs=0.005
    )


def test_tuning_derives_costs_from_buckets_without_exact_search(spark, monkeypatch):
    monkeypatch.setattr(
        exact_search,
        "_Search",
        Mock(side_effect=AssertionError("an exact search was started")),
    )
    # Users 0 and 1 interact with every item, so the two thirds of items with only one other user are all similar.
    audiences = {
        item: {0, 1, *range(9 * item + 2, 9 * item + (3 if item % 3 else 9))}
        for item in range(600)
    }
    interactions_df = create_interactions_df(spark, audiences)
    schemes = [SeededScheme(5, 1), SeededScheme(12, 2), SeededScheme(3, 9)]
    rows = tuning.tune_search(interactions_df, Jaccard(), 0.9, schemes).collect()
    assert lsh.SearchIndex.build(
        interactions_df, SeededScheme.for_measure(Jaccard())
    ).is_overcrowded

    true_pairs = brute_force.find_similar_pairs(audiences, Jaccard())
    n_interactions = interactions_df.count()
    costs = {}
    for scheme, row in zip(schemes, rows):
        buckets, bands_by_item = defaultdict(list), {}
        for item, signature in collect_rows(
            lsh.minhash_signatures(interactions_df, scheme)
        ):
            bands_by_item[item] = {
                (start, *signature[start : start + length])
                for start, length in scheme.runs
            }
            for band in bands_by_item[item]:
                buckets[band].append(len(audiences[item]))
        bucket_costs = [
            (len(sizes), (len(sizes) - 1) * sum(sizes) / 2)
            for sizes in buckets.values()
        ]
        pairwise_cost = round(
            sum(
                cost
                for size, cost in bucket_costs
                if size <= lsh.CROWDED_BUCKET or not row.overcrowded
            )
        )
        recall = sum(
            bool(bands_by_item[a] & bands_by_item[b]) for a, b, *_ in true_pairs
        ) / len(true_pairs)

        assert (
            row.overcrowded
            == lsh.SearchIndex.build(interactions_df, scheme).is_overcrowded
        )
        assert row.n_comparisons == round(sum(cost for _, cost in bucket_costs))
        assert (
            row.cost
            == pairwise_cost
            + (scheme.n_hashes + lsh.AFFORDABLE_COMPARISONS * row.overcrowded)
            * n_interactions
        )
        assert row.estimated_recall == pytest.approx(recall, abs=0.02)
        costs[row] = (recall < 0.9, row.cost)
    assert min(costs, key=costs.get).chosen and {row.overcrowded for row in rows} == {
        True,
        False,
    }


def test_tuning_falls_back_to_highest_recall(spark):
    interactions_df = create_interactions_df(spark, generate_random_audiences(seed=8))
    rows = tuning.tune_search(
        interactions_df, Jaccard(), 1.0, [SeededScheme(1, 8), SeededScheme(2, 3)]
    ).collect()
    assert [(row.meets_target, row.chosen) for row in rows] == [
        (False, False),
        (False, True),
    ]


def test_stored_signatures_and_indexes_include_modulus(spark, odd_tables, tmp_path):
    hashing.minhash_signatures(spark, odd_tables, str(tmp_path))
    hashing.lsh_band_index(spark, odd_tables, str(tmp_path))
    for name in ("signatures", "band_index"):
        assert_rows(
            spark.read.parquet(str(tmp_path / name)).select("modulus").distinct(),
            [(50,)],
        )
