from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard
from corater.operators import copies, exact_search, nearest, skew
from corater.operators.exact_search import find_exact_similar_items
from corater.operators.links import union_signed_terms
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.made_up import create_interactions_df, generate_random_audiences


@pytest.fixture(autouse=True)
def everything_is_hot(monkeypatch):
    """Lower the key-splitting thresholds so that small tables exercise the hot-key code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 8)
    monkeypatch.setattr(copies, "PIECE_SIZE", 2)
    monkeypatch.setattr(exact_search, "FEW_COPIES", 0)
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", 4)
    monkeypatch.setattr(nearest, "USERS_PER_LANE", 10)


@pytest.mark.parametrize(
    ("counts", "jaccard", "cosine"),
    [
        ((1, 1, 2), True, True),
        ((1, 2, 2), False, True),
        ((3, 6, 6), False, True),
        ((1, 1, 4), False, True),
        ((1, 1, 5), False, False),
        ((10**10, 2 * 10**10 - 1, 2 * 10**10 + 1), False, True),
        ((10**10, 2 * 10**10, 2 * 10**10 + 1), False, False),
    ],
)
def test_threshold_is_inclusive_and_exact(spark, counts, jaccard, cosine):
    counts_df = spark.createDataFrame(
        [counts], "n_shared long, size_a long, size_b long"
    )
    assert collect_rows(counts_df.select(Jaccard().is_met(), Cosine().is_met())) == [
        (jaccard, cosine)
    ]


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01])
def test_rejects_out_of_range_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        Jaccard(threshold)


@pytest.mark.parametrize(
    "measure",
    [Jaccard(0.2), Jaccard(0.5), Jaccard(0.9), Cosine(0.3), Cosine(0.5), Cosine(1)],
    ids=str,
)
def test_finds_all_similar_pairs(spark, measure):
    audiences = generate_random_audiences(seed=int(measure.threshold * 10), n_items=300)
    pairs_df = find_exact_similar_items(
        create_interactions_df(spark, audiences), measure
    )
    assert_rows(pairs_df, brute_force.find_similar_pairs(audiences, measure))


@pytest.mark.parametrize("measure", [Jaccard(), Cosine()], ids=str)
def test_finds_pairs_sharing_only_most_active_users(spark, measure):
    # User u appears in more audiences than user u + 1; the remaining users are unique to each audience.
    sizes = [
        (shared, unique)
        for shared in range(1, 25)
        for unique in {0, shared // 2, shared, shared + 1, 3 * shared}
    ]
    audiences = {
        item: {*range(shared), *range(1000 * item, 1000 * item + unique)}
        for item, (shared, unique) in enumerate(sizes, 1)
    }
    pairs_df = find_exact_similar_items(
        create_interactions_df(spark, audiences), measure
    )
    assert_rows(pairs_df, brute_force.find_similar_pairs(audiences, measure))


@pytest.mark.parametrize(
    ("within_focus", "items_in_focus"), [(True, {1, 2}), (False, {1})]
)
def test_filters_pairs_by_focus_items(spark, within_focus, items_in_focus):
    audiences = generate_random_audiences(seed=11)
    focus_ids = set(list(audiences)[::3])
    focus_df = spark.createDataFrame([(item,) for item in focus_ids], "item_id long")
    pairs_df = find_exact_similar_items(
        create_interactions_df(spark, audiences), Cosine(), focus_df, within_focus
    )
    expected = brute_force.find_similar_pairs(audiences, Cosine())
    assert_rows(
        pairs_df,
        [pair for pair in expected if len(focus_ids & set(pair[:2])) in items_in_focus],
    )


@pytest.mark.parametrize(
    ("measure", "part_size"), [(Cosine(0.3), 32), (Jaccard(), 16)], ids=str
)
def test_signed_terms_count_every_similar_pair_once(
    spark, monkeypatch, measure, part_size
):
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", part_size)
    monkeypatch.setattr(exact_search, "FEW_BUSY_PAIRS", 0)
    audiences = generate_random_audiences(seed=6, n_items=200)
    terms = exact_search.find_link_terms(
        create_interactions_df(spark, audiences), measure
    )
    rows = collect_rows(
        union_signed_terms(terms, lambda links: links.pairs("n_shared"))
    )

    net_counts = Counter()
    for *pair, sign in rows:
        net_counts[tuple(pair)] += sign
    assert {row[-1] for row in rows} == {1, -1}
    assert net_counts == Counter(
        pair[:3] for pair in brute_force.find_similar_pairs(audiences, measure)
    )


@pytest.mark.parametrize(
    ("seed", "n_users", "k", "part_size"),
    [(1, 120, 10, 4), (2, 2000, 3, 4), (3, 46, 1, 4), (4, 120, 5, 1024)],
)
def test_top_similar_items_match_brute_force(
    spark, configure, monkeypatch, seed, n_users, k, part_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    monkeypatch.setattr("corater.operators.audiences.PART_SIZE", part_size)
    audiences = generate_random_audiences(seed, n_items=300, n_users=n_users)
    audiences |= {10**6 + i: {5, 6, 7, 8} for i in range(30)}
    top_items_df = nearest.top_similar_items(
        create_interactions_df(spark, audiences), k
    )
    assert_rows(top_items_df, brute_force.find_top_similar(audiences, k))


def test_fingerprint_collisions_do_not_produce_false_duplicates(spark, monkeypatch):
    original_fn = copies.fingerprint
    colliding_cols = [F.min(F.lit(0)).alias(name) for name in copies.FINGERPRINT]
    monkeypatch.setattr(
        copies,
        "fingerprint",
        lambda salt: original_fn(salt=salt) if salt else colliding_cols,
    )
    interactions_df = create_interactions_df(spark, {1: {1, 4}, 2: {2, 3}, 3: {2, 3}})
    assert_rows(
        copies.find_identical_audiences(interactions_df), [(2, 2, 2, 2), (3, 2, 2, 2)]
    )
