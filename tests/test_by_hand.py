"""Test named queries against hand-computed results on a small dataset.

    rating  user 1   user 2   user 3   user 4      vector
    item 9     4        2        .        .        (1, 0)
    item 10    5        3        1        .        (0, 2)
    item 11    .        .        3        3        none

Users 1 and 2 have factor vectors (3, 1) and (1, 2). Items 9 and 10 are the only similar pair under either similarity measure.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest

from corater.plans import hashing, matrix, pairs, prediction, recommendation, similarity
from tests.comparison import assert_rows, collect_rows
from tests.made_up import write_tables

RATINGS = [
    (1, 9, 4.0),
    (2, 9, 2.0),
    (1, 10, 5.0),
    (2, 10, 3.0),
    (3, 10, 1.0),
    (3, 11, 3.0),
    (4, 11, 3.0),
]
HOLDOUT = [(1, 9, 1.0), (1, 10, 5.0), (3, 9, 2.0), (4, 77, 2.0), (88, 77, None)]


def write_rating_tables(data_dir, ratings, holdout):
    def pad_vectors(vectors):
        return [(key, [*vector, *[0.0] * 8]) for key, vector in vectors.items()]

    timestamp = datetime(2024, 1, 1, tzinfo=timezone.utc)
    tables = {
        "ratings": [(*row, timestamp, timestamp) for row in [*ratings, (None, 9, 5.0)]],
        "holdout_ratings": holdout,
        "user_factors": pad_vectors({1: (3.0, 1.0), 2: (1.0, 2.0)}),
        "item_factors": pad_vectors({9: (1.0, 0.0), 10: (0.0, 2.0)}),
    }
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_rating_tables(tmp_path_factory.mktemp("by-hand"), RATINGS, HOLDOUT)


def test_matrix_profile(spark, store):
    assert_rows(matrix.matrix_profile(spark, store), [(4, 3, 7, 7 / 12, 3, 2, 3)])


def test_binary_vectors(spark, store):
    nonzero_indices = {9: (0, 1), 10: (0, 1, 2), 11: (2, 3)}
    expected = [
        (item, index, 4, math.sqrt(len(indices)))
        for item, indices in nonzero_indices.items()
        for index in indices
    ]
    assert_rows(matrix.binary_vectors(spark, store), expected)


def test_holdout_leakage_audit(spark, store):
    # User 1 has no ratings outside the holdout set, so counts as an unknown user.
    expected = [
        (True, False, True, 2, 2, 2, 0),
        (False, True, True, 1, 1, 0, 0),
        (False, True, False, 1, 1, 0, 0),
        (False, False, False, 1, 1, 0, 0),
    ]
    assert_rows(matrix.holdout_leakage_audit(spark, store), expected)


def test_hash_collision_audit(spark, store):
    # Modulo 4, an odd multiplier has no collisions, twice an odd one yields two distinct hashes, and a multiple of 4 yields one.
    stats_by_remainder = {0: (1, 4, 6), 1: (4, 1, 0), 2: (2, 2, 2), 3: (4, 1, 0)}
    expected = [
        (0, 4, 1, 0),
        *(
            (hash_index, *stats_by_remainder[hash_index % 4])
            for hash_index in range(1, 51)
        ),
    ]
    assert_rows(hashing.hash_collision_audit(spark, store), expected)


def test_lsh_band_load(spark, store):
    # User 3 makes every MinHash value except the first 0 for items 10 and 11. Item 9 has 0 at even indices, including the last.
    loads = [(0, 0, 0, 0), *[(1, 2, 2, 1)] * 9, (1, 3, 3, 3)]
    expected = [
        (capped, band, *load)
        for capped in (False, True)
        for band, load in enumerate(loads)
    ]
    assert_rows(hashing.lsh_band_load(spark, store), expected)


def test_ranking_quality(spark, store):
    # For user 1, the model predicts 3 for item 9 and 2 for item 10, but the holdout ratings are 1 and 5.
    dcg = 1 + 5 / math.log2(3)
    ideal_dcg = 5 + 1 / math.log2(3)
    assert_rows(
        prediction.ranking_quality(spark, store), [(1, 2, dcg, dcg / ideal_dcg)]
    )


def test_error_by_support(spark, tmp_path):
    # Eight extra users bring item 9's support to ten. User 2 has no training ratings here.
    ratings = [
        (1, 9, 4.0),
        (3, 9, 4.0),
        (1, 10, 5.0),
        *((user, 9, 3.0) for user in range(20, 28)),
    ]
    errors = prediction.error_by_support(
        spark,
        write_rating_tables(tmp_path, ratings, [*HOLDOUT, (1, 10, 1.0), (2, 10, 4.5)]),
    )
    assert_rows(
        errors, [(1, 2, 1, 2.0, 2.0), (1, 1, 2, 2.0, math.sqrt(5)), (0, 1, 1, 0.5, 0.5)]
    )


def test_predict_with_fallback(spark, store):
    expected = [
        (1, 9, "model", 3.0),
        (1, 10, "model", 2.0),
        (3, 9, "item_mean", 2.0),
        (4, 77, "user_mean", 3.0),
        (88, 77, "global_mean", 12 / 5),
    ]
    assert_rows(prediction.predict_with_fallback(spark, store), expected)


def test_cold_item_vectors(spark, tmp_path):
    # Only user 1 rated item 12, so its cosine similarity is 1/sqrt(2) with item 9 and 1/sqrt(3) with item 10.
    cosine_9 = 1 / math.sqrt(2)
    cosine_10 = 1 / math.sqrt(3)
    expected_vector = [
        cosine_9 / (cosine_9 + cosine_10),
        2 * cosine_10 / (cosine_9 + cosine_10),
        *[0.0] * 8,
    ]
    imputed_vectors = recommendation.cold_item_vectors(
        spark, write_rating_tables(tmp_path, [*RATINGS, (1, 12, 3.0)], HOLDOUT)
    )
    assert_rows(
        imputed_vectors,
        [(12, dim, value, 2) for dim, value in enumerate(expected_vector)],
    )


def test_pair_rating_agreement(spark, store):
    expected = (
        9,
        10,
        2,
        2 / math.sqrt(6),
        (4 * 5 + 2 * 3) / math.sqrt((16 + 4) * (25 + 9 + 1)),
        1.0,
    )
    assert_rows(similarity.pair_rating_agreement(spark, store), [expected])


def test_recommend_from_similar_items(spark, store):
    assert_rows(
        recommendation.recommend_from_similar_items(spark, store),
        [(3, 1, 9, 2 / 3, 10)],
    )


def test_compare_recommenders(spark, store):
    # Excluding the holdout set, items 9, 10 and 11 have one, two and two users. With k=1, popularity recommends
    # items 11, 9 and 10 to users 2, 3 and 4. Item similarity recommends item 9 to user 3, and the model recommends it to user 1.
    # The holdout set contains item 9 for both of those users.
    expected = [
        ("popularity", 3, 3, 5 / 3, 1, 5, 0.2),
        ("similar_items", 1, 1, 1.0, 1, 5, 0.2),
        ("stored_model", 1, 1, 1.0, 1, 5, 0.2),
    ]
    assert_rows(recommendation.compare_recommenders(spark, store, k=1), expected)


@pytest.mark.parametrize("query", [pairs.sort_pairs, prediction.sort_predictions])
def test_sort_queries_order_ids_numerically(spark, medium_tables, query):
    ids = [row[:2] for row in collect_rows(query(spark, medium_tables))]
    assert len(ids) > 100 and ids == sorted(ids)
