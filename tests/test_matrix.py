from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corater.operators import matrix, splits
from corater.operators.numbering import with_position
from corater.plans import matrix as plans
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, read_output_files
from tests.made_up import create_interactions_df, generate_random_audiences, read_rows

RATINGS_SCHEMA = "user_id long, item_id long, rating double"


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    values_df = spark.range(5000).select(F.xxhash64("id").alias("value"))
    expected = [
        (value, position)
        for position, (value,) in enumerate(sorted(collect_rows(values_df)))
    ]
    assert_rows(with_position(values_df, "value"), expected)


def test_sets_are_chunked_in_order_across_partitions(spark, many_partitions):
    audiences = {**generate_random_audiences(seed=3), 10**6: set(range(-700, 700))}
    expected = [
        (item, start // 7, sorted(users)[start : start + 7], len(users))
        for item, users in audiences.items()
        for start in range(0, len(users), 7)
    ]
    assert_rows(
        matrix.item_sets(create_interactions_df(spark, audiences), chunk_size=7),
        expected,
    )


def test_dense_ids_map_back_to_original_rows(spark, odd_tables, tmp_path):
    id_map = {
        (kind, dense_id): source_id
        for kind, source_id, dense_id in collect_rows(
            plans.dense_id_map(spark, odd_tables, str(tmp_path))
        )
    }
    reindexed = collect_rows(
        spark.read.parquet(str(tmp_path / "ratings")).select(
            "user_id", "item_id", "arrived_at"
        )
    )
    restored = [
        (id_map["user", user], id_map["item", item], arrived_at)
        for user, item, arrived_at in reindexed
    ]
    original = [
        (*row[:2], row[4])
        for row in read_rows(odd_tables, "ratings")
        if None not in row[:2]
    ]
    assert Counter(restored) == Counter(original)


def test_exclude_holdout_drops_all_matches_or_only_zero_ratings(spark):
    train = [(0, 1, 3.0), (0, 1, 3.0), (1, 0, 4.0), (3, 3, 0.0)]
    zeroed = [(1, 1, 0.0), (1, 1, -0.0)]
    leaked = [(0, 0, 5.0)]
    ratings_df = spark.createDataFrame(
        train + zeroed + leaked + [(None, 1, 2.0), (4, 4, math.nan)], RATINGS_SCHEMA
    )
    holdout_df = spark.createDataFrame(
        [(0, 0, 5.0), (1, 1, None), (1, 1, 2.0), (9, 0, 4.0), (None, 1, 1.0)],
        RATINGS_SCHEMA,
    )
    assert_rows(splits.exclude_holdout(ratings_df, holdout_df), train)
    assert_rows(
        splits.exclude_holdout(ratings_df, holdout_df, only_zero_ratings=True),
        train + leaked,
    )


def test_random_split_is_uniform_and_writes_all_valid_rows(
    spark, medium_tables, tmp_path
):
    rows = collect_rows(plans.random_holdout_split(spark, medium_tables, str(tmp_path)))
    pair_counts = Counter(
        row[:2] for row in brute_force.valid(read_rows(medium_tables, "ratings"))
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )

    for key_fn in (lambda row: None, lambda row: row[0], lambda row: row[1]):
        sizes, test_counts = Counter(map(key_fn, rows)), Counter(
            key_fn(row) for row in rows if row[3] == "test"
        )
        assert all(
            abs(test_counts[group] - 0.2 * n) <= 2.5 * math.sqrt(n)
            for group, n in sizes.items()
            if n >= 100
        )
    for split in ("train", "test"):
        output_lines = [
            line for lines in read_output_files(tmp_path / split) for line in lines[1:]
        ]
        output_counts = Counter(
            tuple(map(int, line.split(",")[:2])) for line in output_lines
        )
        assert output_counts == {row[:2]: row[2] for row in rows if row[3] == split}


def test_split_assignment_is_independent_of_other_rows(spark):
    rows = [(user, item, 3.0) for user in range(20) for item in range(20)]

    def assign_splits(ratings, **options):
        return set(
            collect_rows(
                splits.random_holdout(
                    spark.createDataFrame(ratings, RATINGS_SCHEMA), **options
                )
            )
        )

    assert (
        assign_splits(rows[::-3] * 2)
        < assign_splits(rows)
        != assign_splits(rows, seed=1)
    )
