"""Test merging of similar listings against a sequential greedy reference implementation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import pytest

from corater.functions.measures import Jaccard
from corater.operators import audiences, exact_search, merging
from corater.plans import similarity
from tests import brute_force, made_up
from tests.comparison import assert_rows


def compute_greedy_merge_targets(
    users_by_item: Mapping[int, set[int]], min_shared: int = 5
) -> dict[int, int]:
    def is_match(a: set[int], b: set[int]) -> bool:
        return len(a & b) >= min_shared and brute_force.jaccard(a, b) >= 0.5

    survivors, targets = [], {}
    for item in sorted(
        users_by_item, key=lambda item: (-len(users_by_item[item]), item)
    ):
        targets[item] = next(
            (
                other
                for other in survivors
                if is_match(users_by_item[item], users_by_item[other])
            ),
            item,
        )
        if targets[item] == item:
            survivors.append(item)
    return targets


def test_merge_job_overwrites_both_tables_after_interrupted_run(
    spark, odd_tables, tmp_path
):
    # Simulate partial output from a run interrupted mid-write; the file content is a placeholder.
    for name in ("survivors", "merged_ratings"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-00000.parquet").write_text("cut off")
        (tmp_path / f".{name}.corater").touch()
    ratings = made_up.read_rows(odd_tables, "ratings")
    users_by_item = brute_force.group_users_by_item(ratings)
    targets = compute_greedy_merge_targets(users_by_item)
    listing_counts = defaultdict(int)
    for item, users in users_by_item.items():
        for user in users:
            listing_counts[user, targets[item]] += 1
    remapped_ratings = [
        (user, targets.get(item), *rest) for user, item, *rest in ratings
    ]
    latest_ratings = {row[:2]: row[2] for row in brute_force.latest(remapped_ratings)}

    merged_df = similarity.merge_similar_items(spark, odd_tables, str(tmp_path))
    assert_rows(
        merged_df,
        [
            (*key, count, latest_ratings.get(key))
            for key, count in listing_counts.items()
        ],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "survivors")), targets.items())
    assert max(listing_counts.values()) > 1 and len(latest_ratings) < len(
        listing_counts
    )


@pytest.mark.parametrize(("length", "in_one_range"), [(600, True), (12, False)])
def test_merge_keeps_every_third_item_in_similarity_chain(
    spark, configure, length, in_one_range
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(in_one_range),
            "spark.sql.shuffle.partitions": "2",
        }
    )
    chain_df = made_up.create_interactions_df(
        spark, {item: range(item, item + 8) for item in range(length)}
    )
    assert_rows(
        merging.build_survivor_map(chain_df, Jaccard()),
        [(item, item - item % 3) for item in range(length)],
    )


def test_duplicates_merge_with_representative_unless_below_min_shared_users(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_search, "FEW_COPIES", 0)
    monkeypatch.setattr(audiences, "PART_SIZE", 16)
    users_by_item = made_up.generate_random_audiences(seed=3, n_items=80) | {
        9001: {1, 2},
        9002: {1, 2},
    }
    interactions_df = made_up.create_interactions_df(
        spark, users_by_item | {9001: [1, 2] * 20, 9002: [1, 2] * 20}
    )
    assert_rows(
        merging.build_survivor_map(interactions_df, Jaccard()),
        compute_greedy_merge_targets(users_by_item).items(),
    )
