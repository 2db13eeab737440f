"""Test bundle association rules against a brute-force reference built from all intersections of user histories."""

from __future__ import annotations

import random
from collections.abc import Mapping
from itertools import combinations

import pytest

from corater.functions.measures import Overlap
from corater.operators import audiences, bundles, exact_search
from corater.plans.similarity import item_bundle_rules
from tests import brute_force, made_up
from tests.comparison import assert_rows
from tests.workload import measured


def compute_association_rules(
    users_by_item: Mapping[int, set[int]], min_users: int
) -> list[tuple]:
    def count_support(items) -> int:
        return len(set.intersection(*(users_by_item[item] for item in items)))

    users, closed_itemsets = set().union(*users_by_item.values()), set()
    for user in users:
        history = frozenset(
            item
            for item, item_users in users_by_item.items()
            if user in item_users and len(item_users) >= min_users
        )
        closed_itemsets |= {history} | {
            history & itemset for itemset in closed_itemsets
        }
    frequent_itemsets = [
        itemset
        for itemset in closed_itemsets
        if len(itemset) > 1 and count_support(itemset) >= min_users
    ]
    rules = [
        (sorted(itemset - {item}), item, count_support(itemset))
        for itemset in frequent_itemsets
        for item in itemset
    ]
    rules = [
        (antecedent, consequent, n_users, n_users / count_support(antecedent))
        for antecedent, consequent, n_users in rules
    ]
    return [
        (*rule, rule[3] * len(users) / len(users_by_item[rule[1]]))
        for rule in rules
        if rule[3] >= 0.5
    ]


def test_rules_match_brute_force_on_edge_case_rows(spark, odd_tables):
    users_by_item = brute_force.group_users_by_item(
        made_up.read_rows(odd_tables, "ratings")
    )
    assert_rows(
        item_bundle_rules(spark, odd_tables),
        compute_association_rules(users_by_item, 20),
    )


@pytest.mark.parametrize("branch_size", [bundles.BRANCH_SIZE, 30])
def test_splitting_large_branches_does_not_change_rules(
    spark, monkeypatch, branch_size
):
    monkeypatch.setattr(bundles, "BRANCH_SIZE", branch_size)
    rng = random.Random(2)
    users_by_item = {
        item: set(rng.sample(range(60), rng.randint(20, 45)))
        for item in rng.sample(range(-50, 50), 7)
    }
    first, second, third, *_ = users_by_item.values()
    users_by_item |= {
        -70: set(first),
        70: first | second,
        -71: second & third,
        71: set(range(60)),
    }
    expected = compute_association_rules(users_by_item, 6)
    assert_rows(
        bundles.mine_association_rules(
            made_up.create_interactions_df(spark, users_by_item), min_users=6
        ),
        expected,
    )
    assert (
        any(rule[3] == 0.5 for rule in expected)
        and max(len(rule[0]) for rule in expected) > 5
    )


def test_items_with_identical_audiences_form_one_bundle_when_a_user_rates_all_items(
    spark,
):
    bundle_items = list(range(60))
    users_by_item = {item: range(25) for item in bundle_items}
    users_by_item |= {
        item: [0, *range(item * 20, item * 20 + 20)] for item in range(60, 1500)
    }
    lift = (25 + 1440 * 20) / 25
    expected = [
        ([other for other in bundle_items if other != item], item, 25, 1.0, lift)
        for item in bundle_items
    ]
    assert_rows(
        bundles.mine_association_rules(
            made_up.create_interactions_df(spark, users_by_item)
        ),
        expected,
    )


@pytest.mark.parametrize(("min_users", "few_copies"), [(1, 1000), (6, 0), (20, 1000)])
def test_shared_users_are_counted_once_in_split_and_unsplit_audiences(
    spark, monkeypatch, min_users, few_copies
):
    monkeypatch.setattr(audiences, "PART_SIZE", 32)
    monkeypatch.setattr(exact_search, "FEW_COPIES", few_copies)
    rng = random.Random(5)
    users_by_item = {
        item: {0, *rng.sample(range(-40, 80), rng.choice([3, 8, 20, 30, 60, 110]))}
        for item in range(-20, 25)
    }
    # Add a duplicate audience and two split audiences whose users all have the same degree.
    users_by_item |= {
        30: users_by_item[0],
        31: set(range(200, 300)),
        32: set(range(200, 300)),
    }
    rows = [(user, item) for item, users in users_by_item.items() for user in users]
    ratings = spark.createDataFrame(
        [*rows, *rows[::7], (None, 1), (1, None)], "user_id long, item_id long"
    )
    links = exact_search.find_exact_links(
        ratings, Overlap(min_users), min_users=min_users
    )
    overlaps = [
        (a, b, len(users_by_item[a] & users_by_item[b]))
        for a, b in combinations(sorted(users_by_item), 2)
    ]
    assert_rows(
        links.pairs("n_shared"), [pair for pair in overlaps if pair[2] >= min_users]
    )


def test_empty_ratings_produce_no_rules(spark, empty_tables):
    assert_rows(item_bundle_rules(spark, empty_tables), [])


def test_audience_is_not_reshuffled_per_overlapping_popular_item(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_users, n_popular_items = 5000, 10
    items_expr = (
        f"explode(array_append(sequence(-{n_popular_items}L, -1L), id % 50)) item_id"
    )
    ratings = spark.range(n_users).selectExpr("id user_id", items_expr)
    links = exact_search.find_exact_links(ratings, Overlap(20), min_users=20)
    with measured(spark) as metrics:
        assert (
            sorted(row.n_shared for row in links.rows.collect())
            == [100] * 500 + [n_users] * 45
        )
    # Expect three shuffled rows per rating: both prefix join sides and the popular items' users. Shuffling full audiences would add a fourth.
    assert metrics.shuffled_rows < 3.5 * n_users * (n_popular_items + 1)
