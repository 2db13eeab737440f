"""Performance tests for building and repairing an erasable index. All rows are synthetic."""

from __future__ import annotations

from datetime import datetime, timezone

from corater.jobs import erasure
from corater.operators.schemes import JACCARD_SCHEME
from corater.plans.similarity import erase_inactive_users
from tests import made_up
from tests.comparison import assert_rows
from tests.workload import measured


def test_partial_signatures_are_not_shuffled_from_every_task(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ratings = spark.range(40_000).selectExpr("id user_id", "id % 4000 item_id")
    scheme = JACCARD_SCHEME.fitted(ratings)
    with measured(spark) as metrics:
        assert (
            erasure._compute_signatures(ratings, scheme)
            .toArrow()["n_users"]
            .to_pylist()
            == [10] * 4000
        )
    assert 0 < metrics.shuffled_bytes < 50 * 40_000


def test_signatures_and_pairs_share_ratings_scans(spark, tmp_path):
    expired_timestamp, now = (
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2020, 2024)
    )
    # Item 0 is split into parts. Users 0 to 9 are erased, every row is duplicated, and some rows have a null ID.
    interactions = [
        (user, item) for user in range(1500) for item in (0, 1 + user % 5)
    ] + [(None, 0), (0, None)]
    ratings = [
        (user, item, 3.0, None, expired_timestamp if user in range(10) else now)
        for user, item in interactions
    ] * 10
    tables = {"ratings": ratings, "holdout_ratings": [], "user_factors": []}
    data_dir = made_up.write_tables(tmp_path / "tables", tables)
    with measured(spark) as metrics:
        report = erase_inactive_users(spark, data_dir, str(tmp_path / "output"))
    expected = [(0, 10, 1490, 10), *((item, 2, 298, 9 + item) for item in range(1, 6))]
    assert_rows(
        report.selectExpr("item_id", "n_erased", "n_users", "signature[0]"), expected
    )
    # One scan finds inactive users and one copies the table. Grouping takes two scans before the erasure and two after it.
    assert 0 < metrics.read_rows < 6.5 * len(ratings)
