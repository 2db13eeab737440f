"""Test erasure of inactive users on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from corater.functions.measures import Jaccard
from corater.jobs.erasure import ErasableIndex
from corater.plans.similarity import erase_inactive_users
from tests import made_up
from tests.comparison import assert_rows

NOW = datetime(2024, 10, 1, tzinfo=timezone.utc)
A_YEAR_AGO = NOW - timedelta(days=365)
EXPIRED_TIMESTAMP = A_YEAR_AGO - timedelta(microseconds=1)

# Users 1 and 2 are erased. User 3 is exactly at the retention cutoff, and user 4 is retained due to a row with a null item_id.
LAST_SEEN = {
    1: EXPIRED_TIMESTAMP,
    2: EXPIRED_TIMESTAMP,
    3: A_YEAR_AGO,
    4: EXPIRED_TIMESTAMP,
    5: A_YEAR_AGO,
}
AUDIENCES = {10: [1, 1, 2], 20: [1, 2, 3], 30: [3], 40: [4, 5], 50: [4]}
RATINGS = [
    (user, item, None, None, LAST_SEEN[user])
    for item, users in AUDIENCES.items()
    for user in users
]
RATINGS += [
    (4, None, 3.0, None, A_YEAR_AGO),
    (None, 60, 3.0, None, NOW),
    (None, 10, 3.0, None, EXPIRED_TIMESTAMP),
]
TABLES = {
    "ratings": RATINGS,
    "holdout_ratings": [(1, 10, 4.0), (None, 10, 4.0), (99, 10, 4.0), (99, 10, 4.0)],
    "user_factors": [(2, [1.0]), (3, None), (99, [1.0])],
}


def signature(*users: int) -> list[int]:
    return [
        min(users),
        *(
            min(hash_index * (user + 1) % 5 for user in users)
            for hash_index in range(1, 51)
        ),
    ]


def test_interrupted_erasure_completes_on_next_run(spark, tmp_path):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = made_up.write_tables(tmp_path / "tables", TABLES)
    output_dir = tmp_path / "output"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ErasableIndex, "_repair_pairs", raise_interrupted)
        erase_inactive_users(spark, data_dir, str(output_dir))
    index = ErasableIndex(spark, str(output_dir), Jaccard())
    assert_rows(index.pairs(), [(10, 20, 2 / 3), (40, 50, 0.5)])

    expected_report = [
        (10, 2, 0, None, 0, 1),
        (20, 2, 1, signature(3), 1, 1),
        (30, 0, 1, signature(3), 1, 0),
        (40, 0, 2, signature(4, 5), 0, 0),
        (50, 0, 1, signature(4), 0, 0),
    ]
    assert_rows(erase_inactive_users(spark, data_dir, str(output_dir)), expected_report)
    assert_rows(index.pairs(), [(20, 30, 1.0), (40, 50, 0.5)])
    assert_rows(
        index.signatures(),
        [
            (item, hashes, n_users, 5)
            for item, _, n_users, hashes, *_ in expected_report[1:]
        ],
    )
    for name, rows in TABLES.items():
        retained_rows = [row[:2] for row in rows if row[0] not in (1, 2)]
        output_df = spark.read.parquet(str(output_dir / name))
        assert output_df.columns == list(made_up.ARROW_SCHEMAS[name])
        assert_rows(output_df.select(output_df.columns[:2]), retained_rows)
    assert not list(output_dir.glob("*/version=0"))


def test_erase_raises_when_index_is_missing(spark, tmp_path):
    interactions = made_up.create_interactions_df(spark, AUDIENCES)
    with pytest.raises(FileNotFoundError):
        ErasableIndex(spark, str(tmp_path), Jaccard()).erase(
            1, interactions, interactions
        )
