"""Small test tables. All rows, including the deliberately malformed lines, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import collect_rows

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    "ratings": {
        "user_id": _ID,
        "item_id": _ID,
        "rating": _NUMBER,
        "rated_at": _TIME,
        "arrived_at": _TIME,
    },
    "holdout_ratings": {"user_id": _ID, "item_id": _ID, "rating": _NUMBER},
    "known_pairs": {"item_a": _ID, "item_b": _ID},
    "user_factors": {"user_id": _ID, "features": pa.list_(pa.float32())},
    "item_factors": {"item_id": _ID, "features": pa.list_(pa.float32())},
    "rating_lines": {"line_id": _ID, "file_name": _TEXT, "line": _TEXT},
    "holdout_lines": {"line_id": _ID, "file_name": _TEXT, "line": _TEXT},
    "pair_lines": {"line_id": _ID, "metric": _TEXT, "line": _TEXT},
    "orders": {"o_orderkey": _ID, "o_custkey": _ID},
    "lineitem": {"l_orderkey": _ID, "l_partkey": _ID, "l_quantity": _NUMBER},
}

# Eleven items mapped to their users, small enough to trace a similarity search by hand.
WORKED_EXAMPLE = {
    0: {0, 1, 2},
    1: {0, 1, 2},
    2: {0, 1, 2, 3},
    3: {3, 4},
    4: {4, 5},
    5: {5},
    6: {6, 7},
    7: {0, 7},
    8: {2},
    9: {4, 5, 6},
    10: {3, 4, 5, 6},
}

EDGE_CASE_RATINGS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0)
EDGE_CASE_IDS = (
    "",
    " 7",
    "7 ",
    "+7",
    "007",
    "-0",
    "7.0",
    "1e3",
    "0x7",
    "٧",
    "７",
    '"7"',
    "+",
    "--7",
    "7\u2028",
    "9" * 19,
)
EDGE_CASE_NUMBERS = (
    "",
    "4.",
    ".5",
    "1e1",
    "NaN",
    "Infinity",
    "4d",
    " 4",
    "+4.50",
    "-0",
    "four",
    "9" * 400,
)
INVALID_VECTORS = (
    None,
    [],
    [1.0] * 9,
    [1.0] * 11,
    [math.nan] * 10,
    [1.0] * 9 + [None],
    [1.0] * 9 + [math.inf],
)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    schema = ARROW_SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table as Parquet under a data directory and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table from a data directory as a list of tuples."""
    return collect_rows(
        pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(ARROW_SCHEMAS[table_name])
        )
    )


def create_interactions_df(
    spark: SparkSession, audiences: Mapping[int, Iterable[int]]
) -> DataFrame:
    """Create a (user_id, item_id) DataFrame from a mapping of items to their users."""
    interactions = [
        {"user_id": user, "item_id": item}
        for item, users in audiences.items()
        for user in users
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(interactions, pa.schema({"user_id": _ID, "item_id": _ID}))
    )


def generate_random_audiences(
    seed: int, n_items: int = 150, n_users: int = 120
) -> dict[int, set[int]]:
    """Generate audiences of skewed sizes, with duplicates, near-duplicates, subsets and three high-degree users."""
    rng = random.Random(seed)
    audiences: list[set[int]] = [set(range(n_users))]
    while len(audiences) < n_items:
        sampled = set(
            rng.sample(range(n_users), rng.choice((1, 1, 2, 3, 5, 8, 20, 45)))
        )
        base_audience = rng.choice(audiences)
        subset = {
            user
            for user in sorted(base_audience)
            if rng.random() < rng.choice((0.3, 0.6, 0.9))
        }
        hot_users = {user for user in range(3) if rng.random() < 0.7}
        audiences.append(
            rng.choice(
                (
                    sampled,
                    sampled | hot_users,
                    sampled | hot_users,
                    set(base_audience),
                    subset | {min(sampled)},
                )
            )
        )
    return dict(zip(rng.sample(range(-50, 20 * n_items), n_items), audiences))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables of a small dataset with edge-case rows, including the minimum and maximum int64 IDs."""
    rng = random.Random(1)
    extreme_ids = {0: LARGEST_ID, 5: SMALLEST_ID, 6: -1, 7: 2**32 + 7, 8: 20_000}
    audiences = list(generate_random_audiences(seed=1, n_items=60, n_users=50).values())
    items = [extreme_ids.get(i, i) for i in range(len(audiences))]
    users = [extreme_ids.get(i, i) for i in range(50)]
    interactions = [
        (users[user], item)
        for item, audience in zip(items, audiences)
        for user in sorted(audience)
    ]
    interactions += (
        rng.choices(interactions, k=120)
        + [(None, items[1]), (users[1], None), (None, None), (999, None)] * 2
    )
    holdout = rng.choices(interactions, k=90) + [
        (rng.choice(users + [777]), rng.choice(items + [888])) for _ in range(90)
    ]
    pairs = [
        (rng.choice(items + [None, 888]), rng.choice(items + [None]))
        for _ in range(900)
    ]

    def sample_rating() -> float | None:
        return (
            rng.choice(EDGE_CASE_RATINGS)
            if rng.random() < 0.12
            else rng.randint(2, 10) / 2
        )

    ratings = [
        (
            *interaction,
            sample_rating(),
            *_generate_timestamps(rng, is_new=interaction[1] in items[50:]),
        )
        for interaction in interactions
    ]
    ratings += rng.choices(ratings, k=30) + [
        (*row[:4], _generate_timestamps(rng, True)[1])
        for row in rng.choices(ratings, k=30)
    ]
    rng.shuffle(ratings)
    metrics = ("jaccard", "cosine", "Cosine ")
    return {
        "ratings": ratings,
        "holdout_ratings": [
            (*interaction, sample_rating())
            for interaction in holdout + holdout[:15] + [(None, 1), (1, None)]
        ],
        "known_pairs": pairs,
        "user_factors": _factors(rng, users[:44] + [555]),
        "item_factors": _factors(rng, items[:50] + [666]),
        "rating_lines": _generate_line_rows(
            rng,
            interactions,
            "user,item,rating,time",
            ",{stars},1700000000",
            ("a.csv", "A.csv", ""),
        ),
        "holdout_lines": _generate_line_rows(
            rng, holdout, "user,item,rating", ",{stars}", ("a.csv", "b.csv")
        ),
        "pair_lines": _generate_line_rows(rng, pairs, "3,4", "", metrics),
        "orders": [*enumerate(users), (100, None)],
        "lineitem": [
            (
                users.index(user) if user in users else 100,
                item,
                rng.choice((48.0, 50.0, 49.0, 47.9, *EDGE_CASE_RATINGS[:3])),
            )
            for user, item in interactions * 3
        ],
    }


def _generate_timestamps(
    rng: random.Random, is_new: bool
) -> tuple[datetime | None, datetime]:
    """Generate (rated_at, arrived_at) near a UTC month boundary, using few enough distinct values to produce ties."""
    month_start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    arrived_at = month_start + timedelta(hours=rng.randint(0 if is_new else -40, 6))
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    return (
        rng.choice((arrived_at, arrived_at, month_start, None, pre_epoch)),
        arrived_at,
    )


def _factors(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    vectors = [[rng.randint(-2, 4) / 2 for _ in range(10)] for _ in ids]
    edge_cases = [*INVALID_VECTORS, [0.0] * 10, vectors[0], vectors[0], [-1.0] * 10]
    vectors[20 : 20 + len(edge_cases)] = edge_cases
    return list(zip(ids, vectors))


def _generate_line_rows(
    rng: random.Random,
    id_pairs: Sequence[tuple],
    first_line: str,
    suffix_template: str,
    groups: Sequence[str],
) -> list[tuple]:
    lines = [
        f"{a},{b}{suffix_template.format(stars=rng.randint(0, 10) / 2)}"
        for a, b in id_pairs
    ]
    suffix = suffix_template.format(stars=3)
    lines += [f"{raw_id},3{suffix}" for raw_id in EDGE_CASE_IDS] + [
        f"3,{raw_id}{suffix}" for raw_id in EDGE_CASE_IDS
    ]
    lines += [
        f"1,2{suffix_template.format(stars=raw_rating)}"
        for raw_rating in EDGE_CASE_NUMBERS
    ]
    lines += [
        "",
        ",,,",
        "5",
        "1,2",
        f"1,2{suffix},,",
        f"1,2{suffix},x",
        f"1,2{suffix},,x",
        "1;2;3;4",
        f"{'0' * 30}7,2{suffix}",
    ]
    lines += [
        first_line,
        first_line,
        first_line.upper(),
        f"\ufeff{first_line}",
        f"{first_line},",
        'ñ,"' * 5000,
    ]
    rng.shuffle(lines)
    rows = [
        (3 * i - 5, rng.choice(groups), line)
        for i, line in enumerate([first_line, *lines])
    ]
    rng.shuffle(rows)
    return rows
