"""Test reading and writing text files. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from pathlib import Path

import pytest

from corater.sources import sinks
from corater.sources.formats import (
    INTERACTION_FORMAT,
    PAIR_FORMAT,
    TEST_FORMAT,
    TRAIN_FORMAT,
    MalformedInputError,
    parse_files,
    parse_lines,
)
from corater.sources.lines import read_lines
from tests.comparison import assert_rows, collect_rows, read_output_files

TRAINING_LINES = {
    "user,item,rating,time": "header",
    "1,2,4.0,abc": "good",
    "1,2,4.0,100,": "good",
    "+007,-0,-4,100": "good",
    "9223372036854775807,-9223372036854775808,4,1": "good",
    "USER,ITEM,RATING,TIME": "bad_id",
    "1,2,4.0": "bad_width",
    "1,2,4.0,": "bad_width",
    "1,2,4.0,100,7": "bad_width",
    "": "bad_width",
    "x,2,4.0,100": "bad_id",
    "1, 2,4.0,100": "bad_id",
    "9223372036854775808,2,4.0,100": "bad_id",
    "1,2\n,4.0,100": "bad_id",
    "1,2,NaN,100": "bad_rating",
    "1,2,4e0,100": "bad_rating",
    "1,2,,100": "bad_rating",
}


def create_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_training_line_status_reports_first_validation_error(spark):
    parsed = parse_lines(create_lines_df(spark, TRAINING_LINES), TRAIN_FORMAT)
    assert_rows(
        parsed.rows.select("line_id", "status"), enumerate(TRAINING_LINES.values())
    )
    malformed = [
        (line, status)
        for line, status in TRAINING_LINES.items()
        if status.startswith("bad")
    ]
    assert_rows(parsed.quarantined.select("line", "reason"), malformed)


def test_data_like_first_line_is_header_only_if_format_expects_one(spark):
    lines = create_lines_df(spark, ["1,2", "3,4,x,y,z", "1,2", "1,2,"])
    assert_rows(parse_lines(lines, INTERACTION_FORMAT).accepted, [(1, 3, 4), (3, 1, 2)])
    assert parse_lines(lines, PAIR_FORMAT).accepted.count() == 4


def test_strict_parsing_reports_first_malformed_line(spark):
    parse_lines(
        create_lines_df(spark, ["header", "1,2,3"]), TEST_FORMAT
    ).require_clean()
    with pytest.raises(
        MalformedInputError, match="line_id=2, line='1,2,x', reason='bad_rating'"
    ):
        parse_lines(
            create_lines_df(spark, ["header", "1,2,3", "1,2,x", ""]), TEST_FORMAT
        ).require_clean()


def test_line_ids_are_consecutive_across_split_and_compressed_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    large_file_lines = [str(n) * (n % 5) for n in range(900)]
    files = {
        "a.csv": ["only"],
        "b.csv": large_file_lines,
        "c.csv.gz": ["x", "", "y"],
        "d.csv": [],
    }
    for name, lines in files.items():
        text = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(text) if name.endswith(".gz") else text
        )
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    expected = [(line_id, *entry) for line_id, entry in enumerate(ordered_lines, 1)]

    lines = read_lines(spark, str(tmp_path))
    assert_rows(lines, expected)
    assert_rows(lines.filter("line = ''"), [row for row in expected if row[2] == ""])


def test_header_is_first_line_in_filename_order(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    input_dir = tmp_path / "50% of it"
    input_dir.mkdir()
    (input_dir / "a.csv.gz").write_bytes(gzip.compress(b""))
    (input_dir / "b #1;x.csv").write_text("".join(f"{n},0\n" for n in range(300)))
    (input_dir / "c.csv").write_text("1,0\n0,0\nx\n" * 200)

    parsed = parse_files(spark, str(input_dir), INTERACTION_FORMAT)
    statuses = ["header"] + ["good"] * 299 + ["good", "header", "bad_id"] * 200
    assert_rows(parsed.rows.select("line_id", "status"), enumerate(statuses, 1))


def test_pair_files_are_globally_sorted_and_overwritten_on_rerun(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [((n * 37) % 101 - 20, n % 7, 1 / (n + 1)) for n in range(300)] + [
        (2**63 - 1, 0, 1e-7)
    ]
    path = str(tmp_path / "pairs")
    schema = "item_a long, item_b long, similarity double"
    sinks.write_pairs(spark.createDataFrame(rows, schema), path)
    assert len(read_output_files(path)) > 1
    assert_rows(
        sinks.read_pairs(spark, path),
        [(n, *row) for n, row in enumerate(sorted(rows), 1)],
        tolerance=0,
    )

    sinks.write_pairs(
        spark.createDataFrame([(10, 3, 0.5), (4, 9, 2 / 3)], schema), path
    )
    assert sum(read_output_files(path), []) == ["4,9,0.6666666666666666", "10,3,0.5"]


def test_every_prediction_file_has_header(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n % 13, n % 5, -0.25 * (n % 13)) for n in range(130)]
    path = str(tmp_path / "predictions")
    sinks.write_predictions(
        spark.createDataFrame(rows, "user_id long, item_id long, prediction double"),
        path,
    )

    files = read_output_files(path)
    assert len(files) > 1 and {lines[0] for lines in files} == {
        "user product prediction"
    }
    assert [line for lines in files for line in lines[1:]] == [
        f"({u},{i},{p})" for u, i, p in sorted(rows)
    ]
    assert_rows(
        sinks.read_predictions(spark, path),
        [(n, *row) for n, row in enumerate(sorted(rows), 1)],
    )


def test_train_and_test_files_round_trip(spark, tmp_path: Path):
    rated_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (1, 2, 4.5, rated_at),
        (-3, 2**40, 1e21, None),
        (5, 6, 1.2345678901234567e-9, rated_at),
        (7, 8, 0.0, rated_at),
    ]
    ratings = spark.createDataFrame(
        rows, "user_id long, item_id long, rating double, rated_at timestamp"
    )
    train_path = str(tmp_path / "train")
    test_path = str(tmp_path / "test")
    sinks.write_train_ratings(ratings, train_path)
    sinks.write_test_ratings(ratings, test_path)

    assert {"1,2,4.5,1704067200", f"-3,{2**40},{10**21}.0,0"} < set(
        sum(read_output_files(train_path), [])
    )
    for path, line_format in ((train_path, TRAIN_FORMAT), (test_path, TEST_FORMAT)):
        loaded = parse_lines(read_lines(spark, path), line_format).accepted.select(
            line_format.columns
        )
        assert sorted(collect_rows(loaded)) == sorted(row[:3] for row in rows)


def test_does_not_overwrite_table_written_by_another_job(spark, tmp_path):
    pairs = spark.createDataFrame([(1, 2)], "item_a long, item_b long")
    path = str(tmp_path / "theirs")
    pairs.write.parquet(path)
    for _ in range(2):
        with pytest.raises(FileExistsError, match="not replaced"):
            sinks.write_truth_pairs(pairs, path)
    assert_rows(spark.read.parquet(path), [(1, 2)])
