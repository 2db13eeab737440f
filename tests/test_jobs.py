"""End-to-end tests that run jobs on text files through the CLI. The malformed lines are synthetic test data."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from corater.cli import main
from corater.functions.measures import Cosine, Jaccard
from corater.operators.model import FactorModel
from corater.plans import similarity
from corater.sources.sinks import read_report
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, read_output_files
from tests.made_up import WORKED_EXAMPLE, read_rows


def write_text(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else ','.join(map(str, line))}\n"
            for line in lines
        )
    )
    return str(path)


@pytest.fixture
def rating_files(tmp_path):
    lines = [
        (user, item, 4.0, 0) for item, users in WORKED_EXAMPLE.items() for user in users
    ]
    write_text(
        tmp_path / "ratings" / "1.csv",
        "user,item,rating,time",
        *lines[:10],
        "guest,3,4.0,0",
    )
    write_text(tmp_path / "ratings" / "2.csv", "user,item,rating,time", *lines[5:], "")
    return str(tmp_path / "ratings")


def test_cosine_and_jaccard_searches_on_worked_example(
    spark, capsys, rating_files, tmp_path
):
    output_dir = tmp_path / "out"

    def run_search(measure):
        truth_path = write_text(
            tmp_path / "truth.csv",
            *brute_force.find_similar_pairs(WORKED_EXAMPLE, measure),
        )
        assert (
            main([measure.name, rating_files, str(output_dir), "--truth", truth_path])
            == 0
        )
        report = json.loads(capsys.readouterr().out)
        assert report == read_report(spark, str(output_dir / "report"))
        return report

    report = run_search(Cosine())
    assert (report["n_found"], report["precision"], report["recall"]) == (
        11,
        1,
        11 / 15,
    )

    assert run_search(Jaccard()) == {
        "first_pairs": [[0, 1, 1.0], [4, 9, 2 / 3], [10, 3, 0.5]],
        "n_found": 3,
        "n_truth": 8,
        "n_matched": 3,
        "precision": 1,
        "recall": 3 / 8,
        "n_quarantined": 2,
    }
    assert sum(read_output_files(output_dir / "pairs"), []) == [
        "0,1,1.0",
        "4,9,0.6666666666666666",
        "10,3,0.5",
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "file_name", "line"
    )
    assert_rows(quarantine_df, [("1.csv", "guest,3,4.0,0"), ("2.csv", "")])


@pytest.mark.parametrize("true_holdout", [False, True])
def test_als_report_matches_written_predictions(
    spark, small_tables, tmp_path, true_holdout
):
    train = [row[:3] for row in brute_force.valid(read_rows(small_tables, "ratings"))]
    test = brute_force.valid(read_rows(small_tables, "holdout_ratings"))
    train_path = write_text(
        tmp_path / "train.csv",
        "user,item,rating,time",
        *((*row, 0) for row in train),
        "1,2,3",
    )
    test_path = write_text(tmp_path / "test.csv", "user,item,rating", *test)
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "als",
                train_path,
                test_path,
                str(output_dir),
                *["--true-holdout"] * true_holdout,
            ]
        )
        == 0
    )

    test_keys = {row[:2] for row in test}
    user_factors, item_factors = brute_force.fit(
        [
            row
            for row in train
            if row[:2] not in test_keys or not (true_holdout or row[2] == 0)
        ]
    )
    scored = sorted(
        row for row in test if row[0] in user_factors and row[1] in item_factors
    )
    output_rows = [
        line.strip("()").split(",")
        for lines in read_output_files(output_dir / "predictions")
        for line in lines[1:]
    ]
    assert [(int(user), int(item)) for user, item, _ in output_rows] == [
        row[:2] for row in scored
    ]

    predictions = [float(fields[2]) for fields in output_rows]
    errors = [
        abs(
            row[2]
            - ((p - min(predictions)) / (max(predictions) - min(predictions)) * 4 + 1)
        )
        for row, p in zip(scored, predictions)
    ]
    bins = Counter(min(int(error), 4) for error in errors)
    raw_rmse = brute_force.root_mean_square(
        row[2] - p for row, p in zip(scored, predictions)
    )
    metrics = (len(test), len(scored), brute_force.root_mean_square(errors), raw_rmse)
    assert_rows(
        spark.read.parquet(str(output_dir / "report")),
        [(bin_index, bins[bin_index], *metrics) for bin_index in range(5)],
    )
    assert raw_rmse == pytest.approx(
        brute_force.root_mean_square(
            brute_force.compute_residuals(test, user_factors, item_factors)
        ),
        rel=0.02,
    )
    assert [
        spark.read.parquet(str(output_dir / "quarantine" / name)).count()
        for name in ("train", "test")
    ] == [1, 0]


@pytest.fixture
def saved_model(spark, tmp_path):
    """Save a rank-1 model that predicts user_id * item_id for users 1-2 and items 0-4, and return its path."""
    user_factors_df, item_factors_df = (
        spark.createDataFrame(
            [(key, [float(key)]) for key in ids],
            f"{kind}_id long, features array<float>",
        )
        for kind, ids in (("user", (1, 2)), ("item", range(5)))
    )
    FactorModel(user_factors_df, item_factors_df, rank=1).save(str(tmp_path / "model"))
    return str(tmp_path / "model")


def test_predicts_with_saved_model_and_evaluates_output(
    spark, capsys, saved_model, tmp_path
):
    rows = [(2, 3, 5), (1, 2, 3), (2, 3, 4), (9, 1, 1), (1, 9, 1)]
    test_path = write_text(tmp_path / "test.csv", "user,item,rating", *rows, "x")
    output_dir = tmp_path / "out"
    assert main(["predict", saved_model, test_path, str(output_dir)]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "n_requests": 5,
        "n_scored": 3,
        "n_quarantined": 1,
    }
    assert read_output_files(output_dir / "predictions") == [
        ["user product prediction", "(1,2,2.0)", *["(2,3,6.0)"] * 2]
    ]
    unscored_df = spark.read.parquet(str(output_dir / "unanswered")).select(
        "line_id", "status"
    )
    assert_rows(unscored_df, [(5, "unknown_user"), (6, "unknown_item")])

    assert main(["judge-predictions", str(output_dir / "predictions"), test_path]) == 0
    table = [
        line.split("|")[1:4]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert [list(map(int, row)) for row in table[1:]] == [
        [0, 1, 3],
        [1, 1, 3],
        [2, 1, 3],
        [3, 0, 3],
        [4, 0, 3],
    ]


def test_saved_model_recommends_only_unrated_items(
    spark, rating_files, saved_model, tmp_path
):
    assert (
        main(
            ["recommend", saved_model, rating_files, str(tmp_path / "out"), "--k", "3"]
        )
        == 0
    )
    recommendations_df = spark.read.parquet(str(tmp_path / "out" / "recommendations"))
    assert_rows(
        recommendations_df,
        [(1, 1, 4, 4.0), (1, 2, 3, 3.0), (2, 1, 4, 8.0), (2, 2, 3, 6.0)],
    )


def test_pair_evaluation_ignores_item_order(spark, capsys, tmp_path):
    found_path = write_text(tmp_path / "found.csv", "", (10, 9, 0.5), (1, 2, 1.0))
    assert (
        main(
            [
                "judge-pairs",
                found_path,
                write_text(tmp_path / "truth.csv", (9, 10), (10, 9)),
            ]
        )
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert report == {
        "n_found": 2,
        "n_truth": 1,
        "n_matched": 1,
        "precision": 0.5,
        "recall": 1,
    }


def test_load_output_is_usable_as_data_dir(spark, rating_files, tmp_path):
    assert main(["load", "train", rating_files, str(tmp_path / "tables")]) == 0
    pairs_df = similarity.exact_jaccard_pairs(spark, str(tmp_path / "tables"))
    assert_rows(pairs_df, brute_force.find_similar_pairs(WORKED_EXAMPLE, Jaccard()))


@pytest.mark.parametrize(
    ("kind", "table", "n_rows"),
    [
        ("interactions", "interactions", 27),
        ("train", "ratings", 32),
        ("pairs", "pairs", 27),
    ],
)
def test_loads_input_directory(spark, rating_files, tmp_path, kind, table, n_rows):
    assert main(["load", kind, rating_files, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == n_rows


def test_strict_mode_fails_before_writing_output(spark, capsys, rating_files, tmp_path):
    output_dir = str(tmp_path / "out")
    valid_path = write_text(tmp_path / "clean.csv", "user,item,rating", (1, 2, 3))
    for command in (
        ["load", "train", rating_files],
        ["jaccard", rating_files],
        ["als", rating_files, valid_path],
    ):
        assert main([*command, output_dir, "--strict"]) == 1
        assert "guest,3,4.0,0" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    assert (
        main(["validate", "train", rating_files]),
        main(["validate", "test", valid_path]),
    ) == (1, 0)


def test_named_queries_can_be_listed_and_run(spark, capsys, odd_tables, tmp_path):
    assert main(["list"]) == 0 and "count_users" in capsys.readouterr().out
    assert main(["query", "count_users", odd_tables, str(tmp_path)]) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(50,)])


def test_named_query_prints_help_and_accepts_cli_options(
    spark, capsys, odd_tables, tmp_path
):
    with pytest.raises(SystemExit):
        main(["query", "exact_cosine_pairs", "--help"])
    assert "Returns (item_a, item_b, n_shared, similarity)" in capsys.readouterr().out

    assert (
        main(
            [
                "query",
                "exact_cosine_pairs",
                odd_tables,
                str(tmp_path),
                "--threshold",
                "0.7",
            ]
        )
        == 0
    )
    audiences = brute_force.group_users_by_item(read_rows(odd_tables, "ratings"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        brute_force.find_similar_pairs(audiences, Cosine(0.7)),
    )
    assert (tmp_path / "truth" / "_SUCCESS").exists()


def test_writes_exact_pairs_as_ground_truth_files(spark, odd_tables, tmp_path):
    pairs = collect_rows(
        similarity.exact_jaccard_pairs(spark, odd_tables, str(tmp_path))
    )
    assert sorted(sum(read_output_files(tmp_path / "truth"), [])) == sorted(
        f"{a},{b}" for a, b, *_ in pairs
    )


def test_output_does_not_overwrite_input(spark, rating_files, tmp_path):
    with pytest.raises(FileExistsError, match="csv"):
        main(["load", "train", rating_files, str(tmp_path)])
    assert sorted(path.name for path in (tmp_path / "ratings").iterdir()) == [
        "1.csv",
        "2.csv",
    ]


def test_ingest_command_loads_each_file_once(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    for user in (1, 2):
        (landing_dir / f"{user}.csv").write_text(
            f"user,item,rating,time\n{user},5,4.0,0\n"
        )
        assert main(["ingest", str(landing_dir), str(output_dir)]) == 0
        assert f"{user}.csv" in capsys.readouterr().out
    assert_rows(
        spark.read.parquet(str(output_dir / "ratings")).select("user_id", "item_id"),
        [(1, 5), (2, 5)],
    )
