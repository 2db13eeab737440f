"""Command-line interface for the end-to-end jobs, file utilities and named queries."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from corater.functions.measures import Cosine, Jaccard, SimilarityMeasure
from corater.jobs import loading
from corater.jobs.rating_report import build_report_from_files
from corater.jobs.serving import predict_files, recommend_files
from corater.jobs.similar_items import search_files
from corater.operators.als import AlsSettings
from corater.operators.evaluation import error_report, join_actuals
from corater.operators.pairs import compute_precision_recall
from corater.operators.schemes import (
    COSINE_SCHEME,
    JACCARD_SCHEME,
    AffineScheme,
    LSHScheme,
    SeededScheme,
)
from corater.plans.catalogue import get_named_queries
from corater.scratch import scratch_scope
from corater.session import build_session
from corater.sources.formats import (
    INTERACTION_FORMAT,
    PAIR_FORMAT,
    TEST_FORMAT,
    TRAIN_FORMAT,
    MalformedInputError,
    parse_files,
)
from corater.sources.lines import stream_lines
from corater.sources.sinks import read_predictions
from corater.sources.tables import write_table
from corater.streaming.ingest import RatingFileIngestJob

FILE_KINDS = {
    "interactions": INTERACTION_FORMAT,
    "train": TRAIN_FORMAT,
    "test": TEST_FORMAT,
    "pairs": PAIR_FORMAT,
}
LSH_SCHEMES = {Jaccard: JACCARD_SCHEME, Cosine: COSINE_SCHEME}

AddCommand = Callable[..., argparse.ArgumentParser]

_INTERACTION_FILES_HELP = "a file or folder of user,item,... lines under a header"
_TRAIN_FILES_HELP = "a file or folder of user,item,rating,time lines under a header"
_TEST_FILES_HELP = "a file or folder of user,item,rating lines under a header"
_PAIR_FILES_HELP = "a file or folder of a,b,... lines"
_MODEL_HELP = "a model folder written by the als command or by a training query"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        with scratch_scope(spark):
            arguments.run(spark, arguments)
    except MalformedInputError as error:
        print(f"Malformed input: {error}", file=sys.stderr)
        return 1
    return 0


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    measure = arguments.measure(arguments.threshold)
    scheme = _scheme(measure, arguments)
    result = search_files(
        spark,
        arguments.ratings,
        arguments.output,
        measure,
        scheme,
        arguments.truth,
        arguments.strict,
    )
    print(json.dumps(result.report))


def _scheme(measure: SimilarityMeasure, arguments: argparse.Namespace) -> LSHScheme:
    if arguments.hashes == SeededScheme.family:
        scheme = SeededScheme.for_measure(measure)
    else:
        scheme = replace(LSH_SCHEMES[type(measure)], cap=arguments.cap)
    return replace(
        scheme,
        bands=arguments.bands or scheme.bands,
        width=arguments.width or scheme.width,
    )


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = AlsSettings(
        arguments.rank, arguments.iterations, arguments.penalty, arguments.seed
    )
    report = build_report_from_files(
        spark,
        arguments.train,
        arguments.test,
        arguments.output,
        settings,
        arguments.true_holdout,
        arguments.strict,
    )
    report.orderBy("bin").show()


def _run_predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = predict_files(
        spark, arguments.model, arguments.requests, arguments.output, arguments.strict
    )
    print(json.dumps(report))


def _run_recommend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    recs = recommend_files(
        spark,
        arguments.model,
        arguments.ratings,
        arguments.output,
        arguments.k,
        arguments.strict,
    )
    recs.show(arguments.show)


def _run_evaluate_pairs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    predicted = parse_files(spark, arguments.pairs, PAIR_FORMAT, arguments.strict)
    ground_truth = parse_files(spark, arguments.truth, PAIR_FORMAT, arguments.strict)
    print(
        json.dumps(
            compute_precision_recall(predicted.accepted, ground_truth.accepted)
            .first()
            .asDict()
        )
    )


def _run_evaluate_predictions(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    holdout = parse_files(spark, arguments.test, TEST_FORMAT, arguments.strict).accepted
    error_report(
        join_actuals(holdout, read_predictions(spark, arguments.predictions))
    ).show()


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parsed = parse_files(
        spark, arguments.input, FILE_KINDS[arguments.kind], arguments.strict
    )
    loaders = {
        INTERACTION_FORMAT: loading.load_interactions,
        PAIR_FORMAT: loading.load_truth_pairs,
    }
    table = loaders.get(parsed.line_format, loading.load_ratings)(
        parsed, arguments.output
    )
    print(f"Loaded {table.count()} rows into {arguments.output}")


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = RatingFileIngestJob(spark, arguments.output)
    lines = stream_lines(spark, arguments.landing)
    if arguments.every:
        job.start(lines, processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up(lines)
    job.ledger().orderBy("file_name").show(arguments.show, truncate=False)


def _run_validate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parsed = parse_files(spark, arguments.input, FILE_KINDS[arguments.kind])
    parsed.file_summary().orderBy("passes", "file_name").show(
        arguments.show, truncate=False
    )
    parsed.require_clean()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _, *param_names = inspect.signature(arguments.query).parameters
    result = arguments.query(
        spark, **{name: getattr(arguments, name) for name in param_names}
    )
    write_table(result, f"{arguments.output}/result").show(arguments.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corater", description="Similar items and rating prediction on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for add_commands in (
        _add_search_commands,
        _add_model_commands,
        _add_file_commands,
        _add_query_commands,
    ):
        add_commands(subparsers.add_parser)
    return parser


def _add_search_commands(add: AddCommand) -> None:
    families = [AffineScheme.family, SeededScheme.family]
    for measure in LSH_SCHEMES:
        search = add(measure.name, help=f"find similar items by {measure.name}")
        search.set_defaults(run=_run_search, measure=measure)
        _add_path_arguments(
            search,
            ratings=_INTERACTION_FILES_HELP,
            output="the folder for pairs, quarantine and report",
        )
        search.add_argument(
            "--truth", help=f"{_PAIR_FILES_HELP}, for precision and recall"
        )
        search.add_argument(
            "--threshold",
            type=float,
            default=measure.threshold,
            help="the lowest similarity",
        )
        search.add_argument(
            "--hashes",
            choices=families,
            default=families[0],
            help="seeded has the higher recall",
        )
        search.add_argument("--bands", type=int, help="the number of bands")
        search.add_argument("--width", type=int, help="the number of hashes per band")
        search.add_argument(
            "--cap", type=int, help="a ceiling for the values of affine signatures"
        )

    evaluate = add("judge-pairs", help="print the precision and recall of pair files")
    evaluate.set_defaults(run=_run_evaluate_pairs)
    _add_path_arguments(evaluate, pairs=_PAIR_FILES_HELP, truth=_PAIR_FILES_HELP)


def _add_model_commands(add: AddCommand) -> None:
    report = add("als", help="train a factor model and report its errors")
    report.set_defaults(run=_run_report)
    _add_path_arguments(
        report,
        train=_TRAIN_FILES_HELP,
        test=_TEST_FILES_HELP,
        output="the folder for model, predictions and report",
    )
    for name, default in vars(AlsSettings()).items():
        _add_setting_option(report, name, default)
    report.add_argument(
        "--true-holdout",
        action="store_true",
        help="remove every tested pair from training",
    )

    predict = add("predict", help="predict ratings with a saved model")
    predict.set_defaults(run=_run_predict)
    _add_path_arguments(
        predict,
        model=_MODEL_HELP,
        requests=_INTERACTION_FILES_HELP,
        output="the folder for predictions and report",
    )

    recommend = add(
        "recommend", help="list each user's best unseen items with a saved model"
    )
    recommend.set_defaults(run=_run_recommend)
    _add_path_arguments(
        recommend,
        model=_MODEL_HELP,
        ratings=_INTERACTION_FILES_HELP,
        output="the folder for recommendations",
    )
    recommend.add_argument("--k", type=int, default=10, help="the length of a list")
    _add_show_option(recommend)

    evaluate = add(
        "judge-predictions", help="print the RMSE and error bins of prediction files"
    )
    evaluate.set_defaults(run=_run_evaluate_predictions)
    _add_path_arguments(
        evaluate,
        predictions="a file or folder of (user,item,prediction) lines",
        test=_TEST_FILES_HELP,
    )


def _add_file_commands(add: AddCommand) -> None:
    load = add("load", help="load text files into a typed table")
    load.set_defaults(run=_run_load)
    load.add_argument("kind", choices=FILE_KINDS)
    _add_path_arguments(
        load,
        input="a text file or a folder of them",
        output="the folder for the table and the quarantine",
    )

    validate = add("validate", help="check text files; fails if a line is faulty")
    validate.set_defaults(run=_run_validate)
    validate.add_argument("kind", choices=FILE_KINDS)
    validate.add_argument("input", help="a text file or a folder of them")
    _add_show_option(validate)

    ingest = add("ingest", help="load training files as they land, each exactly once")
    ingest.set_defaults(run=_run_ingest)
    ingest.add_argument(
        "landing",
        help="the folder in which files of user,item,rating,time lines arrive",
    )
    ingest.add_argument(
        "output", help="the folder for ratings, quarantine, ledger and checkpoint"
    )
    ingest.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    _add_show_option(ingest)


def _add_query_commands(add: AddCommand) -> None:
    """Register a subcommand per named query, with its docstring as help text and an option for each setting."""
    add("list", help="list the named queries")
    query_parser = add("query", help="run a named query on a folder of tables")
    subparsers = query_parser.add_subparsers(
        metavar="name", required=True, help="see the list command"
    )
    for query_name, query in get_named_queries().items():
        parser = subparsers.add_parser(
            query_name, formatter_class=argparse.RawDescriptionHelpFormatter
        )
        parser.set_defaults(run=_run_query, query=query)
        parser.description, parser.epilog = inspect.getdoc(query), inspect.getdoc(
            inspect.getmodule(query)
        )
        parser.add_argument("data_dir", help="the folder of Parquet tables")
        parser.add_argument(
            "output",
            help="the folder for the result and whatever else the query writes",
        )
        for name, parameter in inspect.signature(query).parameters.items():
            if name not in ("spark", "data_dir", "output"):
                _add_setting_option(parser, name, parameter.default)
        _add_show_option(parser)


def _add_path_arguments(parser: argparse.ArgumentParser, **paths: str) -> None:
    """Add positional path arguments and the `--strict` flag to a command that reads text files."""
    for name, help_text in paths.items():
        parser.add_argument(name, help=help_text)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a faulty line instead of setting it aside",
    )


def _add_show_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, help="the number of rows to print"
    )


def _add_setting_option(
    parser: argparse.ArgumentParser, name: str, default: bool | int | float
) -> None:
    option = f"--{name.replace('_', '-')}"
    if default is False:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
