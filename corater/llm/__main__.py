"""Generate a report for a corpus: `python -m corater.llm <report> <corpus directory> <new output directory>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from corater.llm.queries import REPORTS
from corater.scratch import scratch_scope
from corater.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="corater.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="report", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir",
            help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
