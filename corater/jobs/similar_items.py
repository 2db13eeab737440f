"""Find similar item pairs in raw rating lines, write them to sorted files, and report precision and recall.

The job writes `pairs`, invalid lines in `quarantine` and `truth_quarantine`, and finally `report` to the output directory.
Any previous report is invalidated first, so a report with metrics is always consistent with the other outputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from corater.functions.measures import SimilarityMeasure
from corater.jobs.loading import quarantine
from corater.operators import lsh
from corater.operators.pairs import (
    order_pair_ids_lexicographically,
    compute_precision_recall,
)
from corater.operators.schemes import LSHScheme
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources import sinks
from corater.sources.formats import (
    INTERACTION_FORMAT,
    PAIR_FORMAT,
    ParsedLines,
    parse_files,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """The published pairs and their report metrics."""

    pairs: DataFrame
    report: dict[str, Any]


def search_files(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    measure: SimilarityMeasure,
    scheme: LSHScheme | None = None,
    truth_path: str | None = None,
    strict: bool = False,
) -> SearchResult:
    """Run `search_lines` on text files or directories. With `strict`, an invalid line fails the job."""
    truth_lines = (
        parse_files(spark, truth_path, PAIR_FORMAT, strict) if truth_path else None
    )
    lines = parse_files(spark, ratings_path, INTERACTION_FORMAT, strict)
    return search_lines(lines, output, measure, scheme, truth_lines)


def search_lines(
    lines: ParsedLines,
    output: str,
    measure: SimilarityMeasure,
    scheme: LSHScheme | None = None,
    truth_lines: ParsedLines | None = None,
) -> SearchResult:
    """Run a banded LSH search on materialized lines and publish the pairs, evaluated against ground truth if given."""
    sinks.invalidate_report(lines.rows.sparkSession, f"{output}/report")
    pairs, n_quarantined, _ = run_in_parallel(
        lines.rows.sparkSession,
        lambda: lsh.similar_items(lines.accepted, measure, scheme),
        lambda: quarantine(lines, f"{output}/quarantine"),
        lambda: (
            quarantine(truth_lines, f"{output}/truth_quarantine")
            if truth_lines
            else None
        ),
    )
    return publish_pairs(
        pairs,
        output,
        truth_lines.accepted if truth_lines else None,
        n_quarantined=n_quarantined,
    )


def publish_pairs(
    pairs: DataFrame,
    output: str,
    truth_pairs: DataFrame | None = None,
    **extra_metrics: Any,
) -> SearchResult:
    """Write pairs with lexicographically ordered IDs, and report the first three, quality metrics and `extra_metrics`."""
    spark = pairs.sparkSession
    pairs = materialize(
        order_pair_ids_lexicographically(pairs.select("item_a", "item_b", "similarity"))
    )
    sinks.invalidate_report(spark, f"{output}/report")
    _, first_pairs, quality_metrics = run_in_parallel(
        spark,
        lambda: sinks.write_pairs(pairs, f"{output}/pairs"),
        lambda: [list(row) for row in sinks.preview_pairs(pairs).collect()],
        lambda: (
            {"n_found": pairs.count()}
            if truth_pairs is None
            else compute_precision_recall(pairs, truth_pairs).first().asDict()
        ),
    )
    report = {"first_pairs": first_pairs, **quality_metrics, **extra_metrics}
    sinks.write_report(spark, report, f"{output}/report")
    log.info("Pairs written to %s: %s", output, report)
    return SearchResult(pairs, report)
