"""Load parsed lines into typed tables.

Each loader takes materialized lines from `parse_files` or `parse_lines(...).stored()`. It writes the valid
rows under its output directory and the invalid lines to `quarantine` in the same directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from corater.operators.matrix import INTERACTION_KEYS, count_interactions
from corater.operators.pairs import PAIR_KEYS
from corater.sources.formats import ParsedLines
from corater.sources.tables import write_table

log = logging.getLogger(__name__)


def quarantine(lines: ParsedLines, path: str) -> int:
    """Write invalid lines with their raw text and rejection reason, and return the row count."""
    observation = Observation()
    write_table(lines.quarantined.observe(observation, F.count("*").alias("n")), path)
    log.info("%d lines quarantined in %s", observation.get["n"], path)
    return observation.get["n"]


def load_interactions(lines: ParsedLines, output: str) -> DataFrame:
    """Write `interactions` as (user_id, item_id, n_lines), ignoring any fields after the IDs."""
    quarantine(lines, f"{output}/quarantine")
    return write_table(
        count_interactions(lines.accepted, "n_lines"), f"{output}/interactions"
    )


def load_ratings(lines: ParsedLines, output: str) -> DataFrame:
    """Write `ratings` as (line_id, user_id, item_id, rating) from training or test lines, keeping duplicates."""
    quarantine(lines, f"{output}/quarantine")
    return write_table(
        lines.accepted.select("line_id", *INTERACTION_KEYS, "rating"),
        f"{output}/ratings",
    )


def load_truth_pairs(lines: ParsedLines, output: str) -> DataFrame:
    """Write `pairs` as (item_a, item_b, n_lines), preserving ID order and also grouping by `metric` if present."""
    quarantine(lines, f"{output}/quarantine")
    group_keys = ["metric", *PAIR_KEYS] if "metric" in lines.rows.columns else PAIR_KEYS
    return write_table(
        lines.accepted.groupBy(group_keys).agg(F.count("*").alias("n_lines")),
        f"{output}/pairs",
    )
