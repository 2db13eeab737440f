"""Shared helpers for loading query inputs from a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from corater.operators.matrix import INTERACTION_KEYS, distinct_interactions
from corater.operators.model import FactorModel, filter_valid_vectors
from corater.operators.pairs import deduplicate_pairs
from corater.operators.splits import exclude_holdout
from corater.scratch import new_folder
from corater.sources.tables import read_table

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new output folder."""
    folder = output or new_folder(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings, including duplicates and invalid rows."""
    return read_table(spark, data_dir, "ratings")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item interactions."""
    return distinct_interactions(ratings(spark, data_dir))


def known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editor-curated pairs of similar items, normalized and deduplicated."""
    return deduplicate_pairs(read_table(spark, data_dir, "known_pairs"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, item) pairs in the holdout set."""
    return distinct_interactions(read_table(spark, data_dir, "holdout_ratings"))


def load_training_ratings(
    spark: SparkSession, data_dir: str, only_zero_ratings: bool = False
) -> DataFrame:
    """Load the valid ratings, excluding holdout pairs (only their zero-rated rows if `only_zero_ratings` is set)."""
    ratings_df = ratings(spark, data_dir).select(*INTERACTION_KEYS, "rating")
    return exclude_holdout(
        ratings_df, read_table(spark, data_dir, "holdout_ratings"), only_zero_ratings
    )


def load_training_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interactions, excluding holdout pairs."""
    return interactions(spark, data_dir).join(
        requests(spark, data_dir), INTERACTION_KEYS, "left_anti"
    )


def stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the stored factor model, keeping only valid vectors."""
    user_factors, item_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "item_factors")
    )
    return FactorModel.from_tables(user_factors, item_factors)


def load_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid item vectors from the stored model."""
    return filter_valid_vectors(read_table(spark, data_dir, "item_factors"))


def score_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings that the stored model can score, with their predictions."""
    return stored_model(spark, data_dir).score(
        read_table(spark, data_dir, "holdout_ratings")
    )
