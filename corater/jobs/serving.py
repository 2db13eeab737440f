"""Batch inference on text files with a saved factor model, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.jobs.loading import quarantine
from corater.operators.model import SCORED, FactorModel
from corater.operators.retrieval import recommend_top_items
from corater.scratch import materialize_measured
from corater.sources.formats import INTERACTION_FORMAT, parse_files
from corater.sources.sinks import invalidate_report, write_predictions, write_report
from corater.sources.tables import write_table


def predict_files(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output: str,
    strict: bool = False,
) -> dict[str, int]:
    """Predict a rating for each `user,item` line and return the report counts.

    Writes sorted `predictions` to the output directory, along with requests the model cannot score in `unanswered`,
    invalid lines in `quarantine` and finally `report`.
    """
    model = FactorModel.load(spark, model_path)
    lines = parse_files(spark, requests_path, INTERACTION_FORMAT, strict)
    is_scored = F.col("status") == SCORED
    results, (n_requests, n_scored) = materialize_measured(
        model.answer(lines.accepted), F.count("*"), F.count_if(is_scored)
    )
    invalidate_report(spark, f"{output}/report")
    write_predictions(results.filter(is_scored), f"{output}/predictions")
    write_table(results.filter(~is_scored).drop("prediction"), f"{output}/unanswered")
    n_quarantined = quarantine(lines, f"{output}/quarantine")
    report = {
        "n_requests": n_requests,
        "n_scored": n_scored,
        "n_quarantined": n_quarantined,
    }
    write_report(spark, report, f"{output}/report")
    return report


def recommend_files(
    spark: SparkSession,
    model_path: str,
    ratings_path: str,
    output: str,
    k: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Write and return each user's top `k` `recommendations`, excluding items they rated in the input files."""
    model = FactorModel.load(spark, model_path)
    lines = parse_files(spark, ratings_path, INTERACTION_FORMAT, strict)
    quarantine(lines, f"{output}/quarantine")
    return write_table(
        recommend_top_items(model, lines.accepted, k), f"{output}/recommendations"
    )
