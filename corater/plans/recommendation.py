"""Recommendation and prediction queries based on popularity, item or user similarity, or the stored model.

`place` is the 1-based rank, with ties broken by ascending id. An item is unseen if the user has no row
for it in `ratings`, regardless of rating value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard
from corater.operators import evaluation, neighbourhood, retrieval, unseen
from corater.operators.audiences import exclude_interactions
from corater.operators.model import DEFAULT_RANK, explode_vectors
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources.tables import write_table

HIT_CUTOFFS = (1, 5, 10)


def popular_unseen_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend the `k` most popular unseen items per user, as a fallback and a baseline for other recommenders.

    Returns (user_id, place, item_id, n_users).
    """
    return unseen.recommend_popular_items(inputs.interactions(spark, data_dir), k)


def recommend_from_similar_items(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, k: int = 10
) -> DataFrame:
    """Recommend up to `k` unseen items per user, each explained by a similar item in the user's history.

    An item's score is its highest Jaccard similarity to any of the user's items, and must be at least `threshold`.
    Returns (user_id, place, item_id, score, because_item_id).
    """
    return neighbourhood.recommend_from_similar_items(
        inputs.ratings(spark, data_dir), Jaccard(threshold), k
    )


def similar_items_hit_rate(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the hit rate of item-based recommendations on the held-out interactions.

    All holdout pairs are excluded from the training data. Returns (k, n_test, n_hits, hit_rate) at cutoffs of 1, 5
    and 10.
    """
    training = materialize(inputs.load_training_interactions(spark, data_dir))
    recommendations = neighbourhood.recommend_from_similar_items(
        training, Jaccard(threshold), max(HIT_CUTOFFS)
    )
    return evaluation.hit_rate(
        recommendations, inputs.requests(spark, data_dir), HIT_CUTOFFS
    )


def compare_recommenders(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, k: int = 10
) -> DataFrame:
    """Evaluate the popularity, item-based and stored-model recommenders on the same holdout set.

    Hit rate is biased towards popular items, so user coverage, item coverage and mean item popularity are also
    reported. Returns (recommender, n_users, n_items, mean_popularity, n_hits, n_test, hit_rate).
    """
    holdout_pairs = materialize(inputs.requests(spark, data_dir))
    training = materialize(
        exclude_interactions(inputs.ratings(spark, data_dir), holdout_pairs)
    )

    def evaluate(name: str, recommendations: DataFrame) -> DataFrame:
        metrics = evaluation.evaluate_recommendations(
            recommendations, training, holdout_pairs
        )
        return materialize(metrics.select(F.lit(name).alias("recommender"), "*"))

    results = run_in_parallel(
        spark,
        lambda: evaluate("popularity", unseen.recommend_popular_items(training, k)),
        lambda: evaluate(
            "similar_items",
            neighbourhood.recommend_from_similar_items(training, Jaccard(threshold), k),
        ),
        lambda: evaluate(
            "stored_model",
            retrieval.recommend_top_items(
                inputs.stored_model(spark, data_dir), training, k
            ),
        ),
    )
    return reduce(lambda acc, df: acc.union(df), results)


def neighbour_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict held-out ratings from the user's own ratings of similar items, weighted by binary cosine similarity.

    Returns (user_id, item_id, n_neighbours, prediction) for the holdout pairs whose user rated a similar item
    in the training set.
    """
    training = inputs.load_training_ratings(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    return neighbourhood.neighbour_predictions(training, requests, Cosine(threshold))


def similar_user_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Predict held-out ratings from similar users' ratings of the item, weighted by Jaccard similarity.

    Users are compared as in `similar_users`, excluding the holdout. Returns (user_id, item_id, n_neighbours,
    prediction) for the holdout pairs whose item was rated by a similar user.
    """
    training = inputs.load_training_ratings(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    return neighbourhood.similar_user_predictions(
        training, requests, Jaccard(threshold), min_items
    )


def cold_item_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Impute vectors for cold-start items missing from the stored model, using items with similar user sets.

    Each vector is the mean of the neighbours' vectors, weighted by binary cosine similarity. Returns one row per
    element, as (item_id, dim, value, n_donors).
    """
    ratings = inputs.ratings(spark, data_dir)
    item_vectors = inputs.load_item_vectors(spark, data_dir)
    imputed_vectors = neighbourhood.cold_item_vectors(
        ratings, item_vectors, DEFAULT_RANK, Cosine(threshold)
    )
    return explode_vectors(imputed_vectors, "item_id", "n_donors")


def recommend_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend the top `k` unseen items by predicted rating for every user in the stored model.

    The search is exact. Writes `recommendations` and returns them as (user_id, place, item_id, score).
    """
    top_items = retrieval.recommend_top_items(
        inputs.stored_model(spark, data_dir), inputs.ratings(spark, data_dir), k
    )
    return write_table(
        top_items, f"{resolve_output_folder(spark, output)}/recommendations"
    )


def likely_fans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top `k` users by predicted rating for every item in the stored model, excluding users who rated it.

    The search is exact. Returns (item_id, place, user_id, score).
    """
    return retrieval.recommend_top_users(
        inputs.stored_model(spark, data_dir), inputs.ratings(spark, data_dir), k
    )


def factor_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each item's `k` nearest neighbours in the stored model's latent space, even if they share no users.

    Returns (item_id, place, neighbour_id, similarity), ranked by cosine similarity. The search is exact.
    """
    return retrieval.find_factor_neighbours(
        inputs.load_item_vectors(spark, data_dir), DEFAULT_RANK, k
    )
