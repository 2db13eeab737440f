"""Queries that profile, encode, prune and split the user-item matrix.

Rows of `ratings` with a null id are ignored throughout. Training and test sets also require a finite rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators import graph, matrix, splits
from corater.operators.matrix import INTERACTION_KEYS
from corater.plans import inputs
from corater.plans.inputs import resolve_output_folder
from corater.scratch import materialize
from corater.session import run_in_parallel
from corater.sources import sinks
from corater.sources.tables import read_table, write_table


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings to one row per user-item pair, with the number of source rows.

    Rows with a missing or invalid rating are also counted. Returns (user_id, item_id, n_rows).
    """
    return matrix.count_interactions(inputs.ratings(spark, data_dir))


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct users, which is the modulus of the affine hashes.

    Returns one row with n_users.
    """
    return matrix.count_users(inputs.ratings(spark, data_dir))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the matrix's size and density, and the skew that drives search cost.

    Returns one row of (n_users, n_items, n_interactions, density, max_item_users, max_user_items, co_rating_pairs).
    `co_rating_pairs` is the number of rows produced by enumerating every user's item pairs.
    """
    return matrix.profile_matrix(inputs.interactions(spark, data_dir))


def item_sets(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Aggregate each item's users into sorted arrays, chunked to bound the row size of popular items.

    Returns (item_id, chunk, users, n_users), where `chunk` is zero-based and `n_users` is the size of the full set.
    """
    return matrix.item_sets(inputs.interactions(spark, data_dir), chunk_size)


def item_user_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_size: int = 1000,
) -> DataFrame:
    """Write the chunked user sets to a table.

    Writes `item_sets` and returns (item_id, chunk, users, n_users).
    """
    return write_table(
        item_sets(spark, data_dir, chunk_size),
        f"{resolve_output_folder(spark, output)}/item_sets",
    )


def dense_id_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map users and items to contiguous zero-based ids, and write the mapping and the remapped ratings.

    The mapping preserves id order. Writes `id_map` and `ratings`, and returns (kind, source_id, dense_id).
    """
    ratings = inputs.ratings(spark, data_dir)
    output = resolve_output_folder(spark, output)
    id_map = write_table(matrix.build_dense_id_map(ratings), f"{output}/id_map")
    write_table(matrix.with_dense_ids(ratings, id_map), f"{output}/ratings")
    return id_map


def binary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each item as a sparse binary vector over all users, with its L2 norm.

    Returns (item_id, user_index, vector_size, norm) for each nonzero entry. Users are indexed from 0 in id order.
    """
    return matrix.to_binary_vectors(materialize(inputs.interactions(spark, data_dir)))


def dense_core(spark: SparkSession, data_dir: str, min_degree: int = 5) -> DataFrame:
    """Find the k-core, in which every user and item has at least `min_degree` interactions.

    Removing a user or item can push others below the minimum, so pruning repeats until convergence. Returns (user_id,
    item_id, n_user_items, n_item_users), with degrees counted within the k-core.
    """
    return graph.find_k_core(inputs.interactions(spark, data_dir), min_degree)


def exclude_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_zero_ratings: bool = False,
) -> DataFrame:
    """Write the training ratings, excluding holdout pairs (only their zero-rated rows if `only_zero_ratings` is set).

    Writes `training` and returns (user_id, item_id, rating), including duplicates.
    """
    training = inputs.load_training_ratings(spark, data_dir, only_zero_ratings)
    return write_table(training, f"{resolve_output_folder(spark, output)}/training")


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure holdout leakage into the ratings, and the cold-start pairs left once it is removed.

    Returns (leaked, user_known, item_known, n_pairs, n_test_rows, n_leaked_rows, n_zero_rows) for each combination of
    the flags. A pair is leaked if it is in `ratings`, and an id is known if it has training rows outside the holdout.
    """
    return splits.audit_leakage(
        inputs.ratings(spark, data_dir), read_table(spark, data_dir, "holdout_ratings")
    )


def leave_last_out_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a train/test split that holds out each user's most recently rated item.

    Only the latest rating of each pair is kept, and users with a single item are excluded from the test set. Writes
    `train` and `test`, and returns (user_id, item_id, rating, split).
    """
    split_df = materialize(splits.leave_last_out(inputs.ratings(spark, data_dir)))
    _write_split(split_df, resolve_output_folder(spark, output))
    return split_df.select(*INTERACTION_KEYS, "rating", "split")


def random_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible random train/test split, with no user-item pair in both sets.

    A pair's assignment depends only on its ids and the seed, so it is stable as the table grows. Writes `train` and
    `test`, and returns (user_id, item_id, n_rows, split).
    """
    split_df = splits.random_holdout(inputs.ratings(spark, data_dir), test_share, seed)
    _write_split(split_df, resolve_output_folder(spark, output))
    return (
        split_df.groupBy(*INTERACTION_KEYS, "split")
        .agg(F.count("*").alias("n_rows"))
        .select(*INTERACTION_KEYS, "n_rows", "split")
    )


def last_month_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a train/test split that holds out the last month by arrival time, to prevent temporal leakage.

    A row from that UTC month is marked 'rerated' and excluded from both sets if its pair was rated earlier. Writes
    `train` and `test`, and returns (user_id, item_id, rating, split), including duplicates.
    """
    ratings = inputs.ratings(spark, data_dir)
    split_df = splits.time_holdout(ratings, matrix.arrived_in_last_month(ratings))
    _write_split(split_df, resolve_output_folder(spark, output))
    return split_df.select(*INTERACTION_KEYS, "rating", "split")


def _write_split(rows: DataFrame, output: str) -> None:
    train, test = splits.get_train_test(rows)
    run_in_parallel(
        rows.sparkSession,
        lambda: sinks.write_train_ratings(train, f"{output}/train"),
        lambda: sinks.write_test_ratings(test, f"{output}/test"),
    )
