"""Filtering, profiling and encoding of the sparse user-item matrix.

*Ratings* are raw input rows. *Interactions* are distinct (user_id, item_id) pairs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.values import (
    explode_rows,
    is_finite,
    count_unordered_pairs,
    total,
    utc_day,
)
from corater.operators.numbering import with_position
from corater.operators.skew import enrich_by_key

INTERACTION_KEYS = ["user_id", "item_id"]
ENTITY_KINDS = ("user", "item")


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user_id or item_id."""
    return ratings.filter(F.isnotnull("user_id") & F.isnotnull("item_id"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, even if it is outside the rating scale."""
    return drop_null_ids(ratings).filter(is_finite("rating"))


def distinct_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, item_id) pairs, regardless of rating."""
    return drop_null_ids(ratings).select(INTERACTION_KEYS).distinct()


def transpose(df: DataFrame) -> DataFrame:
    """Swap user_id and item_id so that any item operator can be applied to users."""
    return df.withColumns({"user_id": F.col("item_id"), "item_id": F.col("user_id")})


def count_interactions(ratings: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Count the rows for each non-null (user_id, item_id) pair."""
    return (
        drop_null_ids(ratings)
        .groupBy(INTERACTION_KEYS)
        .agg(F.count("*").alias(count_col))
    )


def get_latest_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid rating per user and item, followed by any `extra_aggs`. Supports streaming input.

    Ratings are ordered by `rated_at`, with nulls treated as earliest. Ties go to the higher rating.
    """
    latest = (
        filter_valid_ratings(ratings)
        .groupBy(INTERACTION_KEYS)
        .agg(F.max(F.struct("rated_at", "rating")).alias("kept"), *extra_aggs)
    )
    return latest.select(
        *INTERACTION_KEYS,
        "kept.rating",
        "kept.rated_at",
        *latest.drop(*INTERACTION_KEYS, "kept").columns,
    )


def arrived_in_last_month(ratings: DataFrame) -> Column:
    """Build a predicate for rows that arrived in the UTC calendar month of the latest `arrived_at`."""
    latest_day = ratings.agg(utc_day(F.max("arrived_at"))).first()[0]
    if latest_day is None:
        return F.lit(False)
    return F.col("arrived_at") >= F.lit(
        datetime(latest_day.year, latest_day.month, 1, tzinfo=timezone.utc)
    )


def find_new_items(ratings: DataFrame) -> DataFrame:
    """Return the items whose interactions all arrived in the table's latest calendar month."""
    is_new = F.every(arrived_in_last_month(ratings)).alias("is_new")
    return (
        drop_null_ids(ratings)
        .groupBy("item_id")
        .agg(is_new)
        .filter("is_new")
        .select("item_id")
    )


def count_users(ratings: DataFrame) -> DataFrame:
    """Return one row with `n_users`, the exact number of distinct users with an interaction."""
    return drop_null_ids(ratings).agg(F.count_distinct("user_id").alias("n_users"))


def degrees(df: DataFrame, key: str | list[str], count_col: str) -> DataFrame:
    """Count the rows per `key`, typically a user or item id."""
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def entity_degrees(df: DataFrame, count_col: str) -> DataFrame:
    """Count the rows per user and per item in one pass, as (kind, entity_id, `count_col`)."""
    entities = df.select(
        explode_rows(
            {"kind": kind, "entity_id": F.col(f"{kind}_id")} for kind in ENTITY_KINDS
        )
    )
    return entities.groupBy("kind", "entity_id").agg(F.count("*").alias(count_col))


def select_entity_kind(entities: DataFrame, kind: str) -> DataFrame:
    """Filter a table keyed by (kind, entity_id) to one `kind`, renaming entity_id to user_id or item_id."""
    return (
        entities.filter(F.col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("entity_id", f"{kind}_id")
    )


def profile_matrix(interactions: DataFrame) -> DataFrame:
    """Return one row of size and skew statistics for the matrix.

    `co_rating_pairs` is the number of unordered item pairs that a self-join on user_id would produce.
    """
    user_degree, item_degree = (
        F.when(F.col("kind") == kind, F.col("degree")) for kind in ENTITY_KINDS
    )
    return entity_degrees(interactions, "degree").agg(
        F.count(user_degree).alias("n_users"),
        F.count(item_degree).alias("n_items"),
        total(user_degree).alias("n_interactions"),
        F.try_divide(
            total(user_degree),
            F.count(user_degree).cast("double") * F.count(item_degree),
        ).alias("density"),
        F.coalesce(F.max(item_degree), F.lit(0)).alias("max_item_users"),
        F.coalesce(F.max(user_degree), F.lit(0)).alias("max_user_items"),
        total(count_unordered_pairs(user_degree)).alias("co_rating_pairs"),
    )


def item_sets(interactions: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Collect each item's users into chunks in ascending order, as (item_id, chunk, users, n_users).

    User positions come from a single range-partitioned sort of the matrix, so even the most popular item is
    spread across tasks and never collected into one row.
    """
    indexed = with_position(interactions, "item_id", "user_id")
    item_offsets = indexed.groupBy("item_id").agg(
        F.min("position").alias("start"), F.count("*").alias("n_users")
    )
    chunk = (
        F.floor((F.col("position") - F.col("start")) / chunk_size)
        .cast("int")
        .alias("chunk")
    )
    chunks = enrich_by_key(indexed, item_offsets, "item_id").groupBy(
        "item_id", chunk, "n_users"
    )
    users = F.sort_array(F.collect_list("user_id")).alias("users")
    return chunks.agg(users).select("item_id", "chunk", "users", "n_users")


def build_dense_id_map(ratings: DataFrame) -> DataFrame:
    """Return (kind, source_id, dense_id), numbering users and items separately from 0 in source id order."""
    indexed = with_position(
        entity_degrees(drop_null_ids(ratings), "n").drop("n"), "kind", "entity_id"
    )
    n_items = indexed.filter(F.col("kind") == "item").agg(F.count("*")).scalar()
    dense_id = F.col("position") - F.when(F.col("kind") == "user", n_items).otherwise(0)
    return indexed.select(
        "kind", F.col("entity_id").alias("source_id"), dense_id.alias("dense_id")
    )


def with_dense_ids(ratings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace user and item ids with dense ids from `build_dense_id_map`, dropping rows with a null source id."""
    df = drop_null_ids(ratings)
    for kind in ENTITY_KINDS:
        join_key = f"{kind}_id"
        id_lookup = select_entity_kind(
            id_map.withColumnRenamed("source_id", "entity_id"), kind
        )
        df = (
            enrich_by_key(df, id_lookup, join_key)
            .withColumn(join_key, F.col("dense_id"))
            .drop("dense_id")
        )
    return df


def to_binary_vectors(interactions: DataFrame) -> DataFrame:
    """Encode items as sparse binary vectors over all users: one (item_id, user_index, vector_size, norm) per nonzero."""
    users = with_position(interactions.select("user_id").distinct(), "user_id")
    entries = enrich_by_key(
        enrich_by_key(interactions, users, "user_id"),
        degrees(interactions, "item_id", "size"),
        "item_id",
    )
    return entries.select(
        "item_id",
        F.col("position").alias("user_index"),
        users.agg(F.count("*")).scalar().alias("vector_size"),
        F.sqrt("size").alias("norm"),
    )
