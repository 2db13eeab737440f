"""Test that work on a hot key scales roughly with its row count and is spread across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corater.functions.measures import Cosine, Jaccard
from corater.operators import (
    graph,
    lsh,
    nearest,
    retrieval,
    search_cost,
    search_quality,
)
from corater.operators.exact_search import find_exact_similar_items
from corater.operators.schemes import AffineScheme
from corater.operators.skew import skew_join, salted_join, top_k
from corater.plans import matrix as matrix_plans
from corater.sources.sinks import sort_predictions
from tests.comparison import assert_rows

# Enumerating all pairs of this many items would produce five billion rows.
N_ITEMS = 100_000


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def one_user_has_everything(spark):
    """Return interactions in which every item has user 0 and two users unique to it."""
    users = F.array(F.lit(0), 2 * F.col("id") + 1, 2 * F.col("id") + 2)
    return spark.range(N_ITEMS).select(
        F.explode(users).alias("user_id"), F.col("id").alias("item_id")
    )


@pytest.fixture
def skewed_rows(spark, configure):
    """Disable automatic broadcast joins and return a DataFrame in which one key has a third of the rows."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_skew_join_splits_partitions_between_aggregations(skewed_rows):
    key_counts = skewed_rows.groupBy("key").count()

    def uses_skew_join(joined):
        return "skew=true" in get_executed_plan(
            joined.groupBy("key").agg(F.max(F.col("value") / F.col("count")))
        )

    assert uses_skew_join(skew_join(skewed_rows, key_counts, "key"))
    assert not uses_skew_join(skewed_rows.join(key_counts, "key"))


def test_chained_skew_joins_on_same_key_both_split_partitions(skewed_rows):
    min_df, max_df = (
        skewed_rows.groupBy("key").agg(agg_fn("value")) for agg_fn in (F.min, F.max)
    )
    assert (
        get_executed_plan(
            skew_join(skew_join(skewed_rows, min_df, "key"), max_df, "key")
        ).count("skew=true")
        == 2
    )
    assert "skew=true" not in get_executed_plan(
        skewed_rows.join(min_df, "key").join(max_df, "key")
    )


def test_sort_spreads_duplicate_predictions_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = spark.range(8000).select(
        *(F.lit(1).alias(name) for name in ("user_id", "item_id", "prediction"))
    )
    assert max(count_rows_per_partition(sort_predictions(duplicates))) < 2000


def test_salted_join_spreads_hot_key_across_partitions(spark):
    # The key is always 0 but is computed, since the optimizer would fold a literal out of the join condition.
    df = spark.range(6000).select(
        F.shiftright("id", 20).alias("key"), F.lit(6000).alias("n"), "id"
    )
    joined = salted_join(
        df, df.withColumnRenamed("id", "other"), ["key"], key_rows="n", dealt_id="id"
    )
    partition_sizes = count_rows_per_partition(joined)
    assert (
        sum(partition_sizes) == 6000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert "row_number(), 3, Partial" in get_executed_plan(top_k(df, "key", ["id"], 3))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_executed_plan(matrix_plans.distinct_interactions(spark, small_tables))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_exact_search_with_hot_user_avoids_enumerating_pairs(one_user_has_everything):
    assert find_exact_similar_items(one_user_has_everything, Jaccard()).isEmpty()


def test_threshold_sweep_with_hot_user_avoids_enumerating_pairs(
    spark, one_user_has_everything
):
    truth_pairs = spark.createDataFrame(
        [(1, 2), (2, 1), (3, -1)], "item_a long, item_b long"
    )
    sweep = search_quality.threshold_sweep(one_user_has_everything, truth_pairs, [30])
    n_pairs = N_ITEMS * (N_ITEMS - 1) // 2
    assert_rows(
        sweep.select("metric", "n_found", "n_matched"),
        [("cosine", n_pairs, 1), ("jaccard", 0, 0)],
    )


@pytest.fixture
def two_users_have_everything(spark):
    """Give every item users 0 and 1 plus a unique user, so each pair has Jaccard similarity 1/2 and cosine 2/3."""
    users = F.array(F.lit(0), F.lit(1), F.col("id") + 2)
    return spark.range(N_ITEMS).select(
        F.explode(users).alias("user_id"), F.col("id").alias("item_id")
    )


def test_recall_with_hot_users_avoids_enumerating_pairs(
    spark, two_users_have_everything
):
    # Hash 0 is the smallest user id, so with a band width of 1 every pair is a candidate.
    scheme = AffineScheme(bands=10, width=1)
    n_pairs = N_ITEMS * (N_ITEMS - 1) // 2
    truth_pairs = spark.createDataFrame(
        [(1, 2), (2, 1), (3, -1)], "item_a long, item_b long"
    )
    evaluation = search_quality.evaluate_search(
        two_users_have_everything, truth_pairs, Cosine(), scheme
    )
    assert_rows(evaluation, [(n_pairs, 2, 1, 1 / n_pairs, 0.5)])
    sweep = search_quality.sweep_band_widths(
        two_users_have_everything, Jaccard(), [scheme]
    )
    assert_rows(sweep, [(1, n_pairs, n_pairs, n_pairs, 1.0)])
    recall_by_bin = search_quality.compute_recall_by_similarity(
        two_users_have_everything, Cosine(), scheme
    )
    assert_rows(recall_by_bin.filter("n_true > 0"), [(6, n_pairs, n_pairs, 1.0)])


def test_item_grouping_with_hot_user_avoids_enumerating_pairs(one_user_has_everything):
    groups = graph.similar_item_groups(one_user_has_everything, Jaccard(0.2))
    assert_rows(
        groups.groupBy("group_id", "group_size").count(), [(0, N_ITEMS, N_ITEMS)]
    )


def test_hot_user_contributes_only_top_k_neighbours(one_user_has_everything):
    neighbours = nearest.top_similar_items(one_user_has_everything, k=2)
    neighbour_counts = neighbours.groupBy("neighbour_id", "similarity").count()
    assert_rows(
        neighbour_counts, [(0, 0.2, N_ITEMS - 1), (1, 0.2, N_ITEMS - 1), (2, 0.2, 2)]
    )


def test_lsh_with_all_items_in_one_bucket_avoids_enumerating_pairs(
    one_user_has_everything,
):
    scheme = AffineScheme(bands=10, width=5, cap=0)
    assert lsh.similar_items(one_user_has_everything, Jaccard(), scheme).isEmpty()
    signatures = lsh.minhash_signatures(
        one_user_has_everything, scheme.fitted(one_user_has_everything)
    )
    assert (
        search_cost.count_candidates(signatures, scheme) == N_ITEMS * (N_ITEMS - 1) // 2
    )


def test_grouping_duplicate_items_avoids_enumerating_pairs(spark):
    duplicates = spark.range(N_ITEMS).select(
        F.explode(F.lit([1, 2, 3])).alias("user_id"), F.col("id").alias("item_id")
    )
    assert_rows(
        graph.similar_item_groups(duplicates, Jaccard()).drop("item_id").distinct(),
        [(0, N_ITEMS)],
    )


def test_dot_product_ties_are_broken_by_id_at_scale(spark):
    # All targets have the same vector, half the queries are zero, and each query excludes its own id.
    ids = spark.range(N_ITEMS)
    targets, queries = (
        ids.select("id", F.array(value.cast("float")))
        for value in (F.lit(1), F.col("id") % 2)
    )
    matches = retrieval.top_k_by_dot_product(
        queries, targets, rank=1, k=2, excluded=ids.select("id", "id")
    )
    assert_rows(
        matches.groupBy("target_id").count(),
        [(0, N_ITEMS - 1), (1, N_ITEMS - 1), (2, 2)],
    )
