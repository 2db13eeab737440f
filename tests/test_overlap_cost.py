"""Test the cost of computing overlap between items with few users and a very popular item."""

from __future__ import annotations

from pyspark.sql import functions as F

from corater.operators.audiences import Audiences
from tests.comparison import assert_rows


def test_single_user_is_not_intersected_with_large_chunk(spark, monkeypatch):
    original_intersect = F.array_intersect

    def guarded_intersect(chunk, users):
        is_wasteful = (F.size(users) == 1) & (F.size(chunk) > 100)
        return F.when(
            is_wasteful, F.raise_error("a part was scanned for one user")
        ).otherwise(original_intersect(chunk, users))

    monkeypatch.setattr(F, "array_intersect", guarded_intersect)
    popular_df = spark.range(5000).withColumn("item", F.lit(1))
    small_df = spark.range(4980, 5030).withColumn("item", F.lit(2))
    audiences = Audiences.of(popular_df.union(small_df).toDF("user_id", "item_id"))
    pairs_df = spark.createDataFrame([(1, 2), (1, 3)], "item_a long, item_b long")
    assert_rows(
        audiences.measure(pairs_df).select("item_b", "n_shared"), [(2, 20), (3, 0)]
    )
