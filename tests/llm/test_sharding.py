from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corater.llm import queries, sharding
from corater.llm.distributions import sample_hypergeometric
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows, collect_rows

REPORT = queries.shuffled_shards


def assert_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_each_row_a_unique_shard_slot(corpus, corpus_report):
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in corpus.texts]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert_rows(corpus_report.drop_columns(["shard", "slot"]), expected)
    assert_balanced_and_contiguous(
        collect_rows(corpus_report.select(["shard", "slot"])), 24
    )


@pytest.mark.parametrize(
    "n_all, n_marked, n_drawn", [(20, 7, 12), (9, 8, 8), (5000, 2000, 900), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, n_all, n_marked, n_drawn):
    n_samples = 20_000
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (n_all, n_marked, n_drawn)), [F.col("id")]
    )
    observed_counts = dict(
        collect_rows(spark.range(n_samples).groupBy(sample_col).count())
    )
    for k in range(n_drawn + 1):
        probability = (
            math.comb(n_marked, k)
            * math.comb(n_all - n_marked, n_drawn - k)
            / math.comb(n_all, n_drawn)
        )
        assert abs(
            observed_counts.pop(k, 0) - n_samples * probability
        ) <= 5 * math.sqrt(n_samples * probability) + (probability > 0)
    assert not observed_counts


def test_communication_matrix_has_exact_marginals_and_uniform_permutation_variance(
    spark,
):
    sizes = np.array([400 + 37 * i for i in range(70)])
    n_shards = 13
    sizes_df = create_small_table(
        spark, enumerate(sizes.tolist()), "partition long, count long"
    )
    matrix = np.diff(
        [
            bounds
            for _, bounds in sorted(
                collect_rows(
                    sharding.build_communication_matrix(sizes_df, 70, n_shards, 1)
                )
            )
        ]
    )
    assert (matrix.sum(axis=1) == sizes).all() and np.ptp(matrix.sum(axis=0)) <= 1

    expected = sizes[:, None] / n_shards
    degrees_of_freedom = (len(sizes) - 1) * (n_shards - 1)
    assert abs(
        ((matrix - expected) ** 2 / expected).sum() - degrees_of_freedom
    ) < 4 * math.sqrt(2 * degrees_of_freedom)


def test_shuffle_order_is_uncorrelated_and_deterministic_per_seed(
    spark, monkeypatch, configure
):
    def run_shuffle(seed):
        return sorted(
            collect_rows(
                sharding.shuffle_into_shards(
                    spark.range(6001, numPartitions=5), 4, seed
                )
            )
        )

    seed_0_rows = run_shuffle(0)
    seed_1_rows = run_shuffle(1)
    assert_balanced_and_contiguous([row[1:] for row in seed_0_rows], 4)
    correlations = np.corrcoef(np.hstack([seed_0_rows, np.array(seed_1_rows)[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.05

    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert run_shuffle(0) == seed_0_rows


def test_shard_files_are_sorted_by_slot(clashing_docs, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(clashing_docs, 3), str(tmp_path / "shards")
    )
    rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        shard_rows = [
            row
            for path in sorted(shard_dir.glob("part-*"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row.pop("slot") for row in shard_rows] == list(range(len(shard_rows)))
        rows += [tuple(row.values()) for row in shard_rows]
    assert_rows(clashing_docs.drop("shard", "slot"), rows)
