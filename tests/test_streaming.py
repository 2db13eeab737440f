"""Streaming tests and a harness that feeds a table in three micro-batches, with restarts and one replay."""

from __future__ import annotations
from unittest.mock import Mock

import pytest

from corater.functions.measures import Cosine, Jaccard
from corater.jobs.pair_table import PairTable
from corater.operators import incremental
from corater.operators.als import AlsSettings
from corater.sources.lines import stream_lines
from corater.sources.tables import read_table
from corater.streaming.ingest import RatingFileIngestJob
from tests import brute_force, made_up
from tests.comparison import assert_rows


class LandingDirectory:
    """A data directory in which one table arrives incrementally as three files."""

    def __init__(self, folder, tables, table):
        self.folder = folder
        self.table = table
        self.output = str(folder / "output")
        self.data_dir = made_up.write_tables(
            folder, {name: rows for name, rows in tables.items() if name != table}
        )
        self.parts = [tables[table][part::3] for part in range(3)]

    def land(self, part):
        made_up.write_rows(
            self.folder / f"{self.table}.parquet" / f"{part}.parquet",
            self.table,
            self.parts[part],
        )

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a failure between the write and the commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "output" / "checkpoint" / "commits" / name).unlink()

    def run(self, spark, query):
        for part in range(3):
            self.land(part)
            result = query(spark, self.data_dir, self.output)
            if part == 1:
                self.forget_commit(1)
        return result


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RatingFileIngestJob(spark, str(tmp_path / "output"))
    # The malformed line is synthetic test data.
    for name, text in (("a.csv", "1,2,3.0,0\n1,3,4.0,0\n"), ("b.csv", "1;2\n")):
        (landing_dir / name).write_text(f"user,item,rating,time\n{text}")
        job.catch_up(stream_lines(spark, str(landing_dir)))

    assert_rows(job.ledger(), [("a.csv", 1, 2, 0, 3.5), ("b.csv", 1, 0, 1, None)])
    assert_rows(
        job.ratings.read().drop("line_id"), [("a.csv", 1, 2, 3.0), ("a.csv", 1, 3, 4.0)]
    )
    assert_rows(job.quarantine.read().drop("line_id"), [("b.csv", "1;2", "bad_width")])


def test_pair_table_matches_full_search_for_each_update_strategy(
    spark, monkeypatch, tmp_path
):
    audiences = made_up.generate_random_audiences(seed=5)
    table = PairTable(spark, str(tmp_path), Jaccard())
    # With a one-word bitmap, the bound check produces many false positives.
    monkeypatch.setattr(incremental, "BITMAP_WORDS", 1)
    for version, cooccurrence_threshold in enumerate((0, 1000, 0, 1000)):
        monkeypatch.setattr(incremental, "FEW_MEETINGS", cooccurrence_threshold)
        snapshot = {
            item: {user for user in audiences[item] if (user + item) % 7 <= 3 + version}
            for item in audiences
        }
        table.add_ratings(version, made_up.create_interactions_df(spark, snapshot))
        expected = brute_force.find_similar_pairs(
            {item: users for item, users in snapshot.items() if users}, Jaccard()
        )
        assert_rows(table.read(), [(a, b, score) for a, b, _, score in expected])

    for measure in (Jaccard(0.9), Cosine()):
        with pytest.raises(ValueError, match="were found with"):
            PairTable(spark, str(tmp_path), measure)


def test_batch_reads_audiences_only_for_new_candidate_pairs(
    spark, monkeypatch, tmp_path
):
    history = {
        1: range(100),
        2: range(20, 100),
        3: range(99, 200),
        4: [500, 501],
        5: [501, 502],
    }
    table = PairTable(spark, str(tmp_path), Jaccard())
    table.add_ratings(0, made_up.create_interactions_df(spark, history))

    monkeypatch.setattr(incremental, "Audiences", Mock(wraps=incremental.Audiences))
    changes = table.add_ratings(
        1, made_up.create_interactions_df(spark, {2: [0], 3: [50], 5: [500]})
    )
    assert_rows(changes, [(1, 2, "updated", 0.8, 0.81), (4, 5, "added", None, 2 / 3)])
    assert_rows(
        incremental.Audiences.of.call_args.args[0].select("item_id").distinct(),
        [(4,), (5,)],
    )


def test_pair_is_removed_when_similarity_drops_below_threshold(spark, tmp_path):
    table = PairTable(spark, str(tmp_path), Jaccard())
    table.add_ratings(
        0,
        made_up.create_interactions_df(
            spark, {1: {1}, 2: {1}, 3: {2, 3}, 4: {2, 3}, 5: {4}, 6: {4}}
        ),
    )
    changes = table.add_ratings(
        1, made_up.create_interactions_df(spark, {1: {8, 9}, 3: {7}, 5: {4}})
    )
    assert_rows(changes, [(1, 2, "removed", 1.0, None), (3, 4, "updated", 1.0, 2 / 3)])
    assert_rows(table.read(), [(3, 4, 2 / 3), (5, 6, 1.0)])
