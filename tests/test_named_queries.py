"""Run every named query on typical, edge-case and empty tables, comparing with reference SQL where available."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

import pyarrow as pa
import pytest

from corater.operators import audiences, copies, exact_search, lsh
from corater.plans.catalogue import get_named_queries
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES = get_named_queries()

# Queries that use a different code path for large sets, many duplicates or skewed buckets.
SKEW_AWARE_QUERIES = (
    "bulk_purchase_similar_parts",
    "candidate_pairs",
    "cold_item_vectors",
    "lsh_band_sweep",
    "lsh_recall_by_similarity",
    "minhash_signatures",
    "neighbour_predictions",
    "new_item_matches",
    "pair_precision_recall",
    "pair_rating_agreement",
    "recommend_from_similar_items",
    "refresh_similar_pairs",
    "score_known_pairs",
    "similar_item_groups",
    "similar_user_groups",
    "similar_user_predictions",
    "similar_users",
    "threshold_sweep",
    "top_similar_items",
)


def test_docs_list_every_query_with_docstring_summary():
    lines = (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    expected = [
        f"| `{name}` | {inspect.getdoc(query).splitlines()[0]} |"
        for name, query in QUERIES.items()
    ]
    assert [line for line in lines if line.startswith("| `")] == expected


@pytest.fixture(scope="class")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Apply the class's `limits` and run its selected cases concurrently, as planning and waiting dominate small jobs."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    def submit_query(name: str, tables: str) -> Future[pa.Table]:
        return pool.submit(
            copy_context().run, run_query, name, request.getfixturevalue(tables)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with pytest.MonkeyPatch.context() as patch:
        for limit in request.cls.limits:
            patch.setattr(*limit)
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            (case["name"], case["tables"]): submit_query(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


class TestStandardLimits:
    limits = ()

    @pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, request, results, name, tables):
        result = results[name, tables].result()
        sql = get_reference_sql(QUERIES[name])
        if sql:
            assert_matches_sql(result, sql, request.getfixturevalue(tables))
        if tables == "odd_tables":
            assert result.num_rows > 0


class TestEverythingCountsAsSkew:
    limits = (
        (audiences, "PART_SIZE", 4),
        (exact_search, "FEW_COPIES", 0),
        (exact_search, "FEW_BUSY_PAIRS", 0),
        (copies, "PIECE_SIZE", 2),
        (lsh, "CROWDED_BUCKET", 3),
        (lsh, "AFFORDABLE_COMPARISONS", 0),
    )

    @pytest.mark.parametrize("tables", ["odd_tables"])
    @pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
    def test_query(self, request, results, name, tables):
        assert_matches_sql(
            results[name, tables].result(),
            get_reference_sql(QUERIES[name]),
            request.getfixturevalue(tables),
        )
