from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from corater.llm.tables import read_corpus_table
from tests.comparison import collect_rows
from tests.llm import made_up


class Corpus(NamedTuple):
    folder: str
    texts: list[tuple[int | None, str]]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), made_up.make_edge_case_texts()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_tables", "odd_corpus", "empty_corpus"])
def corpus(request) -> Corpus:
    """Provide the sample, edge-case and empty corpora. Null texts appear as empty strings in `texts`."""
    corpus_dir = request.getfixturevalue(request.param)
    rows = collect_rows(
        pq.read_table(Path(corpus_dir, "documents.parquet"), columns=["doc_id", "text"])
    )
    return Corpus(corpus_dir, [(doc_id, text or "") for doc_id, text in rows])


@pytest.fixture(scope="session")
def reports(request, spark):
    """Compute the selected tests' reports concurrently, since planning and scheduling dominate small jobs."""

    def run_report(report, corpus_dir):
        return report(spark, corpus_dir).toArrow()

    report_tests = [
        item for item in request.session.items if "corpus_report" in item.fixturenames
    ]
    cases = [
        (item.module.REPORT, request.getfixturevalue(item.callspec.params["corpus"]))
        for item in report_tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            case: pool.submit(copy_context().run, run_report, *case) for case in cases
        }


@pytest.fixture
def corpus_report(request, reports, corpus):
    """Return the result of the test module's `REPORT` query for the current corpus."""
    return reports[request.module.REPORT, corpus.folder].result()


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return read_corpus_table(spark, odd_corpus)


@pytest.fixture
def clashing_docs(odd_docs):
    return made_up.with_clashing_columns(odd_docs)
