"""Tests for the corpus pipeline. The addresses and corrupted text in this file are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from corater.llm import packing
from corater.scratch import materialize
from tests.comparison import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import SAMPLE_QUESTION, generate_text, write_corpus


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    texts = {
        1: generate_text(3000, 1),
        2: "too short",
        3: generate_text(3000, 1).upper() + " indeed",
        4: f"{generate_text(60, 2)} {SAMPLE_QUESTION.replace('Alice', 'Carol')}",
        5: f"{generate_text(60, 3)} someone@example.org",
    }
    corpus_pipeline.main(
        [write_corpus(tmp_path, list(texts.items())), str(tmp_path / "sequences")]
    )

    tokens_by_doc = {}
    for chunk in (
        packing.unpack_sequences(spark.read.parquet(str(tmp_path / "sequences")))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    expected = {1: texts[1], 5: f"{generate_text(60, 3)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: [*brute_force.encode_text(text), 2] for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


@pytest.mark.parametrize(("number", "n_dropped"), [(0, 9), (1, 6), (2, 1), (3, 0)])
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, odd_corpus, clashing_docs, number, n_dropped
):
    _, stage = corpus_pipeline.STAGES[number]
    result = materialize(stage(spark, clashing_docs, odd_corpus))
    assert (
        result.dtypes == clashing_docs.dtypes
        and result.count() == clashing_docs.count() - n_dropped
    )


def test_packing_stage_includes_all_edge_case_rows(spark, odd_corpus, clashing_docs):
    chunks = corpus_pipeline.pack_sequences(spark, clashing_docs, odd_corpus)
    assert len(collect_rows(chunks.filter("start = 0"))) == clashing_docs.count()
