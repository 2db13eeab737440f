from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corater.llm.tables import read_corpus_table
from corater.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    with_subtotals,
)
from corater.llm.tokenizing import SharedTokenizer
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import with_clashing_columns


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_table(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_match_brute_force_counts(spark, corpus, ledger):
    tokenizers = {
        name: SharedTokenizer.load(spark, name)
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    }
    docs = read_corpus_table(spark, corpus.folder)
    ledger.commit(
        build_insert_deltas(
            count_tokens(with_clashing_columns(docs), list(tokenizers.values()))
        ),
        0,
    )

    n_docs, n_tokens = Counter(), Counter()
    for source, lang, text in collect_rows(docs.select("source", "lang", "text")):
        for name, tokenizer in tokenizers.items():
            n_docs[source, lang, tokenizer.version] += 1
            n_tokens[source, lang, tokenizer.version] += len(
                brute_force.encode_text(text or "", name)
            )
    assert_rows(
        ledger.totals(), [(*group, n_docs[group], n_tokens[group]) for group in n_docs]
    )


def test_totals_reflect_insert_delete_and_update_deltas(counts, ledger):
    first = ("web", "en", "v1", 10)
    second = ("web", "en", "v1", 5)
    third = (None, None, "v1", None)
    ledger.commit(build_insert_deltas(counts(first, second, second, third)), 0)
    ledger.commit(build_delete_deltas(counts(second, third)), 1)
    ledger.commit(
        build_update_deltas(
            counts(first, second),
            counts(("web", "en", "v1", 12), ("web", "de", "v1", 4)),
        ),
        5,
    )

    assert_rows(
        ledger.totals(as_of=0), [("web", "en", "v1", 3, 20), (None, None, "v1", 1, 0)]
    )
    assert_rows(ledger.totals(as_of=4), [("web", "en", "v1", 2, 15)])
    assert_rows(
        with_subtotals(ledger.totals()),
        [
            ("web", "en", "v1", 1, 12, "source,lang,tokenizer"),
            ("web", "de", "v1", 1, 4, "source,lang,tokenizer"),
            ("web", None, "v1", 2, 16, "source,tokenizer"),
            (None, "en", "v1", 1, 12, "lang,tokenizer"),
            (None, "de", "v1", 1, 4, "lang,tokenizer"),
            (None, None, "v1", 2, 16, "tokenizer"),
        ],
    )


def test_batch_is_committed_exactly_once_after_failure_or_replay(
    spark, counts, ledger, tmp_path
):
    batch = build_insert_deltas(counts(("web", "en", "v1", 7)))
    assert ledger.commit(batch, 0)
    with pytest.raises(PySparkException, match="lost"):
        ledger.commit(
            batch.withColumn("n_tokens", F.raise_error("lost").cast("long")), 1
        )
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(build_delete_deltas(counts(("web", "en", "v1", 8))), 1)

    restarted_ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    assert [
        restarted_ledger.commit(batch, batch_id) for batch_id in (0, 1, 1, 3, 0)
    ] == [False, True, False, True, False]
    with pytest.raises(ValueError, match="ascend"):
        restarted_ledger.commit(batch, 2)
    assert_rows(restarted_ledger.totals(), [("web", "en", "v1", 3, 21)])


def test_streaming_query_commits_micro_batches(spark, counts, ledger, tmp_path):
    deltas = build_insert_deltas(counts(("web", "en", "v1", 7)))
    for _ in range(2):
        deltas.write.mode("append").parquet(str(tmp_path / "feed"))
        writer = (
            spark.readStream.schema(deltas.schema)
            .parquet(str(tmp_path / "feed"))
            .writeStream
        )
        writer = writer.foreachBatch(ledger.commit).option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows(ledger.totals(), [("web", "en", "v1", 2, 14)])
