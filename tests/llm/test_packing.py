from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer, models

from corater.llm import packing, queries, tokenizing
from corater.llm.tables import read_corpus_table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text

REPORT = queries.packed_pieces

FRAGMENTS = [*"   \t\n  　́Σİé😀a1.", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return tokenizing.SharedTokenizer.load(spark, queries.TOKENIZER_FILE)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoder_matches_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = tokenizing.CachedWordEncoder(brute_force.tokenizer(file_name).to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [brute_force.encode_text(text, file_name) for text in texts]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


def test_rejects_tokenizer_with_cross_word_merges(spark, tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenizing.SharedTokenizer.load(spark, "merging.json", str(tmp_path))


def test_each_token_belongs_to_exactly_one_chunk(corpus, corpus_report):
    chunks = [Row(**chunk) for chunk in corpus_report.to_pylist()]
    unmatched = Counter(
        (chunk.doc_id, chunk.doc_tokens, chunk.start, chunk.length, chunk.ids_crc32)
        for chunk in chunks
    )
    for doc_id, text in corpus.texts:
        ids, start = np.array([*brute_force.encode_text(text), 2], "<u4"), 0
        while start < len(ids):
            *_, length, checksum = chunk = next(
                chunk for chunk in +unmatched if chunk[:3] == (doc_id, len(ids), start)
            )
            assert checksum == zlib.crc32(ids[start : start + length].tobytes())
            unmatched[chunk] -= 1
            start += length
    assert not +unmatched

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 4096


def test_size_classes_have_fixed_chunk_counts_and_low_padding(
    spark, medium_tables, tokenizer
):
    sequences = packing.pack_documents(
        read_corpus_table(spark, medium_tables).repartition(3, "doc_id"), tokenizer
    ).collect()
    harmonic = [
        sequence
        for sequence in sequences
        if sequence.size_class != packing.MIXED_SIZE_CLASS
    ]
    assert len(harmonic) > 0.8 * len(sequences) and len(
        {row.sequence_id for row in sequences}
    ) == len(sequences)
    for sequence in harmonic:
        assert [4096 // chunk.length for chunk in sequence.pieces] == [
            sequence.size_class
        ] * sequence.size_class
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 4096 * len(
        sequences
    )


def test_packs_small_input_into_expected_sequences(spark, tokenizer):
    (token_id,) = brute_force.encode_text("a")
    docs = documents(spark, ["a " * 10, "a " * 5, "a " * 6, None, ""]).coalesce(1)
    sequences = packing.pack_documents(
        docs,
        tokenizer,
        packing.PackingSettings(capacity=16, n_classes=4, max_padding=1.0),
    )
    assert [
        (row.size_class, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences.collect()
    ] == [
        (1, [token_id] * 10 + [2] + [0] * 5),
        (2, [token_id] * 5 + [2] + [token_id] * 6 + [2] + [0] * 3),
        (packing.MIXED_SIZE_CLASS, [2, 2]),
    ]


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    docs = documents(spark, (generate_text(40 * i, i) for i in range(40))).coalesce(1)
    reordered = docs.sortWithinPartitions("text").checkpoint()
    assert collect_rows(packing.pack_documents(docs, tokenizer)) == collect_rows(
        packing.pack_documents(reordered, tokenizer)
    )


def test_ignores_extra_columns(odd_docs, clashing_docs, tokenizer):
    assert_rows(
        packing.pack_documents(clashing_docs, tokenizer),
        collect_rows(packing.pack_documents(odd_docs, tokenizer)),
    )


def test_encoding_short_text_allocates_little_memory_with_large_cache():
    encoder = tokenizing.CachedWordEncoder(
        brute_force.tokenizer(queries.TOKENIZER_FILE).to_str()
    )
    encoder.encode(pa.array([" ".join(f"w{i}" for i in range(100_000))]))
    pools = pa.default_memory_pool(), pa.system_memory_pool()
    baseline_bytes = sum(pool.total_bytes_allocated() for pool in pools)
    assert encoder.agrees_on("w7 w99999 and two new words")
    assert (
        sum(pool.total_bytes_allocated() for pool in pools) - baseline_bytes
        < 20 * 100_000
    )
