"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A chunk with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a class k sequence holds exactly
k such chunks. Chunks are classified independently, so each task packs its own partition without a shuffle, keeping one
open sequence per size class.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corater.llm.batches import split_batches
from corater.llm.expressions import text_or_empty
from corater.llm.tokenizing import PORTION_BYTES, SharedTokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""

ID_BYTES = 4

# Size class for sequences that concatenate small and leftover chunks.
MIXED_SIZE_CLASS = 0

_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_TASK = 1 << 32


@dataclass(frozen=True)
class PackingSettings:
    """Settings for document chunking and sequence packing.

    A chunk that would leave more than `max_padding` of its slot empty is split to fit the next size class, which
    roughly bounds the padding in single-class sequences. At 1, this only splits documents longer than `capacity`.
    Chunks too small for any of the `n_classes` size classes go to mixed sequences and are split at sequence boundaries.
    """

    capacity: int = 4096
    n_classes: int = 32
    max_padding: float = 0.05
    end_id: int = 2
    pad_id: int = 0


@dataclass(frozen=True)
class _Chunk:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Chunk, _Chunk]:
        head = _Chunk(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, _Chunk(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack documents, returning (sequence_id, size_class, n_tokens, ids, pieces) for each sequence.

    `ids` holds little-endian uint32 token ids, padded to `capacity` unless `n_tokens` is a power of two.
    Each row is a separate document, even with a null or duplicate id, and is terminated by `end_id`. Null or empty
    texts yield only `end_id`, long texts span multiple sequences, and empty input yields no sequences. Each partition
    is sorted by id and text before packing, so the output is deterministic across task retries.
    """
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pack_fn = partial(
        _pack_partition,
        tokenizer=tokenizer,
        settings=settings,
        schema=to_arrow_schema(schema),
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack_fn, schema)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, each with its own slice of `ids`."""
    chunks = sequences.select("sequence_id", "size_class", "ids", F.inline("pieces"))
    byte_offset, n_bytes = (
        F.col(name).cast("int") * ID_BYTES for name in ("offset", "length")
    )
    return chunks.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    settings: PackingSettings,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    chunks = _split_into_size_classes(
        _tokenised(batches, tokenizer, settings.end_id), settings
    )
    sequences = enumerate(
        _fill_sequences(chunks, settings),
        TaskContext.get().partitionId() * _SEQUENCES_PER_TASK,
    )
    rows = (
        _build_sequence_row(sequence_id, size_class, sequence_chunks, settings)
        for sequence_id, (size_class, sequence_chunks) in sequences
    )
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _tokenised(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[_Chunk]:
    eos = np.array([end_id], "<u4")
    for batch in split_batches(batches, "text", PORTION_BYTES):
        ids, offsets = tokenizer.encoder().encode(batch["text"])
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield _Chunk(
                doc_id, end - start + 1, 0, np.concatenate([ids[start:end], eos])
            )


def _split_into_size_classes(
    documents: Iterable[_Chunk], settings: PackingSettings
) -> Iterator[_Chunk]:
    for remainder in documents:
        while length := len(remainder.ids):
            size_class = settings.capacity // length
            within_padding_limit = size_class * length >= max(
                1, (1 - settings.max_padding) * settings.capacity
            )
            skip_split = within_padding_limit or size_class > settings.n_classes
            chunk, remainder = remainder.cut(
                length if skip_split else settings.capacity // (size_class + 1)
            )
            yield chunk


def _fill_sequences(
    chunks: Iterable[_Chunk], settings: PackingSettings
) -> Iterator[tuple[int, list[_Chunk]]]:
    """Yield (size_class, chunks) per sequence. Sequences still open at the end are repacked into mixed sequences."""
    open_sequences: dict[int, list[_Chunk]] = {}
    remaining_capacity = settings.capacity

    def pack_mixed(remainder: _Chunk) -> Iterator[tuple[int, list[_Chunk]]]:
        nonlocal remaining_capacity
        while len(remainder.ids):
            chunk, remainder = remainder.cut(remaining_capacity)
            open_sequences.setdefault(MIXED_SIZE_CLASS, []).append(chunk)
            remaining_capacity -= len(chunk.ids)
            if not remaining_capacity:
                remaining_capacity = settings.capacity
                yield MIXED_SIZE_CLASS, open_sequences.pop(MIXED_SIZE_CLASS)

    for chunk in chunks:
        size_class = settings.capacity // len(chunk.ids)
        if size_class > settings.n_classes:
            yield from pack_mixed(chunk)
            continue
        open_sequences.setdefault(size_class, []).append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    for size_class in sorted(open_sequences.keys() - {MIXED_SIZE_CLASS}):
        for chunk in open_sequences.pop(size_class):
            yield from pack_mixed(chunk)
    yield from open_sequences.items()


def _build_sequence_row(
    sequence_id: int, size_class: int, chunks: list[_Chunk], settings: PackingSettings
) -> dict:
    chunk_metadata, n_tokens = [], 0
    for chunk in chunks:
        chunk_metadata.append(
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, n_tokens)
        )
        n_tokens += len(chunk.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else settings.capacity - n_tokens,
        settings.pad_id,
        "<u4",
    )
    ids = np.concatenate([*(chunk.ids for chunk in chunks), padding]).tobytes()
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": chunk_metadata,
    }
