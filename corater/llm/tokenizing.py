"""Encode full texts as token ids using a Hugging Face `tokenizers` file.

Each distinct word is tokenised once per worker and cached. The ids match those from tokenising the full text, provided
the tokenizer starts a new token at every space that follows a non-whitespace character, as word-level and byte-level
BPE tokenizers do.
"""

from __future__ import annotations

import hashlib
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from corater.llm.batches import sizes_to_offsets, flatten_text_bytes, concat_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of text that a task tokenises per batch.
PORTION_BYTES = 2 << 20

# A worker clears its cache when the cached words and token ids exceed this size.
CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 8192
_WORDS_PER_PHRASE = 64
_BLANK = 0x20

# Second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE = "It's one of the tests:  42 words,\n\n in a café. \tOf the end "


class CachedWordEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, word_offsets = self._look_up(texts)
        return np.diff(sizes_to_offsets(self._sizes[cache_indices])[word_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        cache_indices, word_offsets = self._look_up(texts)
        token_counts = self._sizes[cache_indices]
        return (
            self._ids[
                concat_ranges(
                    sizes_to_offsets(self._sizes)[cache_indices], token_counts
                )
            ],
            sizes_to_offsets(token_counts)[word_offsets],
        )

    def agrees_on(self, text: str) -> bool:
        """Return whether per-word and full-text encoding produce the same token ids."""
        return (
            self.encode(pa.array([text]))[0].tolist()
            == self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._sizes, self._ids = np.empty(0, np.int32), np.empty(0, "<u4")

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and each text's word offsets, adding missing words to the cache.

        The hash table is built from the input words only. A table of all cached words would be several times their size.
        """
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Unlike Arrow's default pool, the system pool shares free memory with NumPy and can release all of it.
        pool = pa.system_memory_pool()
        pool.release_unused()
        pa.default_memory_pool().release_unused()
        words, word_offsets = _split_words(texts)
        encoded = pc.dictionary_encode(words, memory_pool=pool)
        matches = pc.index_in(
            self._words, value_set=encoded.dictionary, memory_pool=pool
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(pc.take(encoded.dictionary, cache_misses, memory_pool=pool))
        return cache_indices[encoded.indices.to_numpy()], word_offsets

    def _learn(self, words: pa.Array) -> None:
        chunks = (
            words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        token_counts, token_ids = zip(*map(self._tokenised, chunks))
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._sizes, self._ids = np.concatenate(
            [self._sizes, *token_counts]
        ), np.concatenate([self._ids, *token_ids])

    def _tokenised(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per word and a flat array of token ids.

        The tokenizer's per-input overhead is as high as the cost of encoding a word. To amortise it, words are joined
        into phrases wherever the tokenizer would split them again, and tokens are mapped back to words by offset.
        """
        data, byte_offsets = flatten_text_bytes(words)
        is_phrase_start = ~_word_start_mask(data)[byte_offsets]
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        encodings = self._tokenizer.encode_batch(
            _to_string_array(data, byte_offsets[is_phrase_start]).to_pylist(),
            add_special_tokens=False,
        )

        char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        token_starts = np.repeat(
            char_offsets[is_phrase_start][:-1],
            [len(encoding) for encoding in encodings],
        )
        token_starts += np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        token_counts = np.diff(np.searchsorted(token_starts, char_offsets)).astype(
            np.int32
        )
        return token_counts, np.concatenate(
            [np.array(encoding.ids, "<u4") for encoding in encodings]
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors. `version` is the file stem plus a content hash prefix."""

    version: str
    _shared: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, folder: str | None = None
    ) -> SharedTokenizer:
        """Load and broadcast a tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        definition = path.read_text(encoding="utf-8")
        if not CachedWordEncoder(definition).agrees_on(_PROBE):
            raise ValueError(
                f"{path} can't be applied word by word: its tokens depend on the words around them."
            )
        version = f"{path.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
        return cls(version, spark.sparkContext.broadcast({"definition": definition}))

    def encoder(self) -> CachedWordEncoder:
        """Return this worker's encoder, which is cached in the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = CachedWordEncoder(worker_state["definition"])
        return worker_state["encoder"]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it."""
    data, text_offsets = flatten_text_bytes(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return _to_string_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a per-byte mask of spaces that follow a non-whitespace character, plus one entry for the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == _BLANK) & (data[:-1] > _BLANK)
    multibyte_ends = np.flatnonzero(is_start[1:-1] & (data[:-1] >= 0x80))
    is_start[
        multibyte_ends[np.isin(data[multibyte_ends - 1], _WIDE_SPACE_BYTES)] + 1
    ] = False
    return is_start


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
