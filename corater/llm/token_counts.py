"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch processes only its own rows plus one row per group, regardless of corpus size.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.batches import split_batches
from corater.llm.expressions import text_or_empty
from corater.llm.tokenizing import PORTION_BYTES, SharedTokenizer
from corater.sources.folders import resolve_hadoop_path
from corater.sources.tables import create_small_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_KEYS = ["source", "lang", "tokenizer"]
METRIC_COLUMNS = ["n_docs", "n_tokens"]

_COUNT_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)
_TOTAL_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizers: Sequence[SharedTokenizer]) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) for each row and tokenizer.

    Whole texts are counted, without special tokens, so a null or empty one has none. Repeated rows each count, and
    null ids, sources and languages are passed on.
    """
    label_columns = (F.col(name).cast("string") for name in ("source", "lang"))
    texts = docs.select(
        F.col("doc_id").cast("long"), *label_columns, text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        partial(_count_partition, tokenizers=list(tokenizers)), _COUNT_SCHEMA
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for the token counts of inserted documents."""
    return _to_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. `counts` must match the counts they were inserted with."""
    return _to_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace `old_counts` with `new_counts`. A document's group may also change."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


def with_subtotals(totals: DataFrame) -> DataFrame:
    """Add per-tokenizer subtotals by source, by language and overall. `level` lists each row's grouping keys."""
    grouping_sets = [
        GROUP_KEYS,
        ["source", "tokenizer"],
        ["lang", "tokenizer"],
        ["tokenizer"],
    ]
    level = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in GROUP_KEYS)
    )
    return totals.groupingSets(grouping_sets, *GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS), level.alias("level")
    )


class TokenLedger:
    """A directory of running totals, updated by a single writer in ascending batch id order.

    Each commit writes a snapshot of the totals to a new directory, then creates an empty marker file. The snapshot is
    invisible until the marker exists, and the batch is never reapplied afterwards. This makes `commit` atomic and
    idempotent, so it is safe to use with `foreachBatch`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of insert, delete and update deltas. Return False if the batch was already committed.

        Empty batches are committed normally. A batch that would make a total negative raises ValueError.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        if batch_id < max(commits, default=0):
            raise ValueError(
                f"Batch numbers ascend from 0, and {batch_id} is below {max(commits, default=0)}."
            )

        rows = self.totals().unionByName(deltas.select(*GROUP_KEYS, *METRIC_COLUMNS))
        totals = rows.groupBy(GROUP_KEYS).agg(
            *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
        )
        attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
        totals.filter("n_docs != 0 OR n_tokens != 0").write.parquet(
            f"{self._path}/totals/{attempt_id}"
        )
        if (
            invalid_row := self._read(attempt_id)
            .filter("n_docs <= 0 OR n_tokens < 0")
            .first()
        ):
            raise ValueError(
                f"Batch {batch_id} removes counts that were never added: {invalid_row.asDict()}"
            )

        file_system, marker = resolve_hadoop_path(
            self._spark, f"{self._path}/commits/{attempt_id}"
        )
        file_system.create(marker, False).close()
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """(source, lang, tokenizer, n_docs, n_tokens) now, or after batch `as_of`.

        A null source or language is a group like any other. A group without documents has no row.
        """
        commits = {
            batch_id: name
            for batch_id, name in self._commits().items()
            if as_of is None or batch_id <= as_of
        }
        return (
            self._read(commits[max(commits)])
            if commits
            else create_small_table(self._spark, [], _TOTAL_SCHEMA)
        )

    def _commits(self) -> dict[int, str]:
        file_system, pattern = resolve_hadoop_path(
            self._spark, f"{self._path}/commits/[0-9]*"
        )
        names = sorted(
            marker.getPath().getName()
            for marker in file_system.globStatus(pattern) or []
        )
        return {int(name.partition("-")[0]): name for name in names}

    def _read(self, attempt_id: str) -> DataFrame:
        return self._spark.read.schema(_TOTAL_SCHEMA).parquet(
            f"{self._path}/totals/{attempt_id}"
        )


def _to_deltas(counts: DataFrame, sign: int) -> DataFrame:
    deltas = {
        "n_docs": F.lit(sign),
        "n_tokens": sign * F.coalesce("n_tokens", F.lit(0)),
    }
    return counts.select(
        *GROUP_KEYS, *(value.cast("long").alias(name) for name, value in deltas.items())
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], tokenizers: list[SharedTokenizer]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", PORTION_BYTES):
        for tokenizer in tokenizers:
            result = batch.drop_columns("text").append_column(
                "tokenizer", pa.repeat(tokenizer.version, len(batch))
            )
            yield result.append_column(
                "n_tokens", pa.array(tokenizer.encoder().count(batch["text"]))
            )
