"""Executor-side step of the greedy merge, applied to one sorted partition of matches.

The module is pickled by value, so executors need Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_COLUMNS = ("family", "later", "earlier", "earlier_survives")

_ROWS_PER_BATCH = 10_000


def decide_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (item_id, survives) from `MATCH_COLUMNS` rows sorted by `family` and the later item's precedence.

    `earlier_survives` is null if still unresolved. Items that depend on another task's result are omitted.
    """
    matches = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in MATCH_COLUMNS))
    )
    results = (
        result
        for _, component in groupby(matches, itemgetter(0))
        for result in _resolve_component_survivors(component)
    )
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        item_ids, survives = zip(*rows)
        yield pa.record_batch(
            {"item_id": pa.array(item_ids, pa.int64()), "survives": pa.array(survives)}
        )


def _resolve_component_survivors(
    matches: Iterator[tuple],
) -> Iterator[tuple[int, bool]]:
    survives: dict[int, bool] = {}
    for item_id, rows in groupby(matches, itemgetter(1)):
        earlier_states = {
            survives.get(earlier_id, earlier_survives)
            for _, _, earlier_id, earlier_survives in rows
        }
        if True in earlier_states or None not in earlier_states:
            survives[item_id] = True not in earlier_states
            yield item_id, survives[item_id]
