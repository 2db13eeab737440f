"""Executor-side closed frequent itemset mining on search branches of bounded size.

The module is pickled by value, so executors need Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMSET_SCHEMA = pa.schema({"bundle": pa.list_(pa.int64()), "n_users": pa.int64()})
_ROWS_PER_BATCH = 4096


def finish_branches(
    batches: Iterator[pa.RecordBatch], min_users: int
) -> Iterator[pa.RecordBatch]:
    """Mine (bundle, n_users, last_added, baskets) branches and yield all their closed itemsets as (bundle, n_users)."""
    branches = (row.as_py() for batch in batches for row in batch.to_struct_array())
    itemsets = (
        row
        for branch in branches
        for row in _mine_closed_itemsets(min_users=min_users, **branch)
    )
    while rows := list(islice(itemsets, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _ITEMSET_SCHEMA)


def _mine_closed_itemsets(
    bundle: list[int],
    n_users: int,
    last_added: int | None,
    baskets: list[dict],
    min_users: int,
) -> Iterator[dict]:
    """Yield closed itemsets depth-first, storing basket sets as integer bitmaps and basket weights as bit slices."""
    item_bitmaps = defaultdict(int)
    weight_bitmaps = defaultdict(int)
    for basket_idx, row in enumerate(baskets):
        for item in row["basket"]:
            item_bitmaps[item] |= 1 << basket_idx
        for bit in range(row["weight"].bit_length()):
            weight_bitmaps[bit] |= (row["weight"] >> bit & 1) << basket_idx

    def count_support(basket_mask: int) -> int:
        return sum(
            (basket_mask & bitmap).bit_count() << bit
            for bit, bitmap in weight_bitmaps.items()
        )

    def extend(
        items: list[int], basket_mask: int, excluded: list[int], candidates: list[int]
    ) -> Iterator[tuple]:
        for i, item in enumerate(candidates):
            child_mask = basket_mask & item_bitmaps[item]
            yield [*items, item], child_mask, count_support(
                child_mask
            ), excluded + candidates[:i], candidates[i + 1 :]

    excluded = [
        item for item in item_bitmaps if last_added is not None and item < last_added
    ]
    stack = [
        iter(
            [
                (
                    bundle,
                    (1 << len(baskets)) - 1,
                    n_users,
                    excluded,
                    list(item_bitmaps.keys() - excluded),
                )
            ]
        )
    ]
    while stack:
        if (branch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        items, basket_mask, support, excluded, candidates = branch
        counts = {
            item: count_support(basket_mask & item_bitmaps[item])
            for item in excluded + candidates
        }
        if all(counts[item] < support for item in excluded):
            items = items + [item for item in candidates if counts[item] == support]
            yield {"bundle": items, "n_users": support}
            excluded = [item for item in excluded if counts[item] >= min_users]
            candidates = sorted(
                (item for item in candidates if min_users <= counts[item] < support),
                key=counts.get,
            )
            stack.append(extend(items, basket_mask, excluded, candidates))
