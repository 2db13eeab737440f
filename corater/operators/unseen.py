"""Per-user lists cut from one shared ranking, which skip what each user has already seen.

A *ranking* gives every item a `position` from 0. A user's first k unseen items are each either among the
first k of all or at most k places behind an item that the user has seen, so only those are looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corater.operators.matrix import INTERACTION_KEYS, degrees
from corater.operators.numbering import with_position
from corater.operators.skew import skew_join
from corater.scratch import is_materialized, materialize, materialize_measured

# Nearly all lists lie within the first few positions. This many are broadcast, so that those never become join keys.
HEAD_POSITIONS = 10_000


def recommend_popular_items(interactions: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, place, item_id, n_users): each user's `k` unseen items with the most users; ties to smaller ids."""
    seen = interactions if is_materialized(interactions) else materialize(interactions)
    ranking = with_position(
        degrees(seen, "item_id", "n_users"), F.desc("n_users"), "item_id"
    )
    lists = _top_k_unseen_from_counts(
        degrees(seen, "user_id", "n_seen"), ranking, seen, k
    )
    return lists.select("user_id", "place", "item_id", "n_users")


def top_k_unseen(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """For each of the `users`, the first `k` rows of the ranking outside the distinct `seen` pairs, with `place`."""
    counts = users.select("user_id").join(
        degrees(seen, "user_id", "n_seen"), "user_id", "left"
    )
    return _top_k_unseen_from_counts(counts.fillna({"n_seen": 0}), ranking, seen, k)


def _top_k_unseen_from_counts(
    counts: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """`first_unseen` for users that come with `n_seen`, their number of seen items."""
    counts, (most_seen,) = materialize_measured(counts, F.max("n_seen"))
    # A list has ended by the time that the ranking has run k places beyond all that its user has seen.
    position = F.col("position")
    reach = (most_seen or 0) + k
    head = F.broadcast(ranking.filter(position < min(reach, HEAD_POSITIONS)))

    def lists(
        users: DataFrame,
        their_seen: DataFrame,
        ranked: Callable[[DataFrame, str], DataFrame],
    ) -> DataFrame:
        marks = skew_join(
            ranked(their_seen, "item_id").select("user_id", "position"),
            users,
            "user_id",
        )
        marks = marks.filter(position < F.col("n_seen") + k).select(
            "user_id", "position"
        )
        return ranked(
            _find_first_gaps(marks.union(users.select("user_id", F.lit(-1))), k),
            "position",
        )

    goes_far = F.col("n_seen") + k > HEAD_POSITIONS
    near = lists(counts.filter(~goes_far), seen, lambda rows, key: rows.join(head, key))
    if reach <= HEAD_POSITIONS:
        return near
    # Only the few users whose list may end beyond the head are joined with the rest of the ranking.
    far = materialize(counts.filter(goes_far))
    in_reach = ranking.filter(position < reach)
    far_seen = skew_join(seen, far, "user_id", "left_semi")
    return near.unionByName(
        lists(far, far_seen, lambda rows, key: skew_join(rows, in_reach, key))
    )


def _find_first_gaps(marks: DataFrame, k: int) -> DataFrame:
    """(user_id, position, place): the first `k` positions that each user's `marks`, which start at -1, leave free."""
    position = F.col("position")
    in_order = Window.partitionBy("user_id").orderBy("position")
    gaps = marks.withColumns(
        {
            "n_passed": F.row_number().over(in_order) - 1,
            "next": F.lead(position).over(in_order),
        }
    )
    last = F.least(F.col("next") - 1, F.col("n_passed") + k - 1)
    free = gaps.filter(position < last).withColumn(
        "position", F.explode(F.sequence(position + 1, last))
    )
    return free.select(
        "user_id",
        "position",
        (position - F.col("n_passed") + 1).cast("int").alias("place"),
    )


def get_unseen_after_positions(
    marks: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """The unseen rows of the ranking within `k` places after any of the (user_id, position) `marks`, once each."""
    following = F.explode(
        F.sequence(F.col("position") + 1, F.col("position") + k)
    ).alias("position")
    wanted = marks.select("user_id", following).distinct()
    return skew_join(
        skew_join(wanted, ranking, "position"), seen, INTERACTION_KEYS, "left_anti"
    )
