"""Exact similarity self-join over items, without generating every item pair for each user.

Each item's audience (its set of users) is sorted by ascending user degree. Two audiences with a large overlap
must share users early in that order, so the high-degree suffix of each audience is excluded from the join. This is
prefix filtering (Xiao, Wang, Lin and Yu, 2008) with slightly extended prefixes, which lets a count filter prune
most false positives (Wang, Li and Feng, 2012). The remaining candidates are verified by their exact overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.functions.measures import SimilarityMeasure, Overlap
from corater.functions.values import total
from corater.operators.audiences import (
    Audiences,
    group_by_salted_key,
    heavy_keys,
    find_skewed_users_and_items,
    is_heavy_user,
    with_user_degree,
)
from corater.operators.copies import ItemGroups, DuplicateItemGroups
from corater.operators.links import LINK_ENDPOINT_COLUMNS, Links
from corater.operators.matrix import INTERACTION_KEYS, transpose
from corater.operators.pairs import (
    PAIR_KEYS,
    SIDES,
    rename_for_side,
    attach,
    filter_by_similarity,
)
from corater.operators.skew import enrich_by_key, salted_join
from corater.scratch import materialize, materialize_measured
from corater.session import run_in_parallel

# Users in a salted audience are bucketed into log-scale levels, with this many levels per doubling of degree.
LEVELS_PER_DOUBLING = 8

# Prefixes are extended by one user for each multiple of this value in a pair's required overlap.
SHARED_PER_EXTRA_MATCH = 5

# Items are deduplicated only if the upper bound on average duplicates per interaction exceeds this. Deduplication
# needs an extra pass, which costs more than comparing a few duplicates as ordinary items.
FEW_COPIES = 32

# Aggregations group heavy-user pairs by equivalence class if there may be more than this many per interaction.
FEW_BUSY_PAIRS = 32


@dataclass(frozen=True)
class OrderedAudiences:
    """Materialized `audiences` in search order, with the `_skew_bounds` metrics collected during the write.

    Search functions accept this in place of ratings, so a job can reuse the audiences in its other steps.
    """

    audiences: Audiences
    skew_bounds: Sequence[float]

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        measure: SimilarityMeasure,
        min_users: int = 1,
        skewed_keys: Sequence[DataFrame] | None = None,
    ) -> OrderedAudiences:
        """Build from (user_id, item_id) rows in two passes, or one if `skewed_keys` (users, items) is given."""
        heavy_users, popular_items = skewed_keys or find_skewed_users_and_items(ratings)
        parts = _build_ordered_audiences(ratings, heavy_users, popular_items, min_users)
        parts, skew_bounds = materialize_measured(parts, *_skew_bounds(measure))
        return cls(Audiences(parts, popular_items), skew_bounds)


def find_exact_links(
    ratings: DataFrame | OrderedAudiences,
    measure: SimilarityMeasure,
    focus: DataFrame | None = None,
    within_focus: bool = True,
    dedup_cols: Sequence[str] = (),
    min_users: int = 1,
) -> Links:
    """Return links for all similar item pairs.

    Args:
        ratings: Rows with user_id and item_id columns. They are scanned three times, so materialize them first if
            they are expensive to compute. `OrderedAudiences` is also accepted, unless `dedup_cols` is set.
        measure: The similarity measure and its threshold.
        focus: Distinct item ids. If given, only pairs containing one of these items are searched.
        within_focus: Whether to include pairs with both items in `focus`.
        dedup_cols: Additional columns that must match for items to be grouped as duplicates. If set, `ratings` must
            have one row per user and item.
        min_users: Items with fewer users are not compared.
    """
    return _Search(ratings, measure, focus, within_focus, dedup_cols, min_users).links()


def find_link_terms(
    ratings: DataFrame | OrderedAudiences,
    measure: SimilarityMeasure,
    focus: DataFrame | None = None,
    within_focus: bool = True,
    min_users: int = 1,
) -> list[Links]:
    """Return the result of `find_exact_links` as signed terms for `links.union_signed_terms`.

    Intended for callers that only sum over pairs or compute connected components. One user with a million items can
    make all the small ones similar to each other. A sum need not enumerate those pairs, because items with the same
    size and the same heavy users form an *equivalence class* whose members all score the same.
    Inclusion-exclusion gives three terms:

        + pairs that are similar through heavy users alone, as links between classes
        + similar pairs that also share a non-heavy user, of which there are few
        - those same pairs as counted by the first term

    If few pairs depend on heavy users, the only term is the result of `find_exact_links`.
    """
    return _Search(ratings, measure, focus, within_focus, (), min_users).terms()


def find_exact_similar_items(
    ratings: DataFrame | OrderedAudiences,
    measure: SimilarityMeasure,
    focus: DataFrame | None = None,
    within_focus: bool = True,
) -> DataFrame:
    """The pairs of `exact_links` as (item_a, item_b, n_shared, similarity), smaller id first."""
    return find_exact_links(ratings, measure, focus, within_focus).pairs(
        "n_shared", "similarity"
    )


def similar_users(
    ratings: DataFrame, measure: SimilarityMeasure, min_items: int = 5
) -> DataFrame:
    """The same search with roles swapped, as (user_a, user_b, n_shared, similarity).

    Only users with `min_items` or more are compared: among the rest, one popular item makes a match.
    """
    links = find_exact_links(transpose(ratings), measure, min_users=min_items)
    return links.pairs("n_shared", "similarity").withColumnsRenamed(
        {"item_a": "user_a", "item_b": "user_b"}
    )


class _Search:
    """Similarity search over ordered audiences that chooses its strategy from their skew metrics."""

    def __init__(
        self,
        ratings: DataFrame | OrderedAudiences,
        measure: SimilarityMeasure,
        focus: DataFrame | None,
        within_focus: bool,
        dedup_cols: Sequence[str],
        min_users: int,
    ) -> None:
        self._measure = measure
        self._focus = focus
        self._within_focus = within_focus
        self._min_users = min_users
        ordered = ratings
        if isinstance(ratings, DataFrame):
            skewed_keys = run_in_parallel(
                ratings.sparkSession,
                *(partial(heavy_keys, ratings, key) for key in INTERACTION_KEYS),
            )
            ordered = OrderedAudiences.of(ratings, measure, min_users, skewed_keys)
        self._audiences = ordered.audiences
        parts = ordered.audiences.rows
        n_interactions, n_duplicates, n_heavy_pairs = ordered.skew_bounds
        self._has_many_busy_pairs = n_heavy_pairs > FEW_BUSY_PAIRS * n_interactions

        interactions = ratings if dedup_cols else self._audiences.interactions
        if focus is not None:
            parts = _with_focus(parts, focus)
            interactions = _with_focus(interactions, focus)
            dedup_cols = [*dedup_cols, "in_focus"]
        self._parts, self._alike_in = parts, dedup_cols
        self._copies = (
            DuplicateItemGroups(interactions, dedup_cols)
            if n_duplicates > FEW_COPIES * n_interactions
            else ItemGroups()
        )

    def links(self, quiet_only: bool = False) -> Links:
        """Return all links or, with `quiet_only`, at least those whose items share a non-heavy user."""
        members = self._members(self._copies)
        if quiet_only:
            members = members.filter(~is_heavy_user(F.col("degree")))
        links = self._measured(
            members, self._audiences, self._copies, count_matches=not quiet_only
        )
        return self._similar(links, self._copies)

    def terms(self) -> list[Links]:
        """Return the signed terms described in `find_link_terms`."""
        if not self._has_many_busy_pairs:
            return [self.links()]
        heavy_members = materialize(
            self._members(ItemGroups())
            .filter(is_heavy_user(F.col("degree")))
            .drop("copies")
        )
        explicit_links, heavy_audiences, classes = run_in_parallel(
            heavy_members.sparkSession,
            lambda: materialize(self.links(quiet_only=True).rows),
            lambda: Audiences.of(heavy_members),
            lambda: DuplicateItemGroups(
                heavy_members.withColumnRenamed("size", "full_size"),
                [*self._alike_in, "full_size"],
            ),
        )
        class_links = self._measured(
            classes.leaders_only(heavy_members), heavy_audiences, classes
        )
        class_links = attach(
            class_links.drop("size_a", "size_b"),
            heavy_members.select("item_id", "size").distinct(),
        )
        return [
            replace(self._similar(class_links, classes), by_class=True),
            self._similar(explicit_links, self._copies),
            self._similar(
                heavy_audiences.with_overlap(
                    explicit_links.select(LINK_ENDPOINT_COLUMNS)
                ),
                self._copies,
                sign=-1,
            ),
        ]

    def _members(self, copies: ItemGroups) -> DataFrame:
        return _with_suffixes(copies.leaders_only(self._parts)).filter(
            F.col("size") >= self._min_users
        )

    def _measured(
        self,
        members: DataFrame,
        audiences: Audiences,
        copies: ItemGroups,
        count_matches: bool = True,
    ) -> DataFrame:
        candidates = _generate_candidates(
            members, self._measure, self._within_focus, count_matches
        )
        if _has_fixed_prefixes(self._measure, count_matches):
            links = _add_suffix_matches(candidates, members, audiences, self._measure)
        else:
            links = audiences.with_overlap(candidates)
        return (
            copies.with_own_links(links, among=self._focus)
            if self._within_focus
            else links
        )

    def _similar(self, overlaps: DataFrame, copies: ItemGroups, sign: int = 1) -> Links:
        rows = filter_by_similarity(
            overlaps.filter(F.col("size_a") >= self._min_users), self._measure
        )
        return Links(rows, self._audiences.interactions, copies, sign)


def _build_ordered_audiences(
    ratings: DataFrame, heavy_users: DataFrame, popular_items: DataFrame, min_users: int
) -> DataFrame:
    """Build `Audiences` rows with users sorted by ascending degree and a parallel `degrees` array."""
    parts = group_by_salted_key(
        with_user_degree(ratings, heavy_users), popular_items, "item_id", "user_id"
    )
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct("degree", "user_id"))).alias("members")
    )
    parts = parts.filter((F.col("parts") > 1) | (F.size("members") >= min_users))
    return parts.withColumns(
        {"users": F.col("members.user_id"), "degrees": F.col("members.degree")}
    ).drop("members")


def _skew_bounds(measure: SimilarityMeasure) -> list[Column]:
    """Return aggregates over `_build_ordered_audiences` for interactions, duplicates and heavy-user pairs."""
    size = F.size("users")
    # Every user of an item also has all its duplicates, so the lowest user degree bounds their number.
    max_duplicates = F.get("degrees", 0).cast("double")
    # The suffix starting at this user is long enough to match an item of the same size.
    boundary_degree = F.get(
        "degrees", (size - measure.min_shared(size, size)).cast("int")
    ).cast("double")
    return [
        total(size),
        total(size * max_duplicates),
        total(F.when(is_heavy_user(boundary_degree), boundary_degree)),
    ]


def _with_focus(rows: DataFrame, focus: DataFrame) -> DataFrame:
    return enrich_by_key(
        rows, focus.select("item_id", F.lit(True).alias("in_focus")), "item_id"
    ).fillna({"in_focus": False})


def _with_suffixes(parts: DataFrame) -> DataFrame:
    """Explode to one row per item and user, with the audience `size` and `tail`, the suffix length from that user.

    In a salted audience the suffix includes the user's whole degree level, which can only lengthen a prefix. The
    window and the map hold an item's levels (a few hundred at most), never its users.
    """
    level = F.floor(F.log2("degree") * LEVELS_PER_DOUBLING)
    salted_degrees = parts.filter(F.col("parts") > 1).select(
        "item_id", F.explode("degrees").alias("degree")
    )
    levels = salted_degrees.groupBy("item_id", level.alias("level")).count()
    levels = levels.withColumn(
        "tail",
        F.sum("count").over(Window.partitionBy("item_id").orderBy(F.desc("level"))),
    )
    totals = levels.groupBy("item_id").agg(
        F.max("tail").alias("size"),
        F.map_from_entries(F.collect_list(F.struct("level", "tail"))).alias("tails"),
    )

    sized_parts = enrich_by_key(parts, totals, "item_id").withColumn(
        "size", F.coalesce("size", F.size("users"))
    )
    members = sized_parts.select("*", F.posexplode("users").alias("place", "user_id"))
    members = members.withColumn("degree", F.get("degrees", "place"))
    suffix_length = F.coalesce(F.col("tails")[level], F.col("size") - F.col("place"))
    return members.withColumn("tail", suffix_length).drop(
        "parts", "part", "users", "degrees", "place", "tails"
    )


def _min_suffix_length(needed: Column, count_matches: bool) -> Column:
    """Return the minimum suffix length at which a user is still in the prefix.

    Of `needed` shared users, the first `needed - result + 1` fall within the prefix.
    """
    return (
        needed - F.floor(needed / SHARED_PER_EXTRA_MATCH) if count_matches else needed
    )


def _has_fixed_prefixes(measure: SimilarityMeasure, count_matches: bool) -> bool:
    """Return whether an item's matches are counted within the same prefix regardless of the other item's size."""
    return count_matches and isinstance(measure, Overlap)


def _generate_candidates(
    members: DataFrame,
    measure: SimilarityMeasure,
    within_focus: bool,
    count_matches: bool,
) -> DataFrame:
    """Generate candidate pairs of different items, smaller audience first, with no false negatives.

    Without `count_matches`, only a pair's first shared user needs to be in `members`. With fixed prefixes sizes are
    irrelevant, so only the two ids are shuffled (smaller id first) and returned with their match `count`.
    """
    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    min_suffix = partial(_min_suffix_length, count_matches=count_matches)

    members = members.filter(F.col("degree") > 1)
    # The smaller audience of a pair must share a larger fraction of its users, so a shorter prefix is enough.
    smaller = members.filter(
        F.col("tail") >= min_suffix(measure.min_shared(size, size))
    )
    larger = members.filter(
        F.col("tail") >= min_suffix(measure.min_shared_with_any(size))
    )
    join_keys = ["user_id"]
    if "in_focus" in members.columns:
        in_focus = F.col("in_focus")
        partner_flags = F.when(in_focus & within_focus, F.lit([True, False])).otherwise(
            F.array(~in_focus)
        )
        larger = larger.withColumn("in_focus", F.explode(partner_flags))
        join_keys = ["user_id", "in_focus"]
    smaller = rename_for_side(smaller, "a", *join_keys, "degree")
    larger = rename_for_side(larger, "b", *join_keys, "degree")
    matches = salted_join(
        larger, smaller, join_keys, key_rows="degree", dealt_id="item_b"
    )

    min_overlap = measure.min_shared(size_a, size_b)
    passes_count_filter = F.col("count") > min_overlap - min_suffix(min_overlap)
    if _has_fixed_prefixes(measure, count_matches):
        return (
            matches.filter(F.col("item_a") < F.col("item_b"))
            .groupBy(PAIR_KEYS)
            .count()
            .filter(passes_count_filter)
        )
    a_is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (F.col("item_a") < F.col("item_b"))
    )
    in_prefix = F.least("tail_a", "tail_b") >= min_suffix(min_overlap)
    match_counts = (
        matches.filter(a_is_smaller & (min_overlap <= size_a) & in_prefix)
        .groupBy(LINK_ENDPOINT_COLUMNS)
        .count()
    )
    return match_counts.filter(passes_count_filter).drop("count")


def _add_suffix_matches(
    candidates: DataFrame, members: DataFrame, audiences: Audiences, measure: Overlap
) -> DataFrame:
    """Build links by adding suffix matches to the fixed-prefix `count`, without intersecting the full audiences.

    An item's suffix is the few users beyond its prefix. All audiences have the same sort order, so any uncounted
    shared users are in the suffix of the item whose prefix ends first. Only those are looked up in the other item.
    """
    in_suffix = F.col("tail") < _min_suffix_length(
        measure.min_shared_with_any(F.col("size")), count_matches=True
    )
    # Also keep each item's first user, so that items with an empty suffix are not dropped.
    items = (
        members.filter(in_suffix | (F.col("tail") == F.col("size")))
        .groupBy("item_id", "size", "copies")
        .agg(
            F.min(F.when(in_suffix, F.struct("degree", "user_id"))).alias("first_late"),
            F.collect_list(F.when(in_suffix, F.col("user_id"))).alias("users"),
        )
    )
    items = materialize(items)

    a_ends_first = F.isnull("first_late_b") | (
        F.col("first_late_a") <= F.col("first_late_b")
    )
    endpoint_cols = (
        F.when(a_ends_first, F.col(f"{name}_{side}"))
        .otherwise(F.col(f"{name}_{other}"))
        .alias(f"{name}_{side}")
        for name in ("item", "size", "copies")
        for side, other in zip(SIDES, reversed(SIDES))
    )
    pairs = attach(candidates, items.drop("users")).select(*endpoint_cols, "count")
    links = audiences.with_overlap(
        pairs, "left", among=items.filter(F.isnotnull("first_late"))
    )
    return links.withColumn("n_shared", F.col("n_shared") + F.col("count")).drop(
        "count"
    )
