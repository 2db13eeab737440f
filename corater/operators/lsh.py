"""Item similarity search with MinHash LSH (Broder, 1997; Leskovec, Rajaraman and Ullman, chapter 3).

Items whose signatures match on a band share a *bucket* and become candidates. Candidates are verified against
their full user sets, so the search can produce false negatives but never false positives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import Jaccard, SimilarityMeasure
from corater.functions.values import sql_array, total
from corater.operators.audiences import Audiences
from corater.operators.copies import ItemGroups, DuplicateItemGroups
from corater.operators.exact_search import find_exact_links
from corater.operators.links import LINK_ENDPOINT_COLUMNS, Links
from corater.operators.matrix import drop_null_ids
from corater.operators.pairs import SIDES, rename_for_side, attach, filter_by_similarity
from corater.operators.schemes import LSHScheme, SeededScheme
from corater.operators.skew import (
    enrich_by_key,
    skew_join,
    salted_join,
    repartition_by_keys,
)
from corater.scratch import materialize, materialize_measured
from corater.session import run_in_parallel

# Buckets are keyed by a 128-bit hash of the band index and values, which is far cheaper to shuffle and compare.
BUCKET = ["bucket_high", "bucket_low"]

# A bucket with more items than this is considered skewed.
CROWDED_BUCKET = 64

# Maximum user comparisons per interaction for self-joining skewed buckets like any others. This is
# roughly the cost of the exact search, which is the fallback above this limit.
AFFORDABLE_COMPARISONS = 200

# Approximate cost of generating one pair, measured in user comparisons.
COMPARISONS_PER_PAIR = 20


def hash_users(ratings: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return each user's hash values under a fitted scheme, as (user_id, hashes)."""
    users = drop_null_ids(ratings).select("user_id").distinct()
    return users.withColumn("hashes", sql_array(scheme.hashes()))


def minhash_signatures(
    ratings: DataFrame, scheme: LSHScheme, *extra_aggs: Column
) -> DataFrame:
    """Compute MinHash signatures as (item_id, signature), plus any `extra_aggs`. Supports streaming input.

    Minimums are aggregated map-side and unaffected by duplicates, so each task shuffles one signature per item.
    For a large table, pass `Audiences.interactions`, where an item's rows are usually in a single task.
    """
    signature = sql_array(f"min({hash_expr})" for hash_expr in scheme.hashes())
    return (
        drop_null_ids(ratings)
        .groupBy("item_id")
        .agg(signature.alias("signature"), *extra_aggs)
    )


@dataclass(frozen=True)
class FittedAudiences:
    """Materialized `audiences` and the LSH `scheme` fitted to them."""

    audiences: Audiences
    scheme: LSHScheme

    @classmethod
    def of(cls, ratings: DataFrame, scheme: LSHScheme) -> FittedAudiences:
        """Build the audiences and fit the scheme in parallel, from any DataFrame with user_id and item_id."""
        return cls(
            *run_in_parallel(
                ratings.sparkSession,
                partial(Audiences.of, ratings),
                partial(scheme.fitted, ratings),
            )
        )

    @property
    def signatures(self) -> DataFrame:
        """(item_id, signature, size) for every item. Shuffles the user set instead of the signature if it is shorter."""

        def compute_signatures(audience_rows: DataFrame) -> DataFrame:
            interactions = replace(self.audiences, rows=audience_rows).interactions
            return minhash_signatures(
                interactions, self.scheme, F.count("*").alias("size")
            )

        rows = self.audiences.rows
        is_short = (F.col("parts") == 1) & (F.size("users") < self.scheme.n_hashes)
        return compute_signatures(
            repartition_by_keys(rows.filter(is_short), "item_id")
        ).union(compute_signatures(rows.filter(~is_short)))


def capped(signature_col: str, cap: int) -> Column:
    """Clip every value in the signature column to at most `cap`."""
    return F.transform(signature_col, lambda value: F.least(value, F.lit(cap)))


def lsh_bands(signatures: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Explode each signature into one row per band, with `band`, `band_key` and the `BUCKET` columns."""
    bands = signatures.select(
        "*",
        F.posexplode(sql_array(scheme.band_keys("signature"))).alias(
            "band", "band_key"
        ),
    )
    return bands.drop("signature").withColumns(
        {name: F.xxhash64(F.lit(name), "band", "band_key") for name in BUCKET}
    )


def lsh_buckets(bands: DataFrame, *keep: str) -> DataFrame:
    """Return buckets with at least two items and their `bucket_size`. Use `keep` to retain band or band_key."""
    return (
        bands.groupBy(*BUCKET, *keep)
        .agg(F.count("*").alias("bucket_size"))
        .filter(F.col("bucket_size") > 1)
    )


def band_index(signatures: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return one row per signature and band, with `band`, `band_key` and `bucket_size`. Includes singleton buckets."""
    return (
        _with_bucket_size(lsh_bands(signatures, scheme), "left")
        .fillna({"bucket_size": 1})
        .drop(*BUCKET)
    )


def find_bucket_members(signatures: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return one row per signature and shared bucket, with the `BUCKET` columns and `bucket_size`."""
    return _with_bucket_size(
        lsh_bands(signatures, scheme).drop("band", "band_key"), "inner"
    )


def is_crowded() -> Column:
    """Check whether a row from `find_bucket_members` belongs to a skewed bucket."""
    return F.col("bucket_size") > CROWDED_BUCKET


def skewed_bucket_cost(size: Column) -> Column:
    """Estimate the cost of self-joining skewed buckets and comparing `size` users per pair.

    Use as an aggregate over the output of `find_bucket_members`.
    """
    return total(
        F.when(is_crowded(), F.col("bucket_size") / 2 * (size + COMPARISONS_PER_PAIR))
    )


def generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Self-join `find_bucket_members` output by bucket into distinct pairs, with `n_bands` and both items' columns."""
    a, b = (rename_for_side(members, side, *BUCKET, "bucket_size") for side in SIDES)
    collisions = salted_join(b, a, BUCKET, key_rows="bucket_size", dealt_id="item_b")
    collisions = collisions.filter(F.col("item_a") < F.col("item_b")).drop(*BUCKET)
    return collisions.groupBy(collisions.columns).agg(
        F.count("*").cast("int").alias("n_bands")
    )


def count_matching_bands(scheme: LSHScheme) -> Column:
    """Count the bands on which the columns `signature_a` and `signature_b` fully match."""
    # Unrolled per band because `zip_with` would disable whole-stage code generation.
    bands = zip(scheme.band_keys("signature_a"), scheme.band_keys("signature_b"))
    return F.expr(" + ".join(f"int({a} = {b})" for a, b in bands))


def is_candidate_pair(scheme: LSHScheme) -> Column:
    """Check whether the two signatures match on at least `scheme.min_bands` bands."""
    return count_matching_bands(scheme) >= scheme.min_bands


def passes_size_filter(measure: SimilarityMeasure) -> Column:
    """Check whether user sets of `size_a` and `size_b` can reach the similarity threshold."""
    return measure.min_shared(F.col("size_a"), F.col("size_b")) <= F.least(
        "size_a", "size_b"
    )


@dataclass(frozen=True)
class SearchIndex:
    """A materialized LSH index: `audiences`, their `signatures` with set sizes, and bucket `members`."""

    scheme: LSHScheme
    audiences: Audiences
    signatures: DataFrame
    members: DataFrame
    is_overcrowded: bool

    @classmethod
    def build(cls, ratings: DataFrame, scheme: LSHScheme) -> SearchIndex:
        """Index any DataFrame with user_id and item_id, and estimate the cost of its skewed buckets."""
        fitted = FittedAudiences.of(ratings, scheme)
        signatures, (n_interactions,) = materialize_measured(
            fitted.signatures, total("size")
        )
        members = find_bucket_members(signatures, fitted.scheme)
        members, (n_comparisons,) = materialize_measured(
            members, skewed_bucket_cost(F.col("size"))
        )
        exceeds_budget = n_comparisons > AFFORDABLE_COMPARISONS * n_interactions
        return cls(fitted.scheme, fitted.audiences, signatures, members, exceeds_budget)

    def links(self, measure: SimilarityMeasure) -> Links:
        """Return links for exactly those LSH candidate pairs that meet the similarity threshold.

        A heavy user or a capped hash can put most of the catalogue in one bucket. Such buckets are never
        self-joined: the exact search runs over their items, and its pairs are checked against the scheme.
        """
        interactions = self.audiences.interactions
        if not self.is_overcrowded:
            candidates = generate_bucket_pairs(ItemGroups().leaders_only(self.members))
            return Links(
                self._verified(candidates, measure), interactions, ItemGroups()
            )

        skewed_items = materialize(
            self.members.filter(is_crowded())
            .select("item_id", F.lit(True).alias("crowded"))
            .distinct()
        )
        exact_links = find_exact_links(
            materialize(skew_join(interactions, skewed_items, "item_id", "left_semi")),
            measure,
        )
        skewed_pairs = attach(exact_links.rows, self.signatures.drop("size")).filter(
            is_candidate_pair(self.scheme)
        )
        unskewed_members = exact_links.copies.leaders_only(
            enrich_by_key(self.members.filter(~is_crowded()), skewed_items, "item_id")
        )
        other_pairs = self._verified(
            generate_bucket_pairs(unskewed_members).filter(
                F.isnull("crowded_a") | F.isnull("crowded_b")
            ),
            measure,
        )
        return replace(
            exact_links,
            rows=other_pairs.union(skewed_pairs.select(other_pairs.columns)),
            interactions=interactions,
        )

    def _verified(self, candidates: DataFrame, measure: SimilarityMeasure) -> DataFrame:
        candidates = candidates.filter(
            passes_size_filter(measure) & (F.col("n_bands") >= self.scheme.min_bands)
        )
        return filter_by_similarity(
            self.audiences.with_overlap(candidates.select(LINK_ENDPOINT_COLUMNS)),
            measure,
        )


def candidate_pairs(ratings: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return every pair that shares a bucket, as (item_a, item_b, n_bands, similarity), using Jaccard similarity.

    No threshold is applied, so the output is quadratic in the largest bucket; estimate it with `compute_band_load`.
    """
    index = SearchIndex.build(ratings, scheme)
    item_groups = (
        DuplicateItemGroups(index.audiences.interactions)
        if index.is_overcrowded
        else ItemGroups()
    )
    links = item_groups.with_own_links(
        index.audiences.with_overlap(
            generate_bucket_pairs(item_groups.leaders_only(index.members))
        )
    )
    links = links.fillna({"n_bands": len(scheme.runs)}).withColumn(
        "similarity", Jaccard().score()
    )
    return item_groups.expand(links, ["n_bands", "similarity"])


def similar_items(
    ratings: DataFrame, measure: SimilarityMeasure, scheme: LSHScheme | None = None
) -> DataFrame:
    """Find similar pairs with LSH and return them as (item_a, item_b, similarity), smaller id first.

    The default scheme has a false negative rate of 0.1% at the threshold, and lower for more similar pairs.
    """
    index = SearchIndex.build(ratings, scheme or SeededScheme.for_measure(measure))
    return index.links(measure).pairs("similarity")


def _with_bucket_size(bands: DataFrame, how: str) -> DataFrame:
    # Prevent a broadcast join: the planner's size estimate ignores the rows added by exploding into bands.
    return skew_join(bands, lsh_buckets(bands).hint("merge"), BUCKET, how)
