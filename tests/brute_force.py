"""Brute-force, single-machine reference implementations for testing the distributed algorithms."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

from corater.functions.measures import Jaccard, SimilarityMeasure

Vectors = Mapping[int, np.ndarray]
Model = tuple[Vectors, Vectors]


def group_users_by_item(rows: Iterable[Sequence]) -> dict[int, set[int]]:
    users_by_item = defaultdict(set)
    for user, item, *_ in rows:
        if user is not None and item is not None:
            users_by_item[item].add(user)
    return dict(users_by_item)


def valid(rows: Iterable[Sequence]) -> list[tuple]:
    return [tuple(row) for row in rows if None not in row[:3] and math.isfinite(row[2])]


def exclude_holdout(
    rows: Iterable[Sequence], holdout: Iterable[Sequence]
) -> list[tuple]:
    holdout_keys = {tuple(row[:2]) for row in holdout}
    return [tuple(row) for row in rows if tuple(row[:2]) not in holdout_keys]


def latest(rows: Iterable[Sequence]) -> list[tuple]:
    sorted_rows = sorted(
        valid(rows),
        key=lambda row: (row[3].timestamp() if row[3] else -math.inf, row[2]),
    )
    return list({row[:2]: row for row in sorted_rows}.values())


def filter_valid_vectors(factors: Iterable[Sequence]) -> dict[int, np.ndarray]:
    return {
        key: np.array(vector)
        for key, vector in factors
        if vector
        and len(vector) == 10
        and all(value is not None and math.isfinite(value) for value in vector)
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def find_similar_pairs(
    users_by_item: Mapping[int, set], measure: SimilarityMeasure
) -> list[tuple[int, int, int, float]]:
    """(item_a, item_b, n_shared, similarity) of all pairs that reach the threshold."""
    threshold = Fraction(str(measure.threshold))
    pairs = []
    for (item_a, a), (item_b, b) in combinations(sorted(users_by_item.items()), 2):
        n_shared = len(a & b)
        if isinstance(measure, Jaccard):
            is_similar = n_shared >= threshold * len(a | b)
            score = jaccard(a, b)
        else:
            is_similar = n_shared**2 >= threshold**2 * len(a) * len(b)
            score = n_shared / math.sqrt(len(a) * len(b))
        if is_similar:
            pairs.append((item_a, item_b, n_shared, score))
    return pairs


def find_affine_candidates(
    users_by_item: Mapping[int, set], band_size: int, max_hash: float = math.inf
) -> dict[tuple[int, int], int]:
    """Return the number of matching LSH bands for each item pair with at least one match."""
    n_users = len(set().union(*users_by_item.values()))
    bands = {}
    for item, users in sorted(users_by_item.items()):
        minhashes = [min(users)] + [
            min(i * (user + 1) % n_users for user in users)
            for i in range(1, 10 * band_size + 1)
        ]
        signature = [min(value, max_hash) for value in minhashes]
        bands[item] = {
            (start, *signature[start : start + band_size])
            for start in range(0, len(signature), band_size)
        }
    return {
        (a, b): len(bands[a] & bands[b])
        for a, b in combinations(bands, 2)
        if bands[a] & bands[b]
    }


def find_top_similar(users_by_item: Mapping[int, set], k: int) -> list[tuple]:
    rows = []
    for item, users in users_by_item.items():
        candidates = [
            (-jaccard(users, other_users), other, len(users & other_users))
            for other, other_users in users_by_item.items()
        ]
        top_k = sorted(
            (score, other, n_shared)
            for score, other, n_shared in candidates
            if n_shared and other != item
        )[:k]
        rows += [
            (item, rank, other, n_shared, -score)
            for rank, (score, other, n_shared) in enumerate(top_k, 1)
        ]
    return rows


def compute_k_core(users_by_item: Mapping[int, set], min_degree: int) -> list[tuple]:
    edges = [(user, item) for item, users in users_by_item.items() for user in users]
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = [
            (user, item)
            for user, item in edges
            if min(user_degrees[user], item_degrees[item]) >= min_degree
        ]
        if remaining_edges == edges:
            return [
                (user, item, user_degrees[user], item_degrees[item])
                for user, item in edges
            ]
        edges = remaining_edges


def solve_ridge(
    rows: Iterable[Sequence], fixed_factors: Vectors, reg_param: float = 0.5
) -> dict[int, np.ndarray]:
    """Solve a ridge regression per id from (id, other_id, rating) rows, holding the other_id factors fixed."""
    samples_by_id = defaultdict(list)
    for key, other_id, rating, *_ in rows:
        if other_id in fixed_factors:
            samples_by_id[key].append(np.append(fixed_factors[other_id], rating))
    factors = {}
    for key, samples in samples_by_id.items():
        matrix = np.array(samples)[:, :-1]
        ratings = np.array(samples)[:, -1]
        regularization = reg_param * len(samples) * np.eye(matrix.shape[1])
        factors[key] = np.linalg.solve(
            matrix.T @ matrix + regularization, matrix.T @ ratings
        )
    return factors


def fit_als(
    rows: Sequence[Sequence], items: Vectors, iterations: int, reg_param: float = 0.5
) -> Model:
    by_item = [(item, user, rating) for user, item, rating, *_ in rows]
    for _ in range(iterations):
        users = solve_ridge(rows, items, reg_param)
        items = solve_ridge(by_item, users, reg_param)
    return users, items


def fit(
    rows: Sequence[Sequence],
    rank: int = 10,
    iterations: int = 20,
    reg_param: float = 0.5,
) -> Model:
    rng = np.random.default_rng(0)
    initial_factors = {
        item: rng.normal(size=rank) / math.sqrt(rank)
        for item in sorted({row[1] for row in rows})
    }
    return fit_als(rows, initial_factors, iterations, reg_param)


def cost(
    rows: Iterable[Sequence], users: Vectors, items: Vectors, reg_param: float = 0.5
) -> float:
    return sum(
        (rating - users[user] @ items[item]) ** 2
        + reg_param * (users[user] @ users[user] + items[item] @ items[item])
        for user, item, rating, *_ in rows
    )


def compute_residuals(
    rows: Iterable[Sequence], users: Vectors, items: Vectors
) -> list[float]:
    """Return the rating minus the dot product for each valid row that has both user and item factors."""
    return [
        r - users[user] @ items[item]
        for user, item, r, *_ in valid(rows)
        if user in users and item in items
    ]


def root_mean_square(values: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(values))))


def best_matches(
    queries: Vectors, targets: Vectors, k: int, excluded: set[tuple[int, int]]
) -> list[tuple]:
    rows = []
    ids = list(targets)
    matrix = np.array(list(targets.values()))
    for query, vector in queries.items():
        scores = zip((-matrix @ vector).tolist(), ids)
        top_k = sorted(entry for entry in scores if (query, entry[1]) not in excluded)[
            :k
        ]
        rows += [
            (query, rank, key, -score) for rank, (score, key) in enumerate(top_k, 1)
        ]
    return rows


def explode_vectors(
    vectors: Vectors, counts: Mapping[int, int] | None = None
) -> list[tuple]:
    """Explode vectors into (id, dim, value) rows, appending each ID's count if `counts` is given."""
    rows = [
        (key, dim, value)
        for key, vector in vectors.items()
        for dim, value in enumerate(vector.tolist())
    ]
    return rows if counts is None else [(*row, counts[row[0]]) for row in rows]
