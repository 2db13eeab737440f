"""MinHash LSH schemes, each defining a hash family and how signatures are split into bands."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from itertools import count
from typing import ClassVar

from pyspark.sql import DataFrame

from corater.functions.measures import SimilarityMeasure
from corater.operators.matrix import count_users


@dataclass(frozen=True)
class LSHScheme(ABC):
    """A scheme with `bands` bands of `width` hashes. Two items are candidates if at least `min_bands` bands match."""

    bands: int
    width: int
    min_bands: int = 1
    family: ClassVar[str]

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.min_bands <= self.bands:
            raise ValueError(
                f"{self} needs a width of 1 or more, and min_bands from 1 to bands."
            )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.width

    @property
    def runs(self) -> list[tuple[int, int]]:
        """The (start index, length) of each band. The last band may be shorter."""
        return [
            (start, min(self.width, self.n_hashes - start))
            for start in range(0, self.n_hashes, self.width)
        ]

    @property
    def hash_family(self) -> LSHScheme:
        """The scheme with its banding reset. Schemes with the same hash family can share a signature."""
        return replace(self, bands=1, width=1, min_bands=1)

    def band_keys(self, signature: str) -> list[str]:
        """Return a SQL expression per band of a signature column. A longer signature of the same family also works."""
        return [
            f"slice({signature}, {start + 1}, {length})" for start, length in self.runs
        ]

    def fitted(self, ratings: DataFrame) -> LSHScheme:
        """Return the scheme with any unset parameters inferred from the data."""
        return self

    @abstractmethod
    def hashes(self) -> list[str]:
        """Return the SQL expressions that hash the `user_id` column, in signature order."""


@dataclass(frozen=True)
class AffineScheme(LSHScheme):
    """Affine hashes: hash 0 is the user id x, and hash i is i * (x + 1) mod `modulus` (default: the user count).

    Hash 0 is in addition to the other `bands * width` hashes, so the last band has a single value. Values
    are clipped at `cap`. The family needs no seed and is easy to reproduce elsewhere, but its functions are
    correlated, so its recall depends on the data.
    """

    modulus: int | None = None
    cap: int | None = None
    family = "affine"

    @property
    def n_hashes(self) -> int:
        return self.bands * self.width + 1

    def fitted(self, ratings: DataFrame) -> AffineScheme:
        return (
            self
            if self.modulus is not None
            else replace(self, modulus=count_users(ratings).first().n_users)
        )

    def hashes(self) -> list[str]:
        # Apply the modulus to the id first so the products don't overflow for any 64-bit id.
        step = f"(pmod(user_id, {self._divisor}L) + 1)"
        exprs = [
            "user_id",
            *(
                f"{step} * {hash_no} % {self._divisor}L"
                for hash_no in range(1, self.n_hashes)
            ),
        ]
        return (
            exprs
            if self.cap is None
            else [f"least({expr}, {self.cap}L)" for expr in exprs]
        )

    def alike_hashes(self) -> list[list[int]]:
        """Group the indices of hash functions that produce exactly the same user collisions.

        Two users collide under hash i if their ids are congruent mod modulus / gcd(i, modulus).
        """
        groups: dict[int, list[int]] = {0: [0]}
        for hash_no in range(1, self.n_hashes):
            groups.setdefault(math.gcd(hash_no, self._divisor), []).append(hash_no)
        return list(groups.values())

    @property
    def _divisor(self) -> int:
        if self.modulus is None:
            raise ValueError(
                "Give the scheme a modulus, or take one from the data with fitted()."
            )
        return max(self.modulus, 1)


@dataclass(frozen=True)
class SeededScheme(LSHScheme):
    """Independent 64-bit hashes. Recall is determined by the banding, regardless of the number of users."""

    seed: int = 42
    family = "seeded"

    @classmethod
    def for_measure(
        cls, measure: SimilarityMeasure, max_false_negative_rate: float = 0.001
    ) -> SeededScheme:
        """Return the scheme with the fewest bands that meets the false negative rate at the similarity threshold.

        Two hashes must match, so incidental user overlap rarely produces a candidate. At low thresholds any
        two may match, since bands of width 2 would need a signature several times longer.
        """
        width, min_bands = (2, 1) if measure.min_jaccard >= 0.5 else (1, 2)
        schemes = (cls(bands, width, min_bands) for bands in count(min_bands))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_chance(measure.min_jaccard) <= max_false_negative_rate
        )

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two items with this Jaccard similarity don't become candidates."""
        p_match = jaccard**self.width
        return sum(
            math.comb(self.bands, n_matches)
            * p_match**n_matches
            * (1 - p_match) ** (self.bands - n_matches)
            for n_matches in range(self.min_bands)
        )

    def hashes(self) -> list[str]:
        return [
            f"xxhash64(user_id, {self.seed * 2**32 + hash_no}L)"
            for hash_no in range(self.n_hashes)
        ]


# Default schemes for the Jaccard and cosine searches, and the default cap for capped signatures.
JACCARD_SCHEME = AffineScheme(bands=10, width=5)
COSINE_SCHEME = AffineScheme(bands=10, width=3)
SIGNATURE_CAP = 10_000
