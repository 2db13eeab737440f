"""Set similarity measures computed from set sizes and intersection size."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prevents floating-point error from rounding an exact integer bound up to the next integer.
_ROUNDING_MARGIN = 1 - 1e-12


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """A similarity measure with an inclusive threshold.

    `score` and `is_met` read the columns `n_shared`, `size_a` and `size_b`.
    """

    threshold: float = 0.5
    name: ClassVar[str]

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}."
            )

    def score(self) -> Column:
        """Return the similarity score, or null if either set is empty."""
        n_shared, size_a, size_b = _count_columns("double")
        return F.when(
            (size_a > 0) & (size_b > 0), self._score(n_shared, size_a, size_b)
        )

    def is_met(self) -> Column:
        """Check whether the threshold is met, using integer arithmetic so that scores equal to it always pass."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return self._is_met(
            *_count_columns("decimal(12,0)"), ratio.numerator, ratio.denominator
        )

    def min_shared(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum intersection size for two sets of these sizes to meet the threshold."""
        return F.ceil(
            self._min_shared(size_a.cast("double"), size_b.cast("double"))
            * _ROUNDING_MARGIN
        )

    def max_shared_if_dissimilar(self, size_a: Column, size_b: Column) -> Column:
        """Return an upper bound on the intersection size of two sets of these sizes that are below the threshold."""
        # The margin covers the rounding of the threshold to a fraction in `is_met`.
        min_overlap = self._min_shared(size_a.cast("double"), size_b.cast("double"))
        return F.least(
            size_a, size_b, F.floor(min_overlap * (1 + 1e-6 / self.threshold))
        )

    def min_shared_with_any(self, size: Column) -> Column:
        """Return the minimum intersection size between a set and a similar set of any size."""
        return F.ceil(size * (self.min_jaccard * _ROUNDING_MARGIN))

    @property
    @abstractmethod
    def min_jaccard(self) -> float:
        """The lowest Jaccard similarity among similar pairs, reached when one set contains the other."""

    @abstractmethod
    def _score(self, n_shared: Column, size_a: Column, size_b: Column) -> Column: ...

    @abstractmethod
    def _is_met(
        self,
        n_shared: Column,
        size_a: Column,
        size_b: Column,
        numerator: int,
        denominator: int,
    ) -> Column: ...

    @abstractmethod
    def _min_shared(self, size_a: Column, size_b: Column) -> Column: ...


class Jaccard(SimilarityMeasure):
    """Jaccard similarity: intersection size divided by union size."""

    name = "jaccard"

    @property
    def min_jaccard(self) -> float:
        return self.threshold

    def _score(self, n_shared: Column, size_a: Column, size_b: Column) -> Column:
        return n_shared / (size_a + size_b - n_shared)

    def _is_met(
        self,
        n_shared: Column,
        size_a: Column,
        size_b: Column,
        numerator: int,
        denominator: int,
    ) -> Column:
        return n_shared * denominator >= (size_a + size_b - n_shared) * numerator

    def _min_shared(self, size_a: Column, size_b: Column) -> Column:
        return (size_a + size_b) * (self.threshold / (1 + self.threshold))


class Cosine(SimilarityMeasure):
    """Cosine similarity of two binary vectors: intersection size divided by sqrt(size_a * size_b)."""

    name = "cosine"

    @property
    def min_jaccard(self) -> float:
        return self.threshold**2

    def _score(self, n_shared: Column, size_a: Column, size_b: Column) -> Column:
        return n_shared / F.sqrt(size_a * size_b)

    def _is_met(
        self,
        n_shared: Column,
        size_a: Column,
        size_b: Column,
        numerator: int,
        denominator: int,
    ) -> Column:
        return n_shared * n_shared * denominator**2 >= size_a * size_b * numerator**2

    def _min_shared(self, size_a: Column, size_b: Column) -> Column:
        return F.sqrt(size_a * size_b) * self.threshold


class Overlap(SimilarityMeasure):
    """Intersection size, not normalized by set size. The threshold is a count."""

    name = "overlap"

    def __post_init__(self) -> None:
        if self.threshold < 1:
            raise ValueError(f"The threshold must be at least 1, not {self.threshold}.")

    def min_shared_with_any(self, size: Column) -> Column:
        return self.min_shared(size, size)

    @property
    def min_jaccard(self) -> float:
        return 0.0

    def _score(self, n_shared: Column, size_a: Column, size_b: Column) -> Column:
        return n_shared

    def _is_met(
        self,
        n_shared: Column,
        size_a: Column,
        size_b: Column,
        numerator: int,
        denominator: int,
    ) -> Column:
        return n_shared * denominator >= numerator

    def _min_shared(self, size_a: Column, size_b: Column) -> Column:
        return F.lit(float(self.threshold))


def _count_columns(data_type: str) -> list[Column]:
    return [F.col(name).cast(data_type) for name in ("n_shared", "size_a", "size_b")]
