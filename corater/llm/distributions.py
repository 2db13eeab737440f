"""Probability distributions as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from corater.llm.expressions import let

_STIRLING_SHIFT = 8
_BISECTIONS = 40


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1), so the result is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def log_gamma(x: Column) -> Column:
    """Approximate the natural log of the gamma function for positive `x` using Stirling's series, to about 1e-11."""
    x = x.cast("double")
    z = x + _STIRLING_SHIFT
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - inverse_square / 1680) * inverse_square)
        * inverse_square
    ) / z
    shifted = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return shifted - F.log(
        math.prod((x + offset for offset in range(1, _STIRLING_SHIFT)), start=x)
    )


def binomial_upper_bound(n_events: Column, n_trials: Column, alpha: float) -> Column:
    """Return the exact (Clopper-Pearson) upper confidence bound: the rate at which P(X <= n_events) is `alpha`."""
    k, n = n_events, n_trials

    def binomial_cdf(rate: Column, log_binomial_coeff: Column) -> Column:
        def add_term(acc: Column, j: Column) -> Column:
            return 1 + acc * j * (1 - rate) / ((n - j + 1) * rate)

        terms = F.sequence(F.greatest(k - _tail_cutoff(k), F.lit(0)), k)
        pmf = F.exp(log_binomial_coeff + k * F.log(rate) + (n - k) * F.log1p(-rate))
        return pmf * F.aggregate(terms, F.lit(1.0), add_term)

    def bisect(log_binomial_coeff: Column) -> Column:
        def tighten_bound(bound: Column, step: Column) -> Column:
            return let(
                bound - (1 - k / n) * F.pow(0.5, step),
                lambda rate: F.when(
                    binomial_cdf(rate, log_binomial_coeff) <= alpha, rate
                ).otherwise(bound),
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTIONS)), F.lit(1.0), tighten_bound
        )

    return F.when(
        k < n, let(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1), bisect)
    ).otherwise(1.0)


def sample_hypergeometric(
    n_total: Column, n_successes: Column, n_draws: Column, keys: Sequence[Column]
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement, seeded by `keys`.

    Uses weighted reservoir sampling: each possible count replaces the current choice with probability equal to its
    share of the cumulative weight.
    """
    mean = F.floor(n_successes / F.greatest(n_total, F.lit(1)) * n_draws)
    lower_bound = F.greatest(
        F.lit(0), n_draws + n_successes - n_total, mean - _tail_cutoff(mean)
    )
    upper_bound = F.least(n_draws, n_successes, mean + _tail_cutoff(mean))

    def update_reservoir(state: Column, k: Column) -> Column:
        pmf_ratio = (
            k
            / (n_successes - k + 1)
            * ((n_total - n_successes - n_draws + k) / (n_draws - k + 1))
        )
        cumulative_weight = 1 + state["weight_so_far"] * pmf_ratio
        choice = F.when(uniform(*keys, k) * cumulative_weight < 1, k).otherwise(
            state["choice"]
        )
        return F.struct(
            cumulative_weight.alias("weight_so_far"), choice.alias("choice")
        )

    initial_state = F.struct(
        F.lit(0.0).alias("weight_so_far"), lower_bound.alias("choice")
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _tail_cutoff(mean: Column) -> Column:
    """Return a distance from the mean beyond which the tail probability is negligible at double precision."""
    return F.ceil(10 * F.sqrt(mean)) + 30
