"""Poisson binomial tail probability: at least k successes in independent trials with unequal probabilities.

A group of any size is reduced to a fixed number of sums, so its rows never have to fit in one task.
When the variance is small, nearly all probability mass lies in ``_DFT_POINTS`` values around the mean,
and the distribution is recovered from the characteristic function at that many frequencies. Larger
variances use a skewness-corrected normal approximation. Both are within 0.002 of the exact probability.
See Hong, "On computing the distribution function for the Poisson binomial distribution" (2013).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    sin,
    sqrt,
    when,
)

_DFT_POINTS = 33
_SMALL_VARIANCE = 16.0
_FREQUENCIES = {k: math.tau * k / _DFT_POINTS for k in range(1, _DFT_POINTS // 2 + 1)}

# Abramowitz and Stegun, formula 26.2.17: approximates the normal tail to within 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_density(z: Column) -> Column:
    return exp(-0.5 * z * z) / math.sqrt(math.tau)


def normal_cdf(z: Column) -> Column:
    t = 1.0 / (1.0 + _TAIL_SCALE * F.abs(z))
    polynomial = lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    return 0.5 + signum(z) * (0.5 - normal_density(z) * polynomial)


def summary(probability_col: str) -> list[Column]:
    """Return the aggregate expressions over ``probability_col`` that ``probability_at_least`` requires."""
    p = col(probability_col)
    variance = p * (1.0 - p)
    aggregates = [
        F.sum(p).alias("_mean"),
        F.sum(variance).alias("_variance"),
        F.sum(variance * (1.0 - 2.0 * p)).alias("_third"),
    ]
    for k, angle in _FREQUENCIES.items():
        cos_minus_one = math.cos(angle) - 1.0
        aggregates.append(
            F.sum(log1p(2.0 * cos_minus_one * variance)).alias(f"_log_power_{k}")
        )
        aggregates.append(
            F.sum(atan2(p * math.sin(angle), 1.0 + p * cos_minus_one)).alias(
                f"_phase_{k}"
            )
        )
    return aggregates


def probability_at_least(min_successes_col: str) -> Column:
    """Return the probability of at least ``min_successes_col`` successes in a group aggregated with ``summary``."""
    min_successes = col(min_successes_col)
    probability = when(
        col("_variance") <= _SMALL_VARIANCE, _tail_by_fourier_inversion(min_successes)
    ).otherwise(_tail_by_normal_approximation(min_successes))
    return greatest(lit(0.0), least(lit(1.0), probability))


def _tail_by_fourier_inversion(min_successes: Column) -> Column:
    support_start = greatest(lit(0.0), rint("_mean") - _DFT_POINTS // 2)
    support_end = support_start + _DFT_POINTS
    tail_width = support_end - least(
        greatest(min_successes, support_start), support_end
    )
    tail_midpoint = support_end - (tail_width + 1.0) / 2.0
    fourier_terms = (
        exp(col(f"_log_power_{k}") / 2.0)
        * cos(col(f"_phase_{k}") - tail_midpoint * angle)
        * sin(tail_width * (angle / 2.0))
        * (2.0 / math.sin(angle / 2.0))
        for k, angle in _FREQUENCIES.items()
    )
    return sum(fourier_terms, tail_width) / _DFT_POINTS


def _tail_by_normal_approximation(min_successes: Column) -> Column:
    z = (min_successes - 0.5 - col("_mean")) / sqrt("_variance")
    skewness = col("_third") / F.pow("_variance", 1.5)
    return 1.0 - normal_cdf(z) - skewness * (1.0 - z * z) * normal_density(z) / 6.0
