"""Tail probabilities and bootstrap resampling for paired tests and confidence intervals."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ERFC_TERMS = 48
_ERFC_SERIES_LIMIT = 2.5


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0``, with a relative error below 1e-11.

    Uses the power series of erf near zero, and Laplace's continued fraction for larger ``x``, where the
    series would suffer from catastrophic cancellation (Abramowitz and Stegun 7.1.6 and 7.1.14).
    """
    descending_indices = F.sequence(F.lit(_ERFC_TERMS), F.lit(1))
    series = F.aggregate(
        descending_indices, F.lit(1.0), lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1)
    )
    continued_fraction = F.aggregate(
        descending_indices, x, lambda acc, n: x + n / (2 * acc)
    )
    density = F.exp(-x * x) / math.sqrt(math.pi)
    return F.when(x < _ERFC_SERIES_LIMIT, 1 - 2 * x * density * series).otherwise(
        density / continued_fraction
    )


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(statistic / 2))


def doubled_signed_ranks(differences: Column) -> Column:
    """Return twice each difference's signed mid-rank by absolute value. Zeros are ranked but map to 0."""

    def signed_rank(difference: Column) -> Column:
        n_less = F.size(F.filter(differences, lambda x: F.abs(x) < F.abs(difference)))
        n_less_or_equal = F.size(
            F.filter(differences, lambda x: F.abs(x) <= F.abs(difference))
        )
        return F.signum(difference).cast("int") * (n_less + n_less_or_equal + 1)

    return F.transform(differences, signed_rank)


def signed_rank_p_value(ranks: Column) -> Column:
    """Compute the exact two-sided p-value of integer signed ranks, with all sign assignments equally likely.

    The null distribution of the positive rank sum is built one rank at a time, so the cost is cubic in the
    number of ranks rather than exponential. The distribution is symmetric, so one tail is computed and doubled.
    """

    def add_rank(pmf: Column, rank: Column) -> Column:
        padding = F.array_repeat(F.lit(0.0), F.abs(rank))
        return F.zip_with(
            F.concat(pmf, padding),
            F.concat(padding, pmf),
            lambda p_neg, p_pos: (p_neg + p_pos) / 2,
        )

    pmf = F.aggregate(ranks, F.array(F.lit(1.0)), add_rank)
    positive_sum = F.aggregate(
        ranks, F.lit(0), lambda acc, rank: acc + F.greatest(rank, F.lit(0))
    )
    negative_sum = F.aggregate(
        ranks, F.lit(0), lambda acc, rank: acc + F.greatest(-rank, F.lit(0))
    )
    tail = F.slice(pmf, 1, F.least(positive_sum, negative_sum) + 1)
    return F.least(
        F.lit(1.0), 2 * F.aggregate(tail, F.lit(0.0), lambda acc, p: acc + p)
    )


def bootstrap_interval(
    scores: Column, n_resamples: int, confidence: float, seed: int
) -> Column:
    """Compute the percentile bootstrap interval (``lower``, ``upper``) of an array's mean.

    The bounds are null for fewer than two scores. Arrays of the same length share resampling weights, so
    they need only one matrix multiplication per batch and identical scores get identical intervals.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("lower double, upper double")
    def interval(batch: pd.Series) -> pd.DataFrame:
        lengths = batch.map(len).to_numpy()
        bounds = np.full((len(batch), 2), np.nan)
        for length in np.unique(lengths[lengths > 1]):
            sample_counts = np.random.default_rng(seed).multinomial(
                length, np.full(length, 1 / length), n_resamples
            )
            means = np.stack(batch[lengths == length].to_list()) @ (
                sample_counts.T / length
            )
            means.sort(axis=1)
            floor_idx, fraction = np.divmod(np.multiply(quantiles, n_resamples - 1), 1)
            low = means[:, floor_idx.astype(int)]
            high = means[:, np.ceil(floor_idx + fraction).astype(int)]
            bounds[lengths == length] = low + (high - low) * fraction
        return pd.DataFrame(bounds, columns=["lower", "upper"])

    return interval(scores)
