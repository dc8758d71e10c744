"""Arithmetic and number formatting with consistent handling of ties and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this many decimal places, so summation order never decides a tie.
DECIMALS = 10
# Added to a denominator, such as a range or a total, to avoid division by zero.
EPSILON = 1e-12


def round_off_noise(value: Column | str) -> Column:
    """Round ``value`` to ``DECIMALS`` places to remove floating-point noise."""
    return F.round(value, DECIMALS)


def to_scaled_units(value: Column) -> Column:
    """Scale ``value`` by ``10**DECIMALS`` and round it. Sorts like ``round_off_noise`` but is much cheaper."""
    return F.rint(value * 10.0**DECIMALS)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two counts and discard the remainder, without losing precision on large values."""
    return F.call_function("div", dividend, divisor)


def weighted_count_if(condition: Column, count_col: str = "n_rows") -> Column:
    """Sum ``count_col`` over the pre-aggregated rows that satisfy ``condition``."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def spread(value: Column | str) -> Column:
    """Return a group's sample standard deviation, or 0 if it has a single value."""
    return round_off_noise(F.coalesce(F.stddev_samp(value), F.lit(0.0)))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is not null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def format_fixed(value: Column | str, decimals: int) -> Column:
    """Format ``value`` to ``decimals`` places, rounding half to even after ``round_off_noise``. Zero is unsigned."""
    return F.bround(
        round_off_noise(value).cast(f"decimal(30, {DECIMALS})"), decimals
    ).cast("string")


def format_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format the exact ratio of two counts to ``decimals`` places, rounding half to even; 0 if undefined."""
    exact_ratio = F.try_divide(
        numerator.cast("decimal(19, 0)"), denominator.cast("decimal(19, 0)")
    )
    return F.bround(F.coalesce(exact_ratio, F.lit(0)), decimals).cast("string")
