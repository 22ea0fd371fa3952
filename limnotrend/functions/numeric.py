"""Numeric helpers for handling missing values and rounding published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this many decimal places depend on Spark's non-deterministic summation order.
NOISE_DECIMALS = 10
# Values that are equal when rounded to this many decimal places are treated as ties.
TIE_DECIMALS = 9
# Tolerance for the floating-point error left when the terms of a sum cancel.
CANCELLATION_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, for columns that use zero as a "not measured" sentinel."""
    return F.when(value != 0, value)


def flush_to_zero(value: Column, below: float = CANCELLATION_TOLERANCE) -> Column:
    """Set values smaller in magnitude than ``below`` to exactly 0, removing floating-point cancellation error."""
    return F.when(F.abs(value) < below, 0.0).otherwise(value)


def is_close(left: Column, right: Column) -> Column:
    """Check whether two values are equal after rounding to ``TIE_DECIMALS`` to remove floating-point noise."""
    return F.round(left, TIE_DECIMALS) == F.round(right, TIE_DECIMALS)


def array_sum(values: Column) -> Column:
    """Sum a numeric array, returning null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def round_decimals(value: Column, decimals: int = 4) -> Column:
    """Round half to even after removing floating-point noise, so 0.00125 becomes 0.0012 however it was computed."""
    return F.bround(F.round(value, NOISE_DECIMALS), decimals)


def round_significant(value: Column, digits: int = 4) -> Column:
    """Round to significant digits, half to even: 0.000123456 becomes 0.0001235, and 0 stays 0."""
    denoised = F.round(value, NOISE_DECIMALS)
    shift = digits - 1 - F.floor(F.log10(F.abs(finite_or_null(denoised))))
    # Only non-negative powers of ten are exact as doubles, so use a separate multiplier and divisor.
    multiplier = F.pow(10.0, F.greatest(shift, F.lit(0)))
    divisor = F.pow(10.0, F.greatest(-shift, F.lit(0)))
    return round_decimals(denoised * multiplier / divisor, 0) * divisor / multiplier
