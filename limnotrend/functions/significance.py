"""Derive p-values, significance stars and published trend directions from test statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnotrend.functions.expressions import let

ALPHA = 0.05
# Inclusive upper bound on the p-value for each significance label.
STAR_THRESHOLDS = (
    (0.0001, "****"),
    (0.001, "***"),
    (0.01, "**"),
    (0.05, "*"),
    (1.0, "ns"),
)

_STEP = 0.5
_TERMS = 13


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0`` to about 13 digits. Spark has no built-in for it.

    Applies the trapezoidal rule to the function's integral form, with a correction for the pole of the
    integrand (Matta and Reichel 1971).
    """
    x_squared = x * x
    nodes = F.expr(f"transform(sequence(1, {_TERMS}), n -> pow(n * {_STEP}D, 2))")
    total = F.aggregate(
        nodes,
        0.5 / x_squared,
        lambda acc, node: acc + F.exp(-node) / (node + x_squared),
    )
    pole_term = F.when(
        x < math.pi / _STEP, 2 / F.expm1(x * (2 * math.pi / _STEP))
    ).otherwise(0.0)
    return F.when(x_squared == 0, 1.0).otherwise(
        x * F.exp(-x_squared) * total * (2 * _STEP / math.pi) - pole_term
    )


def kendall_p_value(statistic: Column, variance: Column) -> Column:
    """Compute the two-sided p-value of a Kendall score using the normal approximation with continuity correction."""
    scaled_z = F.try_divide(F.abs(statistic) - 1, F.sqrt(variance * 2))
    return F.when((statistic == 0) & variance.isNotNull(), 1.0).otherwise(
        let(scaled_z, erfc)
    )


def significance_stars(p_value: Column) -> Column:
    """Map an unrounded p-value to its conventional significance label, preserving nulls."""
    return F.coalesce(
        *[F.when(p_value <= threshold, label) for threshold, label in STAR_THRESHOLDS]
    )


def trend_direction(p_value: Column, slope: Column, alpha: float = ALPHA) -> Column:
    """Return 1 for a significant increase, -1 for a significant decrease and 0 for no trend.

    Returns null when the published figures are inconclusive: a p-value of exactly ``alpha``,
    or a significant slope of 0.
    """
    is_significant = p_value < alpha
    return (
        F.when(is_significant & (slope > 0), 1)
        .when(is_significant & (slope < 0), -1)
        .when(p_value > alpha, 0)
    )
