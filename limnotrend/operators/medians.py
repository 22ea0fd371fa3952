"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.operators.joins import join_on, skew_lookup_join


def summarise_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    median_col: str,
    *aggregates: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per key with the aggregates and the exact median of ``value`` in ``median_col``.

    Spark's built-in median holds all of a group's distinct values in one task. Instead, this uses
    approximate percentiles to find bounds guaranteed to contain the median. Clamping values to those
    bounds preserves the median and leaves only about ``6 / accuracy`` of the group to be ranked.
    """
    margin = min(3 / accuracy, 0.5)
    summary_df = df.groupBy(*keys).agg(
        *aggregates,
        F.count(value).alias("_values"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
    )
    summary_df = materialise(summary_df, "summary")
    ranked_df = (
        skew_lookup_join(
            df.select(*keys, value).dropna(subset=[value]),
            summary_df.select(*keys, "_values", "_bracket"),
            keys,
        )
        .groupBy(
            *keys,
            "_values",
            F.greatest(
                F.col("_bracket")[0], F.least(value, F.col("_bracket")[1])
            ).alias("_at"),
        )
        .count()
        .withColumn(
            "_reached", F.sum("count").over(Window.partitionBy(*keys).orderBy("_at"))
        )
    )
    lower = F.expr("min(_at) FILTER (WHERE 2 * _reached >= _values)")
    upper = F.expr("min(_at) FILTER (WHERE 2 * _reached > _values)")
    medians_df = ranked_df.groupBy(*keys).agg(((lower + upper) / 2).alias(median_col))
    return join_on(summary_df.drop("_values", "_bracket"), medians_df, keys)
