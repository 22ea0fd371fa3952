"""Screening series for long, contiguous and recent sampling periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_for_compute
from limnotrend.functions.dates import MAX_STEP, split_periods
from limnotrend.functions.expressions import let, quote_column_name
from limnotrend.operators.columns import columns_except
from limnotrend.operators.joins import skew_lookup_join
from limnotrend.operators.reshape import to_long
from limnotrend.operators.series import POINTS, field, nest_series, with_points

MIN_PERIOD_YEARS = 10
ACTIVE_FROM = 2015

_PERIOD_COLUMNS = ["period", "n_years", "kept_period"]


def long_period_points(
    time: str = "year", max_step: int = MAX_STEP, min_length: int = MIN_PERIOD_YEARS
) -> Column:
    """Return the points of a series that belong to a period of at least ``min_length`` distinct time steps."""

    def exclude_steps(steps: Column) -> Column:
        remaining_points = F.filter(
            POINTS, lambda point: ~F.array_contains(steps, point[time])
        )
        return F.when(F.size(steps) > 0, remaining_points).otherwise(F.col(POINTS))

    short_periods = F.filter(
        split_periods(field(time), max_step), lambda period: F.size(period) < min_length
    )
    return let(F.flatten(short_periods), exclude_steps)


def keep_long_periods(
    series_df: DataFrame,
    time: str = "year",
    max_step: int = MAX_STEP,
    min_length: int = MIN_PERIOD_YEARS,
) -> DataFrame:
    """Drop the short periods of each series. The remaining points form a single series, which may have gaps."""
    return with_points(series_df, long_period_points(time, max_step, min_length))


def keep_active_series(
    series_df: DataFrame, time: str = "year", active_from: int = ACTIVE_FROM
) -> DataFrame:
    """Drop the series that ended before ``active_from``."""
    return series_df.filter(F.array_max(field(time)) >= active_from)


def _compute_periods(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_step: int,
    min_length: int,
    gathered: bool = False,
) -> DataFrame:
    """Return one row per period, with its ``_steps`` and the row counts per time step for the full series."""
    steps_df = df.filter(F.col(time).isNotNull()).groupBy(*keys, time).count()
    series_df = nest_series(steps_df, keys, [time, "count"], gathered=gathered)
    series_df = series_df.withColumn("_all", split_periods(field(time), max_step))
    periods_df = series_df.select("*", F.posexplode("_all").alias("_before", "_steps"))
    period_number = F.col("_before") + 1
    length = F.size("_steps")
    long_period_number = F.size(
        F.filter(
            F.slice("_all", 1, period_number),
            lambda period: F.size(period) >= min_length,
        )
    )
    return periods_df.withColumns(
        {
            "period": period_number,
            "n_years": length.cast("long"),
            "kept_period": F.when(length >= min_length, long_period_number),
        }
    )


def describe_periods(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_step: int = MAX_STEP,
    min_length: int = MIN_PERIOD_YEARS,
) -> DataFrame:
    """Return one row per contiguous period for each key, or for the whole table if there are no keys.

    ``period`` numbers all periods from 1; ``kept_period`` numbers only those with at least ``min_length`` steps.
    """
    period_points = F.filter(
        POINTS, lambda point: F.array_contains("_steps", point[time])
    )
    return _compute_periods(df, keys, time, max_step, min_length).select(
        *keys,
        "period",
        F.array_min("_steps").alias("first_year"),
        F.array_max("_steps").alias("last_year"),
        "n_years",
        F.aggregate(
            period_points,
            F.lit(0).cast("long"),
            lambda acc, point: acc + point["count"],
        ).alias("n_rows"),
        "kept_period",
    )


def assign_periods(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_step: int = MAX_STEP,
    min_length: int = MIN_PERIOD_YEARS,
    variables: Sequence[str] = (),
) -> DataFrame:
    """Add ``period``, ``n_years`` and ``kept_period`` (see ``describe_periods``) to each row with a non-null time.

    If ``variables`` is given, the input is in wide format and each listed column is a separate series.
    Those columns are unpivoted only after the join, giving one row per ``variable`` with a non-null ``value``.
    """
    if not variables:
        periods_df = _compute_periods(df, keys, time, max_step, min_length)
        return skew_lookup_join(
            df,
            periods_df.select(*keys, F.explode("_steps").alias(time), *_PERIOD_COLUMNS),
            [*keys, time],
        )

    sampled_flags = [
        F.max(F.when(F.isnotnull(quote_column_name(name)), True)).alias(name)
        for name in variables
    ]
    steps_df = df.groupBy(*keys, time).agg(*sampled_flags)
    sampled_df = to_long(
        repartition_for_compute(steps_df, keys) if keys else steps_df,
        [*keys, time],
        variables,
    )
    periods_df = _compute_periods(
        sampled_df, [*keys, "variable"], time, max_step, min_length, gathered=True
    )
    variable_index = F.array_position(F.lit(list(variables)), F.col("variable")).cast(
        "short"
    )
    period_map = F.map_from_entries(
        F.sort_array(
            F.collect_list(F.struct(variable_index, F.struct(*_PERIOD_COLUMNS)))
        )
    ).alias("_places")
    lookup_df = (
        periods_df.withColumn(time, F.explode("_steps"))
        .groupBy(*keys, time)
        .agg(period_map)
    )
    joined_df = skew_lookup_join(df, lookup_df, [*keys, time])
    long_df = to_long(
        joined_df,
        [name for name in joined_df.columns if name not in variables],
        variables,
    )
    return long_df.withColumn("_place", F.col("_places")[variable_index]).select(
        *columns_except(long_df, "_places"), "_place.*"
    )
