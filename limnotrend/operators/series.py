"""Series tables: one row per time series, with its ``points`` as an array of structs in time order.

Screening, testing and smoothing all use this schema and need no further shuffle. A series has one
point per time step, so its size is bounded by its time span rather than the number of samples.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_for_compute
from limnotrend.functions.expressions import quote_column_name
from limnotrend.functions.numeric import flush_to_zero, is_finite
from limnotrend.operators.columns import columns_except
from limnotrend.operators.joins import join_on

POINTS = "points"


def field(name: str) -> Column:
    """Extract one field from every point in a series as an array."""
    return F.col(POINTS)[name]


def nest_series(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    *aggregates: Column,
    gathered: bool = False,
) -> DataFrame:
    """Nest rows into series, with points sorted by their fields. Expects one row per key and time step.

    Set ``gathered`` to skip repartitioning when the input is already partitioned across all tasks
    by a subset of the keys.
    """
    points = F.sort_array(F.collect_list(F.struct(*fields)))
    partitioned_df = repartition_for_compute(df, keys) if keys and not gathered else df
    return partitioned_df.groupBy(*keys).agg(points.alias(POINTS), *aggregates)


def unnest_series(series_df: DataFrame) -> DataFrame:
    """Explode each series to one row per point, with the point's fields in place of the ``points`` column."""
    return series_df.select(
        [
            F.inline(POINTS) if name == POINTS else quote_column_name(name)
            for name in series_df.columns
        ]
    )


def mean_series(
    samples_df: DataFrame,
    site_keys: Sequence[str],
    time_cols: Sequence[str],
    variables: Sequence[str],
    balance: str | None = None,
    weight: str | None = None,
    zero_below: float = 0.0,
    gathered: bool = False,
) -> DataFrame:
    """Average wide-format samples into one series per site and ``variable``, with points (*time_cols, value, n).

    If ``balance`` names a column, such as a season, the value is the mean of its group means, so a
    densely sampled summer has the same weight as a single winter sample. The ``weight`` column holds
    the number of samples each row represents. Means with a magnitude below ``zero_below`` are treated
    as floating-point cancellation error and set to zero. All variables are shuffled together and
    exploded at the end. Set ``gathered`` to avoid all shuffles when ``apply_per_key`` has already
    partitioned the input.
    """
    weight_sql = quote_column_name(weight) if weight else "1L"
    means_df = _aggregate(
        samples_df,
        [*site_keys, *time_cols, *([balance] if balance else [])],
        [
            f"sum({quote_column_name(name)} * {weight_sql}) / sum(nvl2({quote_column_name(name)}, {weight_sql}, NULL))"
            for name in variables
        ],
        [
            f"sum(nvl2({quote_column_name(name)}, {weight_sql}, NULL))"
            for name in variables
        ],
    )
    if balance:
        # Each site now has only a few rows per time step, so this and the nesting below can share one shuffle.
        means_df = _aggregate(
            means_df if gathered else repartition_for_compute(means_df, site_keys),
            [*site_keys, *time_cols],
            [f"avg(_means[{index}])" for index in range(len(variables))],
            [f"sum(_counts[{index}])" for index in range(len(variables))],
        )

    variable_index = F.col("_position")
    variable_points = F.transform(
        F.filter(POINTS, lambda point: is_finite(point["_means"][variable_index])),
        lambda point: F.struct(
            *[point[time_col].alias(time_col) for time_col in time_cols],
            flush_to_zero(point["_means"][variable_index], zero_below).alias("value"),
            point["_counts"][variable_index].alias("n"),
        ),
    )
    sites_df = nest_series(
        means_df, site_keys, [*time_cols, "_means", "_counts"], gathered=gathered
    )
    series_df = sites_df.select(
        *site_keys,
        F.posexplode(F.lit(list(variables))).alias("_position", "variable"),
        POINTS,
    )
    return with_points(series_df, variable_points).drop("_position")


def _aggregate(
    df: DataFrame,
    keys: Sequence[str],
    mean_exprs: Sequence[str],
    count_exprs: Sequence[str],
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(mean_exprs)}) AS _means"),
        F.expr(f"array({', '.join(count_exprs)}) AS _counts"),
    )


def with_points(series_df: DataFrame, points: Column) -> DataFrame:
    """Replace the points of each series and drop any series left empty."""
    # A generator evaluates the expression once, whereas a projection and a filter would each evaluate it.
    return series_df.withColumn(
        POINTS,
        F.explode(F.filter(F.array(points), lambda new_points: F.size(new_points) > 0)),
    )


def split_series(series_df: DataFrame, by: str) -> DataFrame:
    """Split each series into one per distinct value of the point field ``by``, which becomes a key column."""
    exploded_df = series_df.withColumn(by, F.explode(F.array_distinct(field(by))))
    group_points = F.filter(POINTS, lambda point: point[by].eqNullSafe(F.col(by)))
    return exploded_df.select(
        *columns_except(exploded_df, POINTS),
        F.transform(group_points, lambda point: point.dropFields(by)).alias(POINTS),
    )


def count_steps(time: str = "year") -> Column:
    """Count the distinct time steps in a series."""
    return F.size(F.array_distinct(field(time))).cast("long")


def get_contributing_sites(
    samples_df: DataFrame,
    series_df: DataFrame,
    site_keys: Sequence[str],
    label_cols: Sequence[str],
    variables: Sequence[str],
    time: str = "year",
) -> DataFrame:
    """Return the distinct sites and ``label_cols`` (e.g. ids) of the wide-format samples used in screened series.

    Only the time steps at which each variable has a finite mean are shuffled, never the values.
    """
    has_mean = F.array(
        [F.bool_and(is_finite(F.col(quote_column_name(name)))) for name in variables]
    )
    steps_df = samples_df.groupBy(*site_keys, *label_cols, time).agg(
        has_mean.alias("_has_mean")
    )
    times_by_variable = [
        F.collect_list(F.when(F.col("_has_mean")[index], F.col(time)))
        for index in range(len(variables))
    ]
    sample_times_df = steps_df.groupBy(*site_keys, *label_cols).agg(
        F.array(times_by_variable).alias("_offered")
    )
    variable_index = (
        F.array_position(F.lit(list(variables)), F.col("variable")).cast("int") - 1
    )
    series_entry = F.struct(
        variable_index.alias("position"), F.array_distinct(field(time)).alias("times")
    )
    series_times_df = series_df.groupBy(*site_keys).agg(
        F.collect_list(series_entry).alias("_kept")
    )
    is_used = F.exists(
        "_kept",
        lambda entry: F.arrays_overlap(
            F.get("_offered", entry["position"]), entry["times"]
        ),
    )
    joined_df = (
        join_on(sample_times_df, series_times_df, site_keys, "inner")
        if site_keys
        else sample_times_df.crossJoin(series_times_df)
    )
    return joined_df.filter(is_used).select(*site_keys, *label_cols)


def to_parallel_lists(
    series_df: DataFrame, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Replace ``points`` with one array column per field, for tools that do not support structs.

    ``field_mapping`` maps each output array column to its source field.
    """
    return series_df.withColumns(
        {name: field(source) for name, source in field_mapping.items()}
    ).drop(POINTS)


def from_parallel_lists(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Zip parallel array columns and explode them into rows, repeating the other columns.

    ``column_mapping`` maps each input array column to its output column.
    """
    exploded_cols = F.inline(F.arrays_zip(*column_mapping)).alias(
        *column_mapping.values()
    )
    return df.select(*columns_except(df, *column_mapping), exploded_cols)
