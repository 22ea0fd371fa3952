"""Seasonally balanced annual lake chemistry values for eleven surface variables and bottom oxygen."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.functions.dates import has_valid_year_month, season, season_year
from limnotrend.functions.numeric import CANCELLATION_TOLERANCE, round_significant
from limnotrend.functions.significance import trend_direction
from limnotrend.operators import regression
from limnotrend.operators.columns import nullify_where
from limnotrend.operators.copies import COPIES, repeat_rows, top_n_per_key
from limnotrend.operators.depths import mark_layers
from limnotrend.operators.joins import apply_per_key
from limnotrend.operators.kendall import round_for_publication, mann_kendall_series
from limnotrend.operators.reshape import to_long, to_wide
from limnotrend.operators.series import (
    count_steps,
    mean_series,
    split_series,
    unnest_series,
)
from limnotrend.operators.smoothing import smooth_trend
from limnotrend.plans.chemistry import (
    LAKE_VARIABLES,
    SURFACE_VARIABLES,
    harmonise_methods,
)
from limnotrend.plans.lake_sheets import INPUTS, get_samples
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import SITE, SITE_SERIES, VISIT

__all__ = [
    "lake_observations",
    "lake_chemistry_annual",
    "lake_chemistry_wide",
    "lake_chemistry_trends",
    "linear_trend",
    "lake_chemistry_tests",
    "steepest_lake_trends",
]

_OBSERVATION_COLUMNS = [
    "sample_id",
    "site_id",
    "station_id",
    *VISIT,
    "sample_year",
    "sample_month",
    "regional",
    "max_depth",
]


def _harmonise_samples(samples: DataFrame, method: Method) -> DataFrame:
    return harmonise_methods(samples, method.silicon_factor).selectExpr(
        *_OBSERVATION_COLUMNS, *LAKE_VARIABLES, COPIES
    )


def _select_depth_layers(harmonised: DataFrame, gathered: bool) -> DataFrame:
    flagged = mark_layers(harmonised, VISIT, gathered=gathered)
    masked = nullify_where(flagged, ~F.col("is_surface"), SURFACE_VARIABLES)
    return nullify_where(masked, ~F.col("is_bottom"), ["oxygen"])


def _with_seasons(samples: DataFrame) -> DataFrame:
    year = F.col("sample_year")
    month = F.col("sample_month")
    valid_samples = samples.filter(
        has_valid_year_month(season_year(year, month), month)
    )
    return valid_samples.withColumns(
        {"year": season_year(year, month), "season": season(month)}
    )


def layered_samples(samples: DataFrame, method: Method = PUBLISHED) -> DataFrame:
    """Select each visit's surface and bottom samples, nulling out variables that do not apply to the layer."""
    return apply_per_key(
        _harmonise_samples(samples, method), "station", _select_depth_layers
    )


def seasonal_samples(samples: DataFrame, method: Method = PUBLISHED) -> DataFrame:
    """Return surface and bottom samples with a valid year and month, adding ``season`` and the season's ``year``."""
    return _with_seasons(layered_samples(samples, method))


def analyse(
    samples: DataFrame,
    analysis_fn: Callable[[DataFrame], DataFrame],
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute the annual series and apply ``analysis_fn`` in the same tasks. It must treat sites independently.

    The union of hot stations with the rest loses the partitioning, so applying it later would need another shuffle.
    """

    def analyse_subset(df: DataFrame, gathered: bool) -> DataFrame:
        with_seasons = _with_seasons(_select_depth_layers(df, gathered))
        step_cols = ["year", "regional"]
        series = mean_series(
            with_seasons,
            SITE,
            step_cols,
            LAKE_VARIABLES,
            balance="season",
            weight=COPIES,
            zero_below=CANCELLATION_TOLERANCE,
            gathered=gathered,
        )
        return analysis_fn(method.long_periods(series))

    return apply_per_key(_harmonise_samples(samples, method), "station", analyse_subset)


def annual_series(samples: DataFrame, method: Method = PUBLISHED) -> DataFrame:
    """Build series with one point per year and programme type, excluding short periods."""
    return analyse(samples, lambda series: series, method)


def fit_trends(series: DataFrame) -> DataFrame:
    """Fit one smooth trend per series, pooling its national and regional values."""
    trends = smooth_trend(series.withColumn("n_years", count_steps()))
    return trends.select(
        *SITE_SERIES, "year", "regional", "value", "n", "n_years", "trend", "fit_status"
    )


def run_tests(series: DataFrame) -> DataFrame:
    """Run a Mann-Kendall test per series and programme type.

    Slopes are rounded to significant digits because their scale varies widely, e.g. between pH and silicon.
    """
    return round_for_publication(
        mann_kendall_series(split_series(series, "regional")),
        round_slope=round_significant,
    )


def series_of(run: Run) -> DataFrame:
    """Return the annual series for a run's lake samples."""
    return run.step(
        "lake_chemistry_points", lambda: annual_series(get_samples(run), run.method)
    )


def lake_observations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """List the harmonised surface and bottom observations of every lake visit, one row per variable."""
    samples = get_samples(Run(spark, input_dir, output_dir, method))
    return to_long(
        repeat_rows(layered_samples(samples, method), taken_from=samples),
        _OBSERVATION_COLUMNS,
        LAKE_VARIABLES,
    )


def lake_chemistry_annual(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute annual lake chemistry values for long periods, weighting each sampled season equally."""
    return unnest_series(
        series_of(Run(spark, input_dir, output_dir, method)).withColumn(
            "n_years", count_steps()
        )
    )


def lake_chemistry_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Pivot the annual lake chemistry values to one column per variable."""

    def pivot_series(series: DataFrame) -> DataFrame:
        return to_wide(
            unnest_series(series), [*SITE, "year", "regional"], LAKE_VARIABLES
        )

    return analyse(
        get_samples(Run(spark, input_dir, output_dir, method)), pivot_series, method
    )


def lake_chemistry_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute annual chemistry values and their smooth trends from the raw lake sheets."""
    run = Run(spark, input_dir, output_dir, method)
    return run.table(
        "lake_chemistry_trends", lambda: fit_trends(series_of(run)), INPUTS
    )


def linear_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Fit a linear trend to each lake chemistry series, as a simpler alternative to the smooth trend."""

    def fit(series: DataFrame) -> DataFrame:
        return regression.linear_trend(unnest_series(series).drop("n"), SITE_SERIES)

    return analyse(get_samples(Run(spark, input_dir, output_dir, method)), fit, method)


def lake_chemistry_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute a trend test and Sen's slope per site, variable and programme type from the raw lake sheets."""
    run = Run(spark, input_dir, output_dir, method)
    return run.table("lake_chemistry_tests", lambda: run_tests(series_of(run)), INPUTS)


def steepest_lake_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    count: int = 10,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Return the ``count`` steepest significant trends per lake chemistry variable and direction."""
    test_results = lake_chemistry_tests(spark, input_dir, output_dir, method)
    significant = test_results.withColumn(
        "direction", trend_direction(F.col("p_value"), F.col("slope"))
    ).filter("direction != 0")
    order_by = [
        F.abs("slope").desc(),
        *map(F.asc_nulls_last, ["p_value", *SITE, "regional"]),
    ]
    return top_n_per_key(
        significant, ["variable", "direction"], order_by, count
    ).select("variable", "direction", "place", *SITE, "regional", "p_value", "slope")
