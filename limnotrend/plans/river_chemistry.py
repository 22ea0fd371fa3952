"""River chemistry: monthly surface means, with seasonal trend tests and smoothed annual trends."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_small_scan
from limnotrend.functions.dates import has_valid_year_month
from limnotrend.functions.measurements import cell_values
from limnotrend.functions.numeric import CANCELLATION_TOLERANCE
from limnotrend.functions.significance import trend_direction
from limnotrend.operators import kendall
from limnotrend.operators.cleaning import clean_measures
from limnotrend.operators.columns import unpack_array
from limnotrend.operators.depths import surface_samples
from limnotrend.operators.joins import HotKeys, apply_per_key
from limnotrend.operators.regional import pooled_slope
from limnotrend.operators.series import (
    POINTS,
    get_contributing_sites,
    count_steps,
    mean_series,
    to_parallel_lists,
    unnest_series,
)
from limnotrend.operators.smoothing import smooth_trend
from limnotrend.plans.chemistry import RIVER_VARIABLES, harmonise_methods
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import (
    IDENTITY,
    RIVER_MEASURES,
    SITE,
    SITE_SERIES,
    VISIT,
)

__all__ = [
    "river_monthly_means",
    "nest_series",
    "seasonal_kendall",
    "river_chemistry_trends",
    "river_chemistry_tests",
    "flagged_value_sensitivity",
    "approx_regional_sen_slope",
]

INPUTS = ["river_chemistry"]


def dated_surface_rows(rows: DataFrame) -> DataFrame:
    """Filter to each visit's surface rows with a valid sample year and month, and add ``year`` and ``month``."""
    year = F.col("sample_year")
    month = F.col("sample_month")
    surface_df = apply_per_key(
        rows,
        "station",
        lambda df, gathered: surface_samples(df, VISIT, gathered=gathered),
    )
    return surface_df.filter(has_valid_year_month(year, month)).withColumns(
        {"year": year, "month": month}
    )


def observations(sheet: DataFrame, method: Method = PUBLISHED) -> DataFrame:
    """Extract harmonised surface samples from the raw sheet. Text is parsed first to reduce the shuffle size."""
    cleaned_df = clean_measures(sheet, RIVER_MEASURES, method.keep_doubtful)
    return dated_surface_rows(harmonise_methods(cleaned_df, method.silicon_factor))


def monthly_series(
    samples: DataFrame,
    method: Method = PUBLISHED,
    site: Sequence[str] = SITE,
    gathered: bool = False,
) -> DataFrame:
    """Aggregate samples into series of monthly means, keeping only sufficiently long periods."""
    monthly_df = mean_series(
        samples,
        site,
        ["year", "month"],
        RIVER_VARIABLES,
        zero_below=CANCELLATION_TOLERANCE,
        gathered=gathered,
    )
    return method.long_periods(monthly_df)


def fit_trends(
    samples: DataFrame, method: Method = PUBLISHED, gathered: bool = False
) -> DataFrame:
    """Fit a smooth trend per series to annual means that weight every sampled month equally."""
    annual_df = mean_series(
        samples,
        SITE,
        ["year"],
        RIVER_VARIABLES,
        "month",
        zero_below=CANCELLATION_TOLERANCE,
        gathered=gathered,
    )
    trends_df = smooth_trend(
        method.long_periods(annual_df).withColumn("n_years", count_steps())
    )
    return trends_df.select(
        *SITE_SERIES, "year", "value", "n", "n_years", "trend", "fit_status"
    )


def run_tests(
    samples: DataFrame,
    method: Method = PUBLISHED,
    site: Sequence[str] = SITE,
    gathered: bool = False,
) -> DataFrame:
    """Run a seasonal Kendall test per series, correcting for serial dependence if the series is long enough."""
    tests_df = kendall.seasonal_kendall(monthly_series(samples, method, site, gathered))
    return kendall.round_for_publication(kendall.select_corrected_p_value(tests_df))


def _read_sheet(run: Run) -> DataFrame:
    return repartition_small_scan(run.input("river_chemistry"))


def get_observations(run: Run, stored: bool = False) -> DataFrame:
    """Return the run's harmonised surface samples."""

    def build() -> DataFrame:
        samples = observations(_read_sheet(run), run.method)
        return samples.selectExpr(
            "sample_id", *SITE, *IDENTITY, "year", "month", *RIVER_VARIABLES
        )

    return (run.table if stored else run.step)("river_observations", build)


def analyse(run: Run, analysis: Callable[..., DataFrame]) -> DataFrame:
    """Apply ``fit_trends`` or ``run_tests`` to the run's observations, shuffling them at most once."""
    samples = get_observations(run)
    hot_keys = HotKeys(["station"], run.input("river_chemistry"))
    return apply_per_key(
        samples,
        "station",
        lambda df, gathered: analysis(df, run.method, gathered=gathered),
        hot_keys,
    )


def series_of(run: Run) -> DataFrame:
    """Return the run's monthly series."""
    return monthly_series(get_observations(run), run.method)


def get_identities(run: Run) -> DataFrame:
    """Return the identifiers of each site that appear on samples within its long periods."""

    def build() -> DataFrame:
        samples = get_observations(run, stored=True)
        long_periods_df = run.method.long_periods(
            mean_series(samples, SITE, ["year"], RIVER_VARIABLES)
        )
        return get_contributing_sites(
            samples, long_periods_df, SITE, IDENTITY, RIVER_VARIABLES
        )

    return run.step("river_identities", build)


def river_monthly_means(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Aggregate the raw river sheet to monthly surface means within long periods."""
    series_df = series_of(Run(spark, input_dir, method=method))
    return unnest_series(series_df.withColumn("n_years", count_steps()))


def nest_series(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Nest each river chemistry series into one row of parallel arrays, for export to other tools.

    ``operators.series.from_parallel_lists`` performs the inverse conversion.
    """
    series_df = series_of(Run(spark, input_dir, method=method))
    with_counts_df = series_df.withColumn("n_points", F.size(POINTS).cast("long"))
    return to_parallel_lists(
        with_counts_df, {"years": "year", "months": "month", "means": "value"}
    )


def seasonal_kendall(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Return full seasonal Kendall statistics per river series, with and without the covariance correction."""
    return kendall.seasonal_kendall(series_of(Run(spark, input_dir, method=method)))


def river_chemistry_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute annual chemistry values and their smoothed trends from the raw river sheet."""
    run = Run(spark, input_dir, output_dir, method)
    return run.table("river_chemistry_trends", lambda: analyse(run, fit_trends), INPUTS)


def river_chemistry_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute a seasonal trend test and Sen's slope per site and variable from the raw river sheet."""
    run = Run(spark, input_dir, output_dir, method)
    return run.table("river_chemistry_tests", lambda: analyse(run, run_tests), INPUTS)


def flagged_value_sensitivity(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Report which published river trend directions would change if values flagged as doubtful were included."""
    scenarios = F.array(
        cell_values(RIVER_MEASURES), cell_values(RIVER_MEASURES, keep_doubtful=True)
    )
    surface_df = dated_surface_rows(_read_sheet(Run(spark, input_dir, method=method)))
    exploded_df = surface_df.select(
        "*", F.posexplode(scenarios).alias("kept", "values")
    )
    harmonised_df = harmonise_methods(
        unpack_array(exploded_df, "values", RIVER_MEASURES), method.silicon_factor
    )

    def build_scenario_aggs(keep_doubtful: bool, suffix: str) -> list[Column]:
        p_value, slope = (
            F.max(F.when(F.col("kept") == int(keep_doubtful), F.col(name)))
            for name in ("p_value", "slope")
        )
        metrics = {
            "p_value": p_value,
            "slope": slope,
            "direction": trend_direction(p_value, slope),
        }
        return [metric.alias(name + suffix) for name, metric in metrics.items()]

    tests_df = run_tests(harmonised_df, method, [*SITE, "kept"])
    comparison_df = tests_df.groupBy(*SITE_SERIES).agg(
        *build_scenario_aggs(False, ""), *build_scenario_aggs(True, "_kept")
    )
    return comparison_df.withColumn(
        "differs", F.expr("direction IS DISTINCT FROM direction_kept")
    )


def approx_regional_sen_slope(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Estimate the nationwide Sen's slope per river chemistry variable from histograms of all pairwise slopes."""
    return pooled_slope(series_of(Run(spark, input_dir, method=method)), ["variable"])
