"""Fish surveys: net catches in lakes and electrofishing densities in rivers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.functions.numeric import is_close, finite_or_null, zero_to_null
from limnotrend.operators import custom, smoothing
from limnotrend.operators.columns import apply_across
from limnotrend.operators.joins import append_labelled
from limnotrend.operators.kendall import round_for_publication, mann_kendall_series
from limnotrend.operators.periods import long_period_points
from limnotrend.operators.reshape import to_long
from limnotrend.operators.series import count_steps, mean_series, unnest_series
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import (
    LAKE_FISH_MEASURES,
    RIVER_FISH_MEASURES,
    SITE,
    SITE_SERIES,
)
from limnotrend.sources.tables import read_table

__all__ = [
    "lake_fish_annual",
    "lake_fish_trends",
    "lake_fish_tests",
    "river_fish_trends",
    "river_fish_tests",
    "stack_fish_series",
    "flag_outliers",
    "series_profile",
    "apply_per_series",
    "repeated_year_check",
]


@dataclass(frozen=True)
class Fishery:
    """Configuration for one type of fish survey. ``name`` identifies both its input table and its theme."""

    name: str
    measures: list[str]
    species_count: str
    zero_is_missing: bool


LAKE_FISH = Fishery(
    "lake_fish", LAKE_FISH_MEASURES, "lake_species", zero_is_missing=False
)
RIVER_FISH = Fishery(
    "river_fish", RIVER_FISH_MEASURES, "river_species", zero_is_missing=True
)
FISHERIES = (LAKE_FISH, RIVER_FISH)


def _drop_missing_site_or_year(catches: DataFrame) -> DataFrame:
    return catches.dropna(subset=[*SITE, "survey_year"]).withColumnRenamed(
        "survey_year", "year"
    )


def unscreened_series(catches: DataFrame, fishery: Fishery) -> DataFrame:
    """Compute annual means per site and measure, without screening."""
    values = apply_across(
        _drop_missing_site_or_year(catches), fishery.measures, finite_or_null
    )
    if fishery.zero_is_missing:
        values = apply_across(values, fishery.measures, zero_to_null)
    return mean_series(values, SITE, ["year"], fishery.measures)


def annual_series(
    catches: DataFrame, fishery: Fishery, method: Method = PUBLISHED
) -> DataFrame:
    """Return the active annual series, filtered to periods that meet the minimum length."""
    return method.long_and_active(unscreened_series(catches, fishery))


def fit_trends(
    catches: DataFrame, fishery: Fishery, method: Method = PUBLISHED
) -> DataFrame:
    """Fit a smooth trend to each screened series."""
    return smoothing.smooth_trend(annual_series(catches, fishery, method))


def run_tests(
    catches: DataFrame, fishery: Fishery, method: Method = PUBLISHED
) -> DataFrame:
    """Run a Mann-Kendall test on each screened series.

    ``status`` is dropped because untestable series only occur with very permissive screening.
    """
    return round_for_publication(
        mann_kendall_series(annual_series(catches, fishery, method))
    ).drop("status")


def _get_or_build_table(
    run: Run, fishery: Fishery, kind: str, analyse: Callable[..., DataFrame]
) -> DataFrame:
    name = fishery.name
    return run.table(
        f"{name}_{kind}", lambda: analyse(run.input(name), fishery, run.method), [name]
    )


def lake_fish_annual(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Aggregate lake fish catches to annual series, keeping those that are long enough, continuous and active."""
    series = annual_series(read_table(spark, input_dir, "lake_fish"), LAKE_FISH, method)
    return unnest_series(series.withColumn("n_years", count_steps()))


def lake_fish_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute annual values, a smooth trend and residuals per site and variable from lake net catches."""
    return _get_or_build_table(
        Run(spark, input_dir, output_dir, method), LAKE_FISH, "trends", fit_trends
    )


def lake_fish_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Test each lake fish series for a significant trend and estimate its slope."""
    return _get_or_build_table(
        Run(spark, input_dir, output_dir, method), LAKE_FISH, "tests", run_tests
    )


def river_fish_trends(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Compute annual values, a smooth trend and residuals from river fish densities. Zero is treated as missing."""
    return _get_or_build_table(
        Run(spark, input_dir, output_dir, method), RIVER_FISH, "trends", fit_trends
    )


def river_fish_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Test each river fish series for a significant trend and estimate its slope. Zero is treated as missing."""
    return _get_or_build_table(
        Run(spark, input_dir, output_dir, method), RIVER_FISH, "tests", run_tests
    )


def stack_fish_series(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Unpivot the observed and trend values of all fish series into one long-format table for charts."""
    trends = {
        fishery.name: fit_trends(
            read_table(spark, input_dir, fishery.name), fishery, method
        )
        for fishery in FISHERIES
    }
    wide = append_labelled("theme", trends).withColumnRenamed("value", "observed")
    return to_long(
        wide,
        ["theme", *SITE_SERIES, "year"],
        ["observed", "trend"],
        "kind",
        "amount",
        keep_nulls=True,
    )


def flag_outliers(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Flag annual lake fish values with large trend residuals for review before publication."""
    trends = fit_trends(read_table(spark, input_dir, "lake_fish"), LAKE_FISH, method)
    return smoothing.flag_outliers(trends, SITE_SERIES).drop("n", "resid", "fit_status")


def series_profile(
    spark: SparkSession, input_dir: str, method: Method = PUBLISHED
) -> DataFrame:
    """Report the screening outcome of each lake fish series: why it is excluded, or which model is used."""
    series = unscreened_series(read_table(spark, input_dir, "lake_fish"), LAKE_FISH)
    retained_points = long_period_points(
        max_step=method.max_step, min_length=method.min_period_years
    )
    screened = series.select(
        *SITE_SERIES, count_steps().alias("n_years"), retained_points.alias("kept")
    )
    n_retained = F.count("year")
    last_year = F.max("year")
    is_constant = is_close(F.min("value"), F.max("value"))
    outcome = (
        F.when(n_retained == 0, "too_short")
        .when(last_year < method.active_from, "inactive")
        .when(is_constant, "constant")
        .otherwise("smooth")
    )
    return (
        screened.select(*SITE_SERIES, "n_years", F.inline_outer("kept"))
        .groupBy(*SITE_SERIES, "n_years")
        .agg(
            n_retained.alias("kept_years"),
            last_year.alias("last_kept_year"),
            F.when(is_constant, 0.0).otherwise(F.var_samp("value")).alias("variance"),
            outcome.alias("outcome"),
            F.when(outcome == "smooth", n_retained - smoothing.BASIS_DEFICIT)
            .cast("int")
            .alias("basis_size"),
        )
    )


def largest_jump(points: pd.DataFrame) -> dict[str, float]:
    """Return the maximum absolute log difference between consecutive values of a series."""
    values = points["value"].to_numpy()
    if (values <= 0).any():
        raise ValueError("a value of 0 or less has no logarithm")
    return {"largest_jump": np.abs(np.diff(np.log(values))).max()}


def apply_per_series(
    spark: SparkSession,
    input_dir: str,
    calculation: custom.Calculation = largest_jump,
    columns: str = "largest_jump double",
    method: Method = PUBLISHED,
) -> DataFrame:
    """Apply a user-defined calculation to each lake fish series. Defaults to ``largest_jump``."""
    series = annual_series(read_table(spark, input_dir, "lake_fish"), LAKE_FISH, method)
    return custom.apply_per_series(
        series.withColumn("n", count_steps()), calculation, columns
    )


def find_duplicate_years(catches: DataFrame, fishery: Fishery) -> DataFrame:
    """Return site-years with more than one row. ``n_versions`` above 1 means that the rows conflict."""
    return (
        _drop_missing_site_or_year(catches)
        .groupBy(*SITE, "year", *fishery.measures)
        .agg(F.count("*").alias("n_rows"), F.min("line_no").alias("first_line"))
        .groupBy(*SITE, "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("first_line").alias("first_line"),
        )
        .where("n_rows > 1")
    )


def repeated_year_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate site-years in the lake and river fish tables."""
    duplicates = {
        fishery.name: find_duplicate_years(
            read_table(spark, input_dir, fishery.name), fishery
        )
        for fishery in FISHERIES
    }
    return append_labelled("theme", duplicates)
