"""Supplementary river-mouth load analyses: regional pooling and alternative flow normalisation methods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.functions.significance import trend_direction
from limnotrend.operators.joins import join_on, skew_lookup_join
from limnotrend.operators.kendall import round_for_publication, mann_kendall
from limnotrend.operators.regional import regional_kendall
from limnotrend.operators.regression import normalise_linearly
from limnotrend.operators.robust import robust_trend
from limnotrend.operators.smoothing import covariate_trend, gamma_trend
from limnotrend.plans.loads import (
    MOUTH_SERIES,
    flow_normalise,
    flow_values,
    load_values,
    normalised_loads,
    get_monitored_years,
)
from limnotrend.plans.run import Run

__all__ = [
    "flow_normalise_linear",
    "linear_normalised_tests",
    "regional_kendall_basins",
    "regional_kendall_sea_areas",
    "regional_kendall_variables",
    "smooth_flow_fixed",
    "smooth_trend_covariate",
    "smooth_trend_robust",
]

BASIN_BASIS_SIZE = 10


def complete_loads(years: DataFrame) -> DataFrame:
    """Return the loads for rows with a non-null sea area, basin, catchment area and flow."""
    return load_values(years.dropna(subset=["sea_area", "basin", "area_km2", "flow"]))


def flow_normalise_linear(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flow-normalise the annual loads with an additive model, which also handles zero and negative loads."""
    return normalise_linearly(
        complete_loads(get_monitored_years(Run(spark, input_dir))), MOUTH_SERIES
    )


def linear_normalised_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the additively normalised loads and flag series whose trend direction differs from the published one."""

    def compute_directions(loads: DataFrame, output_col: str) -> DataFrame:
        test_results = round_for_publication(
            mann_kendall(loads, MOUTH_SERIES, value="normalised")
        )
        return test_results.withColumn(
            output_col, trend_direction(F.col("p_value"), F.col("slope"))
        )

    years = get_monitored_years(Run(spark, input_dir))
    linear = compute_directions(
        normalise_linearly(complete_loads(years), MOUTH_SERIES), "direction"
    )
    standard = compute_directions(normalised_loads(years), "standard_direction").select(
        *MOUTH_SERIES, "standard_direction"
    )
    joined = join_on(linear, standard, MOUTH_SERIES)
    return joined.withColumn(
        "differs", F.expr("direction IS DISTINCT FROM standard_direction")
    )


def _pooled_tests(loads: DataFrame, region: Sequence[str]) -> DataFrame:
    valid_loads = loads.dropna(subset=["normalised"])
    return round_for_publication(
        regional_kendall(
            valid_loads, [*region, "variable"], MOUTH_SERIES, value="normalised"
        )
    )


def regional_kendall_basins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each normalised load for a common trend among the stations of a river basin."""
    return _pooled_tests(flow_normalise(spark, input_dir), ["sea_area", "basin"])


def regional_kendall_sea_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each normalised load for a common trend among the stations of a sea area."""
    return _pooled_tests(flow_normalise(spark, input_dir), ["sea_area"])


def regional_kendall_variables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each additively normalised load for a common trend among all stations nationwide."""
    return _pooled_tests(flow_normalise_linear(spark, input_dir), [])


def smooth_flow_fixed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one smooth flow trend per river basin, pooling all of its stations."""
    return gamma_trend(
        flow_values(get_monitored_years(Run(spark, input_dir))),
        ["basin"],
        basis_size=BASIN_BASIS_SIZE,
    )


def _join_trends_to_loads(
    loads: DataFrame, trends: DataFrame, fitted: Column
) -> DataFrame:
    joined = skew_lookup_join(
        loads, trends.drop("n", "value"), [*MOUTH_SERIES, "year"]
    ).withColumn("fitted", fitted)
    return joined.selectExpr(
        *loads.columns, "fitted", "trend", "effect AS flow_effect", "fit_status"
    )


def smooth_trend_covariate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Smooth the raw loads with flow as a linear covariate, and report the trend at each series' mean flow."""
    loads = complete_loads(get_monitored_years(Run(spark, input_dir)))
    fitted = F.expr("trend + effect * (flow - mean_covariate)")
    return _join_trends_to_loads(
        loads, covariate_trend(loads, MOUTH_SERIES, "flow"), fitted
    )


def smooth_trend_robust(spark: SparkSession, input_dir: str) -> DataFrame:
    """Smooth the raw loads with an outlier-robust fit, and report the trend at each series' mean flow.

    ``flow_effect`` is the change in log load per unit of flow. ``fitted`` is the predicted load
    at that year's observed flow.
    """
    loads = complete_loads(get_monitored_years(Run(spark, input_dir)))
    fitted = F.expr("trend * exp(effect * (flow - mean_covariate))")
    return _join_trends_to_loads(
        loads, robust_trend(loads, MOUTH_SERIES, "flow"), fitted
    )
