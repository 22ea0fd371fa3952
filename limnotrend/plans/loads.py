"""Annual river-mouth loads and flows: flow normalisation, trend fitting and trend tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.functions.numeric import finite_or_null, is_finite
from limnotrend.operators import kendall, smoothing
from limnotrend.operators.columns import apply_across
from limnotrend.operators.joins import HotKeys, append, skew_lookup_join, apply_per_key
from limnotrend.operators.regression import fit_load_to_flow, normalise_for_flow
from limnotrend.operators.reshape import to_long
from limnotrend.operators.rules import apply_rules
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import LOADS
from limnotrend.sources.tables import read_table

__all__ = [
    "load_flow_regression",
    "flow_normalise",
    "sea_area_load_totals",
    "river_flow_trends",
    "river_mouth_load_trends",
    "stack_load_series",
    "mann_kendall",
    "river_mouth_load_tests",
]

INPUTS = ["river_loads", "corrections"]
MOUTH = ["sea_area", "basin", "station"]
MOUTH_SERIES = [*MOUTH, "variable"]
FLOW_VARIABLE = "mean_flow"


def monitored_years(loads: DataFrame, rules: DataFrame) -> DataFrame:
    """Return cleaned annual flows and loads, with station names corrected and excluded stations dropped."""
    valid_loads = loads.withColumnsRenamed(
        {"load_year": "year", "mean_flow": "flow"}
    ).dropna(subset=["station", "year"])
    corrected = apply_rules(
        valid_loads, rules, "station", {"station": "mouth_name"}, lists=["mouth_drop"]
    )
    return apply_across(
        corrected.filter("NOT mouth_drop").drop("mouth_drop"),
        ["area_km2", "flow", *LOADS],
        finite_or_null,
    )


def load_values(years: DataFrame) -> DataFrame:
    """Unpivot the loads to one row per year and load variable. Values are in tonnes."""
    return to_long(years, [*MOUTH, "year", "flow"], LOADS).select(
        *MOUTH_SERIES, "year", "flow", "value"
    )


def flow_values(years: DataFrame) -> DataFrame:
    """Return the non-null mean flows as a separate variable in long format."""
    flows = years.select(
        *MOUTH,
        F.lit(FLOW_VARIABLE).alias("variable"),
        "year",
        F.col("flow").alias("value"),
    )
    return flows.dropna(subset=["value"])


def normalised_loads(years: DataFrame) -> DataFrame:
    """Return the loads with their flow-normalised values in a ``normalised`` column."""
    loads = normalise_for_flow(years, MOUTH, LOADS)
    return loads.select(*MOUTH_SERIES, "year", "flow", "value", "normalised")


def fit_load_trends(loads: DataFrame) -> DataFrame:
    """Fit a Gamma trend to each normalised series, adding ``fit_status`` to all rows.

    ``trend`` is null for rows without a normalised load.
    """

    def fit(df: DataFrame, gathered: bool) -> DataFrame:
        trend_points = smoothing.gamma_trend(
            df, MOUTH_SERIES, value="normalised", gathered=gathered
        )
        trend_by_year = F.expr(
            "map_from_entries(collect_list(struct(year, trend))) AS trend_by_year"
        )
        return trend_points.groupBy(*MOUTH_SERIES, "fit_status").agg(trend_by_year)

    # A normalised load can only reach 0 through underflow, so report it as a numerical failure, not a data issue.
    trends = apply_per_key(loads, "station", fit).replace(
        smoothing.NOT_POSITIVE, smoothing.FAILED, "fit_status"
    )
    return skew_lookup_join(loads, trends, MOUTH_SERIES).select(
        *MOUTH_SERIES,
        "year",
        "value",
        "normalised",
        F.expr("nvl2(normalised, trend_by_year[year], NULL) AS trend"),
        F.coalesce("fit_status", F.lit(smoothing.TOO_SHORT)).alias("fit_status"),
    )


def fit_flow_trends(years: DataFrame) -> DataFrame:
    """Fit an adaptive trend per river mouth and join it to the flows."""
    flows = flow_values(years)
    trends = apply_per_key(
        flows,
        "station",
        lambda df, gathered: smoothing.adaptive_trend(df, MOUTH, gathered=gathered),
    )
    return skew_lookup_join(flows, trends.drop("n", "value"), [*MOUTH, "year"])


def run_tests(years: DataFrame) -> DataFrame:
    """Run a Mann-Kendall test per station on each normalised load and on the raw flow."""

    def run_mann_kendall(df: DataFrame, gathered: bool) -> DataFrame:
        return kendall.mann_kendall(
            df, MOUTH_SERIES, value="normalised", gathered=gathered
        )

    points = append(
        [
            normalised_loads(years),
            flow_values(years).withColumnRenamed("value", "normalised"),
        ]
    )
    return kendall.round_for_publication(
        apply_per_key(points, "station", run_mann_kendall, HotKeys(["station"], years))
    )


def get_monitored_years(run: Run) -> DataFrame:
    """Return the cleaned annual flows and loads for a run."""
    return run.step("monitored_loads", lambda: monitored_years(*run.inputs(INPUTS)))


def _get_load_trends(run: Run) -> DataFrame:
    return fit_load_trends(
        run.table(
            "normalised_loads", lambda: normalised_loads(get_monitored_years(run))
        )
    )


def get_trends(run: Run) -> DataFrame:
    """Return the union of a run's load trends and flow trends."""
    return append([_get_load_trends(run), fit_flow_trends(get_monitored_years(run))])


def load_flow_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress load on flow for each river-mouth series."""
    return fit_load_to_flow(
        load_values(get_monitored_years(Run(spark, input_dir))), MOUTH_SERIES
    )


def flow_normalise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flow-normalise the annual river-mouth loads to remove the effect of wet and dry years."""
    return normalised_loads(get_monitored_years(Run(spark, input_dir)))


def sea_area_load_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the raw and normalised monitored loads per sea area and year, averaging duplicate station-years first."""
    return (
        flow_normalise(spark, input_dir)
        .groupBy(*MOUTH_SERIES, "year")
        .agg(F.avg("value").alias("value"), F.avg("normalised").alias("normalised"))
        .groupBy("sea_area", "variable", "year")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("value").alias("total_ton"),
            F.count("normalised").alias("n_normalised"),
            F.sum("normalised").alias("normalised_ton"),
        )
    )


def river_flow_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Smooth the annual mean flow at each river mouth, letting the smoothness vary over time."""
    run = Run(spark, input_dir, output_dir)
    return run.table(
        "river_flow_trends", lambda: fit_flow_trends(get_monitored_years(run)), INPUTS
    )


def river_mouth_load_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flow-normalise the raw loads and fit a positive smooth trend to each series.

    The stored table also contains the flow trends, since they are published together. Only load trends are returned.
    """
    run = Run(spark, input_dir, output_dir)
    trends = run.table("river_mouth_load_trends", lambda: get_trends(run), INPUTS)
    return trends.filter(F.col("variable") != FLOW_VARIABLE)


def stack_load_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the observed, normalised and trend loads to long format for charting."""
    trends = _get_load_trends(Run(spark, input_dir, output_dir)).withColumnRenamed(
        "value", "observed"
    )
    value_cols = ["observed", "normalised", "trend"]
    return to_long(
        trends, [*MOUTH_SERIES, "year"], value_cols, "kind", "amount", keep_nulls=True
    )


def mann_kendall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full, unrounded Mann-Kendall statistics for the uncorrected annual flows."""
    flows = read_table(spark, input_dir, "river_loads").filter(
        is_finite(F.col("mean_flow"))
    )
    return kendall.mann_kendall(
        flows.dropna(subset=["load_year"]), MOUTH, "load_year", "mean_flow"
    )


def river_mouth_load_tests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flow-normalise the five raw loads and run trend tests on them and on the flow at each river mouth."""
    run = Run(spark, input_dir, output_dir)
    return run.table(
        "river_mouth_load_tests", lambda: run_tests(get_monitored_years(run)), INPUTS
    )
