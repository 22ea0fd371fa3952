"""Laboratory QA reports that help distinguish analytical method changes from real water quality changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnotrend.cluster import materialise, repartition_small_scan
from limnotrend.functions.expressions import quote_column_name
from limnotrend.functions.measurements import (
    STATES,
    cell_state,
    cell_values,
    detection_limit,
    regional_flag,
)
from limnotrend.functions.numeric import flush_to_zero
from limnotrend.operators.cleaning import clean_measures
from limnotrend.operators.joins import append_labelled, skew_lookup_join, apply_per_key
from limnotrend.operators.medians import summarise_with_median
from limnotrend.operators.reshape import to_long
from limnotrend.sources.schemas import LAKE_MEASURES, SITE
from limnotrend.sources.tables import read_table

__all__ = [
    "censoring_report",
    "highest_limit_substitution",
    "nitrogen_method_overlap",
    "approx_measurement_quantiles",
]

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def censoring_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count censored and doubtful lake results and summarise detection limits per measure and year."""
    sheet = repartition_small_scan(read_table(spark, input_dir, "lake_chemistry"))
    sheet = sheet.withColumns(
        {"year": F.col("sample_year"), "regional": regional_flag(F.col("source_file"))}
    )
    keys = ["measure", "year", "regional"]
    cell = F.col("cell")
    count = F.col("count")
    return (
        to_long(sheet, ["year", "regional"], LAKE_MEASURES, "measure", "cell")
        .groupBy(
            *keys, cell_state(cell).alias("state"), detection_limit(cell).alias("limit")
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("n_cells"),
            *[
                F.sum(F.when(F.col("state") == state, count).otherwise(0)).alias(
                    f"n_{state}"
                )
                for state in STATES
            ],
            F.count("limit").alias("n_limits"),
            F.min("limit").alias("lowest_limit"),
            F.max("limit").alias("highest_limit"),
        )
    )


def _with_highest_limits(
    sheet: DataFrame,
    site_cols: Sequence[str],
    measures: Sequence[str],
    time_col: str,
    gathered: bool,
) -> DataFrame:
    """Return each row's ``values`` and its site's highest detection ``limits`` as arrays in ``measures`` order."""
    cell = F.col("cell")
    limit = F.col("highest_limit")
    values = cell_values(measures).alias("values")
    if gathered:
        cells = F.array(*map(quote_column_name, measures))
        row_limits = F.transform(
            cells, lambda text: F.when(text.contains("<"), detection_limit(text))
        )
        max_limits = [
            F.max(F.col("own")[i]).over(Window.partitionBy(*site_cols))
            for i in range(len(measures))
        ]
        return sheet.select(
            *site_cols, time_col, values, row_limits.alias("own")
        ).withColumn("limits", F.array(max_limits))
    site_limits = (
        to_long(sheet, site_cols, measures, "measure", "cell")
        .filter(cell.contains("<"))
        .groupBy(*site_cols, "measure")
        .agg(F.max(detection_limit(cell)).alias("highest_limit"))
        .groupBy(*site_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias(
                "limits"
            )
        )
        .withColumn(
            "limits",
            F.transform(
                F.lit(list(measures)), lambda measure: F.col("limits")[measure]
            ),
        )
    )
    # Join the limits before unpivoting, while there are several times fewer rows.
    joined = skew_lookup_join(
        sheet.select(*site_cols, time_col, values), site_limits, site_cols
    )
    return joined.withColumn("limits", F.coalesce("limits", F.array()))


def censor_at_highest_limit(
    sheet: DataFrame,
    site_cols: Sequence[str],
    measures: Sequence[str],
    time_col: str,
    gathered: bool = False,
) -> DataFrame:
    """Average a raw sheet per site, measure and time, both as reported and censored at the site's highest limit.

    Set ``gathered`` to avoid another shuffle when ``apply_per_key`` has already partitioned the sheet.
    """
    value = F.col("value")
    limit = F.col("highest_limit")
    cells = F.inline(F.arrays_zip(F.lit(list(measures)), "values", "limits")).alias(
        "measure", "value", "highest_limit"
    )
    return (
        _with_highest_limits(sheet, site_cols, measures, time_col, gathered)
        .select(*site_cols, time_col, cells)
        .filter(value.isNotNull())
        .groupBy(*site_cols, "measure", time_col, limit)
        .agg(
            F.count("*").alias("n"),
            F.count_if(value < limit).alias("n_replaced"),
            flush_to_zero(F.avg(value)).alias("own_limit_mean"),
            flush_to_zero(
                F.avg(F.when(value < limit, limit / 2).otherwise(value))
            ).alias("common_limit_mean"),
        )
    )


def highest_limit_substitution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Censor each lake series at its highest detection limit to avoid spurious trends from decreasing limits."""
    sheet = repartition_small_scan(read_table(spark, input_dir, "lake_chemistry"))
    with_year = sheet.dropna(subset=["sample_year"]).withColumnRenamed(
        "sample_year", "year"
    )
    return apply_per_key(
        with_year,
        "station",
        lambda df, gathered: censor_at_highest_limit(
            df, SITE, LAKE_MEASURES, "year", gathered
        ),
    )


def nitrogen_pairs(sheet: DataFrame) -> DataFrame:
    """Pair each sample's total nitrogen from the newest method with each older ``method``, where both are positive."""
    overlapping = sheet.dropna(subset=["sample_year", "tot_n_tnb"]).dropna(
        "all", subset=["kjeldahl_n", "tot_n_ps"]
    )
    values = clean_measures(
        overlapping, ["tot_n_tnb", "kjeldahl_n", "no2_no3_n", "tot_n_ps"]
    ).selectExpr(
        "sample_year AS year",
        "tot_n_tnb AS new",
        "kjeldahl_n + no2_no3_n AS kjeldahl",
        "tot_n_ps AS persulphate",
    )
    pairs = to_long(
        values, ["year", "new"], ["kjeldahl", "persulphate"], "method", "old"
    )
    return pairs.filter("old > 0 AND new > 0").withColumn(
        "ratio", F.col("new") / F.col("old")
    )


def nitrogen_method_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the newest total nitrogen method with each older one on samples analysed by both methods."""
    pairs_by_type = {
        water_type: nitrogen_pairs(
            read_table(spark, input_dir, f"{water_type}_chemistry")
        )
        for water_type in ("lake", "river")
    }
    return summarise_with_median(
        materialise(append_labelled("water", pairs_by_type), "nitrogen-pairs"),
        ["water", "method", "year"],
        "ratio",
        "median_ratio",
        F.count("*").alias("n_pairs"),
        F.avg("old").alias("mean_old"),
        F.avg("new").alias("mean_new"),
    )


def approx_measurement_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles per lake measure and year, as a baseline for validating new deliveries."""
    sheet = repartition_small_scan(read_table(spark, input_dir, "lake_chemistry"))
    probabilities = ", ".join(map(str, QUANTILES.values()))
    # Aggregate in wide format so each task has only one group per year and its sketches fit in memory.
    summaries = [
        F.expr(
            f"struct(count({measure}) AS n, min({measure}) AS lowest, max({measure}) AS highest,"
            f" percentile_approx({measure}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles) AS {measure}"
        )
        for measure in LAKE_MEASURES
    ]
    annual_stats = (
        clean_measures(sheet, LAKE_MEASURES)
        .groupBy(F.col("sample_year").alias("year"))
        .agg(*summaries)
    )
    quantiles = [
        F.col("summary.quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        to_long(annual_stats, ["year"], LAKE_MEASURES, "measure", "summary")
        .filter("summary.n > 0")
        .select(
            "measure",
            "year",
            "summary.n",
            "summary.lowest",
            *quantiles,
            "summary.highest",
        )
    )
