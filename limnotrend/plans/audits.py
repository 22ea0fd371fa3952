"""Audits of delivered metadata, manually maintained correction rules and monitoring network coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.dates import MAX_STEP, has_valid_year_month
from limnotrend.functions.measurements import regional_flag
from limnotrend.operators.components import connected_components, build_edges_by_key
from limnotrend.operators.joins import append, append_labelled, join_on
from limnotrend.operators.periods import MIN_PERIOD_YEARS, describe_periods
from limnotrend.operators.rules import flag_interactions
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import DEPTHS, LAKE_SHEETS, SITE, TAXA_DEPTHS, VISIT
from limnotrend.sources.tables import read_table

__all__ = [
    "validate_samples",
    "series_periods",
    "correction_rule_audit",
    "station_identity_groups",
    "approx_network_coverage",
]

# The tables whose station ids each rule set rewrites.
ID_RULE_TARGETS = {
    "lake_id": LAKE_SHEETS,
    "lake_fish_id": ["lake_fish"],
    "river_fish_id": ["river_fish"],
}
# A HyperLogLog sketch with 2^14 registers has a standard error under 1%.
SKETCH_BITS = 14


def sample_quality_checks() -> dict[str, Column]:
    """Return non-null predicates that flag samples the trend jobs would silently drop or misassign."""
    year = F.col("sample_year")
    month = F.col("sample_month")
    date = F.col("sample_date")
    valid_period = has_valid_year_month(year, month)
    return {
        "no_site": F.isnull("station") | F.isnull("north") | F.isnull("east"),
        "no_date": date.isNull(),
        "bad_period": ~valid_period,
        "date_conflict": valid_period
        & date.isNotNull()
        & ((F.year(date) != year) | (F.month(date) != month)),
        "no_depth": F.isnull("max_depth"),
        "depth_conflict": F.expr("(min_depth > max_depth) IS TRUE"),
    }


def validate_samples(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the samples with invalid or inconsistent metadata in each delivered file.

    Invalid rows are written to the ``faulty_samples`` table, with their failed checks listed in ``faults``.
    """
    run = Run(spark, input_dir, output_dir)
    depth_renames = dict(zip(TAXA_DEPTHS, DEPTHS, strict=True))
    sheets = {
        name: run.input(name).withColumnsRenamed(depth_renames)
        for name in [*LAKE_SHEETS, "river_chemistry"]
    }
    checks = sample_quality_checks()
    flagged = append_labelled("table_name", sheets).withColumns(checks)
    is_invalid = F.greatest(*checks)
    failed_checks = F.array_compact(
        F.array([F.when(F.col(check), check) for check in checks])
    )
    run.table(
        "faulty_samples",
        lambda: flagged.filter(is_invalid)
        .withColumn("faults", failed_checks)
        .drop(*checks),
    )
    return flagged.groupBy("table_name", "source_file").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(check).alias(check) for check in checks],
        F.count_if(is_invalid).alias("n_faulty"),
    )


def series_periods(
    spark: SparkSession,
    input_dir: str,
    max_step: int = MAX_STEP,
    min_length: int = MIN_PERIOD_YEARS,
) -> DataFrame:
    """Split each lake's sampling history into continuous periods and flag those long enough to analyse."""
    return describe_periods(
        read_table(spark, input_dir, "lake_chemistry"),
        SITE,
        "sample_year",
        max_step,
        min_length,
    )


def correction_rule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many rows each station id rule rewrites and whether it conflicts with other rules."""
    rules = read_table(spark, input_dir, "corrections")
    rules = rules.filter(
        F.col("rule_set").isin(*ID_RULE_TARGETS) & F.col("new_value").isNotNull()
    )
    ids = {
        rule_set: append(
            read_table(spark, input_dir, name).selectExpr("station_id AS old_value")
            for name in tables
        )
        for rule_set, tables in ID_RULE_TARGETS.items()
    }
    id_counts = (
        append_labelled("rule_set", ids)
        .groupBy("rule_set", "old_value")
        .agg(F.count("*").alias("n_rows"))
    )
    audit = join_on(
        flag_interactions(rules), id_counts, ["rule_set", "old_value"]
    ).fillna({"n_rows": 0})
    return audit.select(
        *rules.columns, "n_rows", "shadowed", "chained", "swapped", "merged"
    )


def station_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group lake station ids that are linked by a correction rule, a shared site or a shared water body.

    A group with multiple ids is likely a single lake that is published more than once.
    """
    tables = [
        read_table(spark, input_dir, name) for name in ("lake_chemistry", "lake_fish")
    ]
    combined = append(
        table.select("station_id", "water_body_id", *SITE) for table in tables
    )
    stations = materialise(combined.distinct(), "sightings")
    rules = read_table(spark, input_dir, "corrections").filter(
        F.col("rule_set").isin("lake_id", "lake_fish_id")
    )
    edges = [
        stations.select("station_id", "station_id"),
        build_edges_by_key(stations, "station_id", ["water_body_id"]),
        build_edges_by_key(stations, "station_id", SITE),
        rules.select("old_value", F.coalesce("new_value", "old_value")),
    ]
    groups = connected_components(append(pairs.toDF("one", "other") for pairs in edges))
    return groups.withColumnRenamed("member", "station_id")


def _approx_distinct(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish (1, null) from (null, 1).
    key = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, SKETCH_BITS))


def approx_network_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many sites, visits and samples the national and regional programmes cover each year."""

    def estimate_coverage(df: DataFrame) -> DataFrame:
        is_regional = regional_flag(F.col("source_file")).alias("regional")
        return df.groupBy(F.col("sample_year").alias("year"), is_regional).agg(
            F.count("*").alias("n_rows"),
            _approx_distinct(SITE).alias("n_sites"),
            _approx_distinct(VISIT).alias("n_visits"),
            _approx_distinct(["sample_id"]).alias("n_samples"),
        )

    coverage = {
        water: estimate_coverage(read_table(spark, input_dir, f"{water}_chemistry"))
        for water in ("lake", "river")
    }
    return append_labelled("water", coverage)
