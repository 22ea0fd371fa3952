"""Streaming jobs that incrementally update tables from incoming chemistry sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_small_scan
from limnotrend.functions.dates import has_valid_year_month, split_periods
from limnotrend.functions.measurements import has_value
from limnotrend.functions.numeric import flush_to_zero
from limnotrend.operators.cleaning import clean_measures
from limnotrend.operators.columns import unpack_array
from limnotrend.operators.copies import first_per_key
from limnotrend.operators.depths import SURFACE_LIMIT_M
from limnotrend.operators.joins import HotKeys, skew_lookup_join, apply_per_key
from limnotrend.operators.periods import MIN_PERIOD_YEARS
from limnotrend.operators.reshape import to_long
from limnotrend.plans.run import Run
from limnotrend.sources.keyed_table import KeyedTable
from limnotrend.sources.schemas import LAKE_MEASURES, RIVER_MEASURES, SITE
from limnotrend.sources.tables import stream_table
from limnotrend.streaming.batches import FILES_PER_BATCH, process_pending_batches

__all__ = ["stream_sample_upsert", "stream_monthly_means", "stream_series_eligibility"]

# When a sample has multiple rows, the row that sorts highest on these columns is the current one.
SAMPLE_PRECEDENCE = [
    "delivered_at",
    "source_file",
    "station",
    "sample_date",
    "max_depth",
    *LAKE_MEASURES,
]

_SITE_MONTH = [*SITE, "year", "month"]
_MONTHLY_KEYS = [*SITE, "measure", "year", "month"]


def latest_samples(sheet: DataFrame) -> DataFrame:
    """Clean the raw sheet and return the latest row for each sample."""
    columns = [
        "sample_id",
        "source_file",
        "delivered_at",
        "station",
        "sample_date",
        "max_depth",
        *LAKE_MEASURES,
    ]
    cleaned = clean_measures(sheet.selectExpr(*columns), LAKE_MEASURES)
    return first_per_key(
        cleaned, ["sample_id"], [F.desc_nulls_last(name) for name in SAMPLE_PRECEDENCE]
    )


def stream_sample_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert lake samples, keeping the latest delivery of each sample regardless of arrival order."""
    run = Run(spark, input_dir, output_dir)
    samples_table = KeyedTable(
        spark,
        run.table_output("current_lake_samples").folder,
        ["sample_id"],
        SAMPLE_PRECEDENCE,
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        samples_table.upsert(latest_samples(repartition_small_scan(batch_df)), batch_no)

    process_pending_batches(
        run,
        "sample_upsert",
        stream_table(spark, input_dir, "lake_chemistry", files_per_batch),
        upsert_batch,
    )
    return samples_table.read()


def monthly_means(results: DataFrame) -> DataFrame:
    """Compute the mean per site, measure and month. Exact duplicates count once; revisions count alongside the original."""
    deduplicated = to_long(
        results, [*_SITE_MONTH, "sample_id"], RIVER_MEASURES, "measure"
    ).distinct()
    return deduplicated.groupBy(*_MONTHLY_KEYS).agg(
        flush_to_zero(F.avg("value")).alias("value"), F.count("*").alias("n")
    )


def _filter_to_affected_months(results: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return all stored results for the site-months present in the batch."""
    # Each batch spans few years, so this range filter lets Parquet statistics skip much of the history.
    min_year, max_year = batch_df.agg(F.min("year"), F.max("year")).first()
    in_range = results.filter(F.col("year").between(min_year, max_year))
    return skew_lookup_join(
        in_range, batch_df.select(_SITE_MONTH).distinct(), _SITE_MONTH, "semi"
    )


def stream_monthly_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly means of shallow river samples, handling late and duplicate results.

    Deduplication requires the full history of results. It is stored in the ``river_results`` table
    rather than in streaming state, which could never be expired.
    """
    run = Run(spark, input_dir, output_dir)
    results_table = KeyedTable(
        spark,
        run.table_output("river_results").folder,
        [*_SITE_MONTH, "sample_id", *RIVER_MEASURES],
    )
    means_table = KeyedTable(
        spark, run.table_output("current_river_means").folder, _MONTHLY_KEYS
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        results_table.upsert(
            clean_measures(repartition_small_scan(batch_df), RIVER_MEASURES).distinct(),
            batch_no,
        )
        results = results_table.read()
        affected_results = _filter_to_affected_months(results, batch_df)
        hot_keys = HotKeys(["station"], results)
        means_table.upsert(
            apply_per_key(
                affected_results, "station", lambda df, _: monthly_means(df), hot_keys
            ),
            batch_no,
        )

    stream_df = (
        stream_table(spark, input_dir, "river_chemistry", files_per_batch)
        .filter(
            has_valid_year_month(F.col("sample_year"), F.col("sample_month"))
            & (F.col("max_depth") <= SURFACE_LIMIT_M)
        )
        .selectExpr(
            *SITE,
            "sample_year AS year",
            "sample_month AS month",
            "sample_id",
            *RIVER_MEASURES,
        )
    )
    process_pending_batches(run, "monthly_means", stream_df, upsert_batch)
    return means_table.read()


def sampled_years(sheet: DataFrame) -> DataFrame:
    """Collect the years with a value for each site and measure. Streaming state is bounded by the number of years."""
    year_if_measured = F.transform(
        F.array(LAKE_MEASURES),
        lambda cell: F.when(has_value(cell), F.col("sample_year")),
    )
    years = unpack_array(
        sheet.select(*SITE, year_if_measured.alias("years")), "years", LAKE_MEASURES
    )
    return years.groupBy(*SITE).agg(
        *[F.collect_set(measure).alias(measure) for measure in LAKE_MEASURES]
    )


def eligibility(site_years: DataFrame) -> DataFrame:
    """Summarise the periods of each series from ``sampled_years`` and flag whether any is long enough to analyse."""
    series = to_long(site_years, SITE, LAKE_MEASURES, "measure", "years").filter(
        F.size("years") > 0
    )
    period_lengths = F.transform(
        split_periods(F.col("years")), lambda period: F.size(period).cast("long")
    )
    return series.withColumn("lengths", period_lengths).select(
        *SITE,
        "measure",
        F.size("years").cast("long").alias("n_years"),
        F.size("lengths").cast("long").alias("n_periods"),
        F.array_max("lengths").alias("longest_period"),
        F.array_max("years").alias("last_year"),
        (F.array_max("lengths") >= MIN_PERIOD_YEARS).alias("eligible"),
    )


def stream_series_eligibility(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track which lake series are long enough for trend analysis. A late-arriving year can merge two periods."""
    run = Run(spark, input_dir, output_dir)
    eligibility_table = KeyedTable(
        spark, run.table_output("series_eligibility").folder, [*SITE, "measure"]
    )

    def upsert_batch(changed_sites: DataFrame, batch_no: int) -> None:
        if eligibility_table.last_batch_no() == batch_no:
            # A replayed batch is already written, but Spark only advances its state if the batch is evaluated.
            changed_sites.write.format("noop").mode("append").save()
        else:
            eligibility_table.upsert(eligibility(changed_sites), batch_no)

    stream_df = stream_table(spark, input_dir, "lake_chemistry", files_per_batch)
    process_pending_batches(
        run,
        "series_eligibility",
        sampled_years(stream_df),
        upsert_batch,
        output_mode="update",
    )
    return eligibility_table.read()
