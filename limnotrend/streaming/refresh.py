"""Incrementally refresh stored river chemistry trend tests, recomputing only the sites affected by a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import materialise, repartition_small_scan
from limnotrend.operators.joins import join_on, skew_lookup_join
from limnotrend.plans import river_chemistry
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources.keyed_table import BATCH_NO, DELETED, KeyedTable
from limnotrend.sources.schemas import SITE, SITE_SERIES

__all__ = ["incremental_trend_refresh"]

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_RESULT_COLUMNS = ["corrected", "statistic", "p_value", "slope", "tau", "stars"]
_DELIVERY_COLUMNS = ["source_file", "delivered_at"]


def _tests(sheet: DataFrame, method: Method) -> DataFrame:
    return river_chemistry.run_tests(
        river_chemistry.observations(sheet, method), method
    )


def changes_after(
    delivery: DataFrame, sheet: DataFrame, stored: DataFrame, method: Method = PUBLISHED
) -> DataFrame:
    """Compute a delivery's inserts, updates and deletes to the stored results. ``sheet`` must include ``delivery``.

    A late-arriving sample can change its site's depth selection and periods, so affected sites are fully recomputed.
    """
    sites_df = delivery.select(SITE).distinct()
    new_df = _tests(skew_lookup_join(sheet, sites_df, SITE, "semi"), method).select(
        *SITE_SERIES, F.struct(*_RESULT_COLUMNS).alias("new")
    )
    old_df = join_on(stored, sites_df, SITE, "semi").select(
        *SITE_SERIES, F.struct(*_RESULT_COLUMNS).alias("old")
    )
    changed_df = join_on(new_df, old_df, SITE_SERIES, "full").filter(
        "new IS DISTINCT FROM old"
    )
    outcome = F.when(F.isnull("old"), INSERTED).otherwise(UPDATED)
    return changed_df.select(
        *SITE_SERIES, "new.*", outcome.alias("outcome"), F.isnull("new").alias(DELETED)
    )


def incremental_trend_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Apply the latest year's deliveries to the stored river chemistry tests and return each with its ``outcome``.

    The first call backfills the results from all earlier deliveries. A control table tracks which
    deliveries have been applied, so later calls recompute only sites with new deliveries. Changes are
    committed atomically before the control table is updated, so an interrupted call is safe to retry.
    All calls with the same ``output_dir`` must use the same method.
    """
    run = Run(spark, input_dir, output_dir, method)
    table = KeyedTable(
        spark, run.table_output("current_river_chemistry_tests").folder, SITE_SERIES
    )
    control_table = run.table_output("applied_river_deliveries")
    deliveries_df = materialise(
        run.input("river_chemistry").groupBy(*_DELIVERY_COLUMNS).count(), "deliveries"
    )
    sheet_df = repartition_small_scan(run.input("river_chemistry"))

    if table.last_batch_no() is None:
        delivery_year = F.year(
            F.date_from_unix_date(
                F.floor(F.unix_seconds("delivered_at") / 86_400).cast("int")
            )
        )
        is_historical = delivery_year < (
            deliveries_df.agg(F.max(delivery_year)).first()[0] or 0
        )
        control_table.write_table(deliveries_df.filter(is_historical))
        table.upsert(
            _tests(sheet_df.filter(is_historical), method).withColumn(
                "outcome", F.lit(INSERTED)
            ),
            0,
        )
    pending_df = (
        join_on(
            deliveries_df, control_table.read_table(), deliveries_df.columns, "anti"
        )
        if control_table.current()
        else deliveries_df
    )
    batch_no = table.last_batch_no() + 1
    table.upsert(
        changes_after(
            skew_lookup_join(sheet_df, pending_df, _DELIVERY_COLUMNS, "semi"),
            sheet_df,
            table.read(),
            method,
        ),
        batch_no,
    )
    control_table.write_table(deliveries_df)

    outcome = F.when(F.col(BATCH_NO) == batch_no, F.col("outcome")).otherwise(UNCHANGED)
    return table.read(with_batch_no=True).withColumn("outcome", outcome).drop(BATCH_NO)
