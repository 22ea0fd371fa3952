"""Streaming ingestion of monitoring workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.plans.run import Run
from limnotrend.sources.files import FILE_COLUMNS
from limnotrend.sources.keyed_table import KeyedTable
from limnotrend.sources.monitoring_sheets import (
    in_layouts,
    measurements,
    read_monitoring_sheets,
)
from limnotrend.sources.outputs import REASON
from limnotrend.sources.tables import stream_table
from limnotrend.sources.workbooks import is_workbook
from limnotrend.streaming.batches import FILES_PER_BATCH, process_pending_batches

__all__ = ["stream_workbook_ingest"]

LOADED = "loaded"
MEASUREMENTS = "streamed_measurements"


def ledger_entries(files: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return one ledger row per file with its ``status`` and its sheet row and value counts."""
    file_stats = (
        ingested.groupBy("file_id", "sheet_no", "row_no")
        .agg(F.max(REASON).alias("status"), F.count("value").alias("n_values"))
        .groupBy("file_id")
        .agg(
            F.max("status").alias("status"),
            F.count("row_no").alias("n_sheet_rows"),
            F.sum("n_values").alias("n_values"),
        )
    )
    entries = files.select(FILE_COLUMNS).join(file_stats, "file_id", "left")
    return entries.fillna({"status": LOADED, "n_sheet_rows": 0, "n_values": 0})


def stream_workbook_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new monitoring workbook exactly once and return the per-file ingestion ledger.

    Each batch is appended to the ``streamed_measurements`` table, together with its quarantined files.
    """
    run = Run(spark, input_dir, output_dir)
    ledger = KeyedTable(spark, run.table_output("workbook_ledger").folder, ["file_id"])

    def ingest_batch(files: DataFrame, batch_no: int) -> None:
        if ledger.last_batch_no() is not None:
            files = files.join(ledger.read(), "file_id", "anti")
        ingested = run.table_output(MEASUREMENTS).land(
            measurements(read_monitoring_sheets(files)), batch_no
        )
        ledger.upsert(ledger_entries(files, ingested), batch_no)

    stream_df = stream_table(spark, input_dir, "delivery_files", files_per_batch)
    process_pending_batches(
        run,
        "workbook_ingest",
        stream_df.filter(in_layouts() & is_workbook()),
        ingest_batch,
    )
    return ledger.read()
