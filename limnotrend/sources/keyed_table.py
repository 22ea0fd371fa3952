"""A merge-on-read table in plain Parquet that supports upserts and deletes by key."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.operators.columns import columns_except
from limnotrend.sources.outputs import Output, Version

DELETED = "deleted"
BATCH_NO = "batch_no"


class KeyedTable:
    """Appends each batch to a change log, so write cost scales with the batch size rather than the table size.

    Reads return the latest change per key. Where arrival order must not matter, ``precedence`` lists
    columns to compare before the batch number; the row with the greatest values is kept. Changes are
    compacted into a snapshot every ``compact_every`` batches to bound read amplification.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self.spark, self.folder = spark, folder
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.compact_every = compact_every
        self._changes = Output(spark, f"{folder}/changes")
        self._snapshots = Output(spark, f"{folder}/snapshots")

    def last_batch_no(self) -> int | None:
        """Return the number of the last committed batch, or None if there is none."""
        last_batch = self._changes.current()
        return last_batch.number if last_batch else None

    def upsert(self, changes_df: DataFrame, batch_no: int) -> None:
        """Upsert a batch with at most one row per key; a row with ``deleted`` set to true deletes its key.

        Batch numbers must increase. Writes are idempotent: an already committed batch is skipped.
        """
        flagged_df = (
            changes_df
            if DELETED in changes_df.columns
            else changes_df.withColumn(DELETED, F.lit(False))
        )
        batch_df = flagged_df.withColumn(BATCH_NO, F.lit(batch_no).cast("long"))
        self._changes.write_batch(batch_df.write.format("parquet"), batch_no)
        versions = self._parts()
        if len(versions) > self.compact_every:
            self._snapshots.write_batch(
                self._merge(versions).write.format("parquet"), versions[0].number
            )

    def read(self, with_batch_no: bool = False) -> DataFrame:
        """Return the current rows, optionally with the ``batch_no`` that wrote each one."""
        versions = self._parts()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        current_df = self._merge(versions).filter(~F.col(DELETED)).drop(DELETED)
        return current_df if with_batch_no else current_df.drop(BATCH_NO)

    def _parts(self) -> list[Version]:
        snapshot = self._snapshots.current()
        if not snapshot:
            return list(self._changes.versions())
        return [
            *takewhile(
                lambda batch: batch.number > snapshot.number, self._changes.versions()
            ),
            snapshot,
        ]

    def _merge(self, versions: Sequence[Version]) -> DataFrame:
        df = self.spark.read.parquet(*[version.path for version in versions])
        if len(versions) == 1:
            return df
        order_cols = [*self.precedence, BATCH_NO]
        latest_record = F.max(
            F.struct(*order_cols, *columns_except(df, *self.keys, *order_cols))
        ).alias("winner")
        return (
            df.groupBy(*self.keys)
            .agg(latest_record)
            .select(*self.keys, "winner.*")
            .select(df.columns)
        )
