"""Versioned outputs with atomic replacement.

Each write goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker.
Readers use the latest committed version, so a rerun never exposes a missing or partially written
output, and an interrupted job leaves the previous version current. Nothing is renamed or deleted,
so this also works on object stores; old versions are left to the storage retention policy.
For external readers, a ``_CURRENT`` pointer file next to the versions names the current one.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from limnotrend.sources import folders

# Rows with a rejection reason are quarantined separately from the table's accepted rows.
REASON = "reason"
POINTER = "_CURRENT"
_OUTCOME = "outcome"
_VERSION_FOLDER = re.compile(r"v([0-9]+)-[0-9a-f]{8}-?([0-9a-f]*)")


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    path: str
    tag: str


class Output:
    """Reads and writes the versions of a single output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER.fullmatch,
                folders.list_child_names(self.spark, self.folder),
            ),
        )
        attempts = sorted(
            Version(int(match[1]), f"{self.folder}/{match[0]}", match[2])
            for match in matches
        )
        return (
            attempt
            for attempt in reversed(attempts)
            if folders.exists(self.spark, f"{attempt.path}/_SUCCESS")
        )

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def has(self, tag: str) -> bool:
        """Return whether the current version was written with this tag. An empty tag never matches."""
        version = self.current() if tag else None
        return version is not None and version.tag == tag

    def current_path(self) -> str:
        """Return the folder path of the current version."""
        if version := self.current():
            return version.path
        raise FileNotFoundError(f"{self.folder} holds no complete output.")

    def write(self, writer: DataFrameWriter, tag: str = "") -> Version:
        """Write a new version, numbered by UTC timestamp, unless the current version already has this tag."""
        now = int(datetime.now(UTC).strftime("%Y%m%d%H%M%S%f")[:-3])
        current = self.current()
        if not (tag and current and current.tag == tag):
            current = self._save(
                writer, max(now, current.number + 1) if current else now, tag
            )
        folders.write_text(
            self.spark, f"{self.folder}/{POINTER}", current.path.rpartition("/")[2]
        )
        return current

    def write_batch(self, writer: DataFrameWriter, batch_no: int) -> Version:
        """Write version ``batch_no`` unless it is already committed, making batch replays idempotent."""
        existing = next(
            (version for version in self.versions() if version.number <= batch_no), None
        )
        return (
            existing
            if existing and existing.number == batch_no
            else self._save(writer, batch_no)
        )

    def _save(self, writer: DataFrameWriter, version_no: int, tag: str = "") -> Version:
        path = f"{self.folder}/v{version_no}-{uuid.uuid4().hex[:8]}-{tag}".rstrip("-")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return Version(version_no, path, tag)

    def write_table(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Write a new version as Parquet and return the stored rows."""
        writer = df.write.format("parquet").option("compression", "zstd")
        return self.spark.read.schema(df.schema).parquet(
            self.write(writer, tag=tag).path
        )

    def land(
        self, df: DataFrame, batch_no: int | None = None, tag: str = ""
    ) -> DataFrame:
        """Write accepted and quarantined rows to separate partitions in one pass and return all stored rows."""
        classified_df = _with_outcome(df)
        writer = classified_df.write.format("parquet").partitionBy(_OUTCOME)
        version = (
            self.write(writer, tag)
            if batch_no is None
            else self.write_batch(writer, batch_no)
        )
        return self.spark.read.schema(classified_df.schema).parquet(version.path)

    def read_table(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(self.current_path())

    def read_appended(self) -> DataFrame:
        """Read all committed versions of an output that a stream appends to in micro-batches."""
        batch_paths = [version.path for version in self.versions()]
        return _with_outcome(
            self.spark.read.option("recursiveFileLookup", True).parquet(*batch_paths)
        )


def _with_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _OUTCOME, F.when(F.col(REASON).isNull(), "accepted").otherwise("quarantined")
    )


def filter_accepted(landed_df: DataFrame) -> DataFrame:
    """Return the accepted rows of a landed table."""
    return landed_df.filter(F.col(_OUTCOME) == "accepted").drop(_OUTCOME, REASON)


def filter_quarantined(landed_df: DataFrame) -> DataFrame:
    """Return the quarantined files and records, each with its rejection ``reason``."""
    return landed_df.filter(F.col(_OUTCOME) == "quarantined").drop(_OUTCOME)
