"""Read delivered files as rows of ``file_id``, ``folder``, ``file_name``, ``delivered_at`` and ``file_bytes``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.sources import folders
from limnotrend.sources.schemas import TABLES, to_ddl
from limnotrend.sources.tables import read_table, table_path

FILE_COLUMNS = ["file_id", "folder", "file_name"]


def _listed_paths(scan_df: DataFrame) -> DataFrame:
    """Return the paths in Spark's existing file listing for a scan, normalised to match its ``path`` column."""
    decoded_path = F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))
    return folders.listed_paths(scan_df).select(
        F.regexp_replace(decoded_path, ":///", ":/").alias("path")
    )


def read_file_tree(
    spark: SparkSession, root: str, subfolders: Collection[str] | None = None
) -> DataFrame:
    """Recursively read the files under ``root``. If ``subfolders`` is given, only those are listed and read.

    ``folder`` is relative to the root, and ``file_id`` is a hash of the relative path.
    """
    requested_paths = [f"{root}/{name}" for name in sorted(set(subfolders or ()))]
    paths = (
        [root]
        if subfolders is None
        else [path for path in requested_paths if folders.exists(spark, path)]
    )
    if not paths and folders.exists(spark, root):
        return spark.createDataFrame([], to_ddl(TABLES["delivery_files"]))
    scan_df = folders.scan_files(spark, *paths or [root])
    # Spark lists empty files but does not scan them. Add them back so that they can be quarantined.
    empty_files_df = (
        _listed_paths(scan_df)
        .join(scan_df, "path", "anti")
        .withColumn("content", F.lit(b""))
    )
    relative_path = F.substr(
        "path", F.length(F.lit(folders.qualify_path(spark, root) + "/")) + 1
    )
    return scan_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        F.xxhash64(relative_path).alias("file_id"),
        F.regexp_extract(relative_path, "(.*)/", 1).alias("folder"),
        F.substring_index(relative_path, "/", -1).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").alias("file_bytes"),
    )


def delivered_files_path(spark: SparkSession, input_dir: str) -> str:
    """Return the path of the ``delivery_files`` table if it exists, otherwise ``input_dir`` to read as a file tree."""
    path = table_path(input_dir, "delivery_files")
    return path if folders.exists(spark, path) else input_dir


def read_delivered_files(
    spark: SparkSession, input_dir: str, in_folders: Collection[str] | None = None
) -> DataFrame:
    """Read the delivered files in an input directory, optionally filtered to the given delivery folders."""
    if delivered_files_path(spark, input_dir) == input_dir:
        files_df = read_file_tree(spark, input_dir, in_folders)
    else:
        files_df = read_table(spark, input_dir, "delivery_files")
    return (
        files_df
        if in_folders is None
        else files_df.filter(F.col("folder").isin(*in_folders))
    )
