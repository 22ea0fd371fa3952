"""File system helpers built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import contextlib

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form that Spark reports file paths."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(child.getPath().getName() for child in children)


def scan_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan the paths recursively, returning one row per non-empty file. Content is only read if it is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a hash of file metadata that changes when a file at or below the path is added, replaced or removed."""
    return str(
        scan_files(spark, path)
        .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
        .first()[0]
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small file, overwriting any existing content."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def listed_paths(scan_df: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files, including empty ones, as ``address``. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    file_uris = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toSeq()
    listing = spark._jsparkSession.createDataset(
        file_uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("address")
