"""Readers for the input tables, stored as ``<name>.parquet`` files or folders in a single input folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from limnotrend.sources import folders
from limnotrend.sources.schemas import TABLES, to_ddl

# Stored types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": {"int"},
    "double": {"float", "int"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has an incompatible type."""


def table_path(input_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate a table's schema, then select and cast the declared columns. NaN means missing and becomes null."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"column {column} is missing"
        )
        for column, dtype in TABLES[table_name].items()
        if actual_types.get(column) not in {dtype, *_NARROWER_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(
            f"Table {table_name} does not match its schema: {'; '.join(errors)}."
        )
    return df.selectExpr(
        *[
            (
                f"nanvl(double({column}), NULL) AS {column}"
                if dtype == "double"
                else f"{dtype}({column}) AS {column}"
            )
            for column, dtype in TABLES[table_name].items()
        ]
    )


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(input_dir, table_name)), table_name
    )


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, after validating the schema of the existing files."""
    path = table_path(input_dir, table_name)
    read_table(spark, input_dir, table_name)
    if not folders.is_folder(spark, path):
        # The file stream source requires a folder or a glob, so pass a single file as a glob matching only that file.
        path = re.sub(r"([][{}*?\\])", r"\\\1", path[:-1]) + f"[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(path), table_name)
