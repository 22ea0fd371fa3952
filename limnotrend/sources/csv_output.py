"""The published CSV format: UTF-8, a header row, nulls as empty fields and numbers in plain decimal notation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from limnotrend.functions.text import format_plain_decimal
from limnotrend.operators.columns import apply_across

BYTE_ORDER_MARK = "\ufeff"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_floats(df: DataFrame) -> DataFrame:
    """Format all double columns as plain decimal strings for publication."""
    return apply_across(
        df,
        [name for name, dtype in df.dtypes if dtype == "double"],
        format_plain_decimal,
    )


def csv_writer(
    df: DataFrame,
    headers: Mapping[str, str] | None = None,
    byte_order_mark: bool = False,
    null_value: str = "",
) -> DataFrameWriter:
    """Return a CSV writer that gives each part file its own header. Sort order is preserved across part files.

    Excel needs the byte-order mark to recognise UTF-8.
    """
    output_names = [(headers or {}).get(name, name) for name in df.columns]
    if byte_order_mark:
        output_names[0] = BYTE_ORDER_MARK + output_names[0]
    return (
        format_floats(df)
        .toDF(*output_names)
        .write.format("csv")
        .options(nullValue=null_value, **_DIALECT)
    )


def read_csv_output(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read ``csv_writer`` output as string columns named by the header, or apply ``schema`` by position."""
    return spark.read.options(multiLine=True, nullValue=null_value, **_DIALECT).csv(
        path, schema
    )
