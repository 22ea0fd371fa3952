"""Parse the raw measurement strings in a sheet into numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from limnotrend.functions.measurements import cell_values
from limnotrend.operators.columns import unpack_array


def clean_measures(
    df: DataFrame, measure_cols: Sequence[str], keep_doubtful: bool = False
) -> DataFrame:
    """Parse the measure columns as numbers and move them to the end. No-op if they are all doubles already."""
    if all(dtype == "double" for name, dtype in df.dtypes if name in measure_cols):
        return df
    return unpack_array(
        df.withColumn("_values", cell_values(measure_cols, keep_doubtful)),
        "_values",
        measure_cols,
    )
