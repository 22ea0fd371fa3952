"""Apply a user-defined function to each series."""

from collections.abc import Callable, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from limnotrend.operators.columns import columns_except
from limnotrend.operators.series import POINTS

Calculation = Callable[[pd.DataFrame], Mapping | pd.DataFrame]


def _to_pandas(points: pa.StructArray) -> pd.DataFrame:
    return pd.DataFrame(
        {
            field.name: points.field(field.name).to_numpy(zero_copy_only=False)
            for field in points.type
        }
    )


def apply_per_series(
    series: DataFrame, func: Calculation, output_schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to the time-ordered points of each series in a series table.

    ``func`` returns a mapping for one row or a pandas DataFrame for any number of rows, matching
    ``output_schema``. If it raises or its result does not match the schema, that series produces one
    row with ``status`` "failed" and an error ``message``. Other series are unaffected.
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    return_type = StructType().add("rows", ArrayType(schema)).add("message", "string")
    arrow_type = to_arrow_type(return_type)
    names = schema.names

    def process_series(points: pa.StructArray) -> pa.Array:
        try:
            result = func(_to_pandas(points))
            records = (
                result.to_dict("records")
                if isinstance(result, pd.DataFrame)
                else [result]
            )
            rows = [{name: record[name] for name in names} for record in records]
            return pa.array([{"rows": rows}], arrow_type, from_pandas=True)
        except MemoryError:
            raise
        except Exception as error:
            return pa.array(
                [{"rows": [{}], "message": f"{type(error).__name__}: {error}"}],
                arrow_type,
            )

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [process_series(points.values) for points in batch], arrow_type
        ).combine_chunks()

    message = F.col("_outcome.message")
    return series.withColumn(
        "_outcome", F.arrow_udf(process_batch, return_type)(POINTS)
    ).select(
        *columns_except(series, POINTS),
        F.inline("_outcome.rows"),
        F.when(message.isNull(), "ok").otherwise("failed").alias("status"),
        message,
    )
