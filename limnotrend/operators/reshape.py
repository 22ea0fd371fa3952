"""Reshaping between wide format (one column per variable) and long format (one row per variable)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.functions.expressions import quote_column_name


def to_long(
    wide_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str = "variable",
    value: str = "value",
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and column, holding the column's name and value.

    Exploding a single array generates a short loop, whereas ``unpivot`` generates code for every column.
    """
    id_cols = list(map(quote_column_name, keys))
    exploded_df = wide_df.selectExpr(
        *id_cols,
        f"posexplode(array({', '.join(map(quote_column_name, columns))})) AS (_position, _value)",
    )
    long_df = exploded_df.select(
        *id_cols,
        F.lit(list(columns))[F.col("_position")].alias(name),
        F.col("_value").alias(value),
    )
    return long_df if keep_nulls else long_df.filter(F.col(value).isNotNull())


def to_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Pivot to one row per key with the given columns.

    Duplicate rows for a key and column fail the job instead of being aggregated.
    """
    key_json = F.to_json(F.struct(*keys))
    pivot_exprs = []
    for column in columns:
        is_match = F.col(name) == column
        duplicate_error = F.raise_error(
            F.concat(F.lit(f"More than one row gives '{column}' for "), key_json)
        )
        pivot_exprs.append(
            F.when(F.count_if(is_match) > 1, duplicate_error)
            .otherwise(F.max(F.when(is_match, F.col(value))))
            .alias(column)
        )
    return long_df.groupBy(*keys).agg(*pivot_exprs)
