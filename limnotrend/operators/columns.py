"""Multi-column operations for wide DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.functions.expressions import quote_column_name


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``, in schema order."""
    return [quote_column_name(name) for name in df.columns if name not in excluded]


def apply_across(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``func`` to it."""
    return df.withColumns(
        {name: func(F.col(quote_column_name(name))) for name in columns}
    )


def nullify_where(
    df: DataFrame, condition: Column, columns: Iterable[str]
) -> DataFrame:
    """Set ``columns`` to null in rows where ``condition`` is true or null."""
    return apply_across(df, columns, lambda value: F.when(~condition, value))


def with_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``dtypes`` that are missing from ``df`` as typed nulls."""
    missing = [
        f"CAST(NULL AS {dtype}) AS {quote_column_name(name)}"
        for name, dtype in dtypes.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *missing)


def unpack_array(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one column per element, overwriting existing columns with those names."""
    elements = [
        f"{quote_column_name(array_col)}[{index}] AS {quote_column_name(name)}"
        for index, name in enumerate(names)
    ]
    return df.selectExpr(*columns_except(df, array_col, *names), *elements)
