"""Helpers for comparing query results regardless of row order."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | pd.DataFrame | list[dict]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _as_table(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns, comparing as float32 first to mask rounding error."""
    columns = [column for column in table.columns if not pa.types.is_list(column.type)]
    sort_keys = [column for column in columns if not pa.types.is_floating(column.type)]
    float_columns = [column for column in columns if pa.types.is_floating(column.type)]
    sort_keys += [
        pc.add(column, np.pi).cast(pa.float32()) for column in float_columns
    ] + float_columns
    names = list(map(str, range(len(sort_keys))))
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, names), [(name, "ascending") for name in names]
        )
    )


def _null_safe_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(actual.type):
        pairs = zip(actual.to_numpy(), expected.to_numpy(), strict=True)
        return np.array(
            [
                len(left) == len(right) and np.allclose(left, right, 1e-9, 1e-10)
                for left, right in pairs
            ]
        )
    if pa.types.is_floating(actual.type):
        matches = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-10
        )
    else:
        matches = pc.equal(actual, expected).fill_null(False).to_numpy()
    return matches | pc.and_(actual.is_null(), expected.is_null()).to_numpy()


def assert_same_rows(
    actual: Rows, expected: Rows, ignore: tuple[str, ...] = ()
) -> None:
    """Assert that both inputs are non-empty and have the same columns and rows in any order, within float tolerance."""
    actual, expected = _as_table(actual), _as_table(expected)
    names = [name for name in actual.column_names if name not in ignore]
    assert (
        len(actual) == len(expected) > 0
    ), f"{len(actual)} rows where {len(expected)} are expected"
    assert set(names) == set(expected.column_names) - set(
        ignore
    ), f"{names} against {expected.column_names}"
    schema = pa.schema([(name, actual[name].type) for name in names])
    actual, expected = (
        _sort_table(table.select(names).cast(schema)) for table in (actual, expected)
    )
    for name in names:
        matches = _null_safe_equal(actual[name], expected[name])
        first_diff = [
            table.slice(matches.argmin(), 1).to_pylist() for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{(~matches).sum()} rows differ in {name}, first:\n{first_diff[0]}\n{first_diff[1]}"
