"""Count, remove and re-expand duplicate rows."""

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_for_compute
from limnotrend.functions.expressions import quote_column_name
from limnotrend.functions.numeric import TIE_DECIMALS
from limnotrend.operators.columns import columns_except
from limnotrend.operators.joins import ROWS_PER_TASK, append, apply_per_key

COPIES = "copies"


def count_copies(
    rows: DataFrame,
    source_col: str,
    partition_by: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate rows, setting ``copies`` to each row's highest count in any single source.

    A row redelivered in another file counts once, while replicates within a file all count.
    Duplicates are stored as a count, so they collapse to one row before the first shuffle.

    If ``partition_by`` names an unskewed column, rows are instead shuffled once on that column into
    ``n_partitions`` partitions and sorted by all columns in order. Later steps can reuse the shuffle and sort.
    """
    data_cols = columns_except(rows, source_col)
    if not partition_by:
        return (
            rows.groupBy(*data_cols, source_col)
            .count()
            .groupBy(*data_cols)
            .agg(F.max("count").alias(COPIES))
        )
    # Spark rebuilds a numeric array for every row if it is a window partition key, but not if it is a sort key.
    array_cols = [
        quote_column_name(name)
        for name, dtype in rows.dtypes
        if dtype.startswith("array<")
    ]
    other_cols = columns_except(rows, source_col, partition_by)
    keys = [
        quote_column_name(partition_by),
        *takewhile(lambda name: name not in array_cols, other_cols),
    ]
    window = Window.partitionBy(*keys)
    sort_cols = other_cols[len(keys) - 1 :] or keys
    by_source = window.orderBy(*sort_cols, source_col)
    peers = window.orderBy(*sort_cols).rangeBetween(0, 0)
    ranks = {"_row": F.row_number(), "_first": F.rank(), "_last": F.count("*")}
    shuffled = repartition_for_compute(rows, [partition_by], n_partitions)
    runs = shuffled.withColumns(
        {name: rank.over(by_source) for name, rank in ranks.items()}
    ).filter("_row = _first")
    aggregates = {
        COPIES: F.max(F.expr("_last - _row + 1")).over(peers),
        "_kept": F.min("_row").over(peers),
    }
    return (
        runs.withColumns(aggregates).filter("_row = _kept").select(*data_cols, COPIES)
    )


def repeat_rows(
    rows: DataFrame, run_length: int = 100_000, taken_from: DataFrame | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times.

    Rows with more than ``run_length`` copies are first split into runs and repartitioned. Finding them
    evaluates ``rows`` twice, unless the materialised source table ``taken_from`` has no such rows.
    """
    if (
        taken_from is not None
        and taken_from.filter(F.col(COPIES) > run_length).isEmpty()
    ):
        return _repeated(rows)
    short_runs = rows.filter(F.col(COPIES) <= run_length)
    starts = F.explode(F.expr(f"sequence(0L, {COPIES} - 1, {run_length}L)"))
    runs = rows.filter(F.col(COPIES) > run_length).withColumn("_start", starts)
    runs = repartition_for_compute(
        runs.selectExpr("*", "xxhash64(to_json(struct(*))) AS _run"), ["_run"]
    )
    split_runs = runs.withColumn(
        COPIES, F.expr(f"least({COPIES} - _start, {run_length}L)")
    ).drop("_start", "_run")
    return _repeated(short_runs.union(split_runs))


def repeat_rows_sorted(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    run_length: int = 1000,
) -> DataFrame:
    """Like ``repeat_rows`` for materialised input, but globally sorted. Partition count scales with output size.

    Copies are shuffled and sorted in runs of at most ``run_length``, so a heavily duplicated row can
    span partitions. ``transform`` may rewrite columns once per sorted run, before the runs are expanded.
    """
    n_partitions = (rows.agg(F.sum(COPIES)).first()[0] or 0) // ROWS_PER_TASK + 1
    runs = rows.withColumn(
        "_start", F.explode(F.expr(f"sequence(0L, {COPIES} - 1, {run_length}L)"))
    )
    runs = runs.withColumn(COPIES, F.expr(f"least({COPIES} - _start, {run_length}L)"))
    sorted_runs = runs.repartitionByRange(
        n_partitions, *order_by, "_start"
    ).sortWithinPartitions(*order_by)
    return _repeated(transform(sorted_runs.drop("_start")))


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_copy", F.explode(F.expr(f"sequence(1L, {COPIES})"))).drop(
        COPIES, "_copy"
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, with the row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so hot keys stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def union_distinct(
    dfs: Sequence[DataFrame], partition_by: str | None = None
) -> DataFrame:
    """Union and deduplicate DataFrames with the same columns, ignoring floating-point noise.

    Rows are co-located by the string column ``partition_by``, so they compress well and are sorted only once.
    """
    dtypes = dict(dfs[0].dtypes)
    for df in dfs[1:]:
        if differences := sorted(set(df.dtypes) ^ set(dtypes.items())):
            raise ValueError(
                f"Tables with different columns cannot be merged: {differences}"
            )
    rows = append(dfs)
    return (
        apply_per_key(
            rows, partition_by, lambda part, _: _deduplicate_with_tolerance(part)
        )
        if partition_by
        else _deduplicate_with_tolerance(rows)
    )


def _deduplicate_with_tolerance(rows: DataFrame) -> DataFrame:
    dtypes = dict(rows.dtypes)
    double_cols = [
        quote_column_name(name) for name, dtype in dtypes.items() if dtype == "double"
    ]
    if not double_cols:
        return rows.distinct()
    columns = list(map(quote_column_name, dtypes))
    dedup_keys = [
        F.round(name, TIE_DECIMALS) if name in double_cols else name for name in columns
    ]
    deduped = rows.groupBy(*dedup_keys).agg(
        F.min(F.struct(*double_cols)).alias("_numbers")
    )
    return deduped.select(
        [f"_numbers.{name}" if name in double_cols else name for name in columns]
    )
