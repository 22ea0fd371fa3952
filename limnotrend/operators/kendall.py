"""Mann-Kendall tests for a monotonic trend, with Sen's slope, for any number of series.

Methods: Mann 1945; Sen 1968; Hirsch, Slack and Smith 1982; Hirsch and Slack 1984.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from limnotrend.functions.numeric import finite_or_null, round_decimals
from limnotrend.functions.significance import kendall_p_value, significance_stars
from limnotrend.kernels.batches import SeriesBatch
from limnotrend.kernels.slopes import (
    MIN_BLOCK_POINTS,
    Blocks,
    pooled_score,
    separate_scores,
)
from limnotrend.operators.columns import columns_except
from limnotrend.operators.series import POINTS, count_steps, field, nest_series

OK = "ok"
TOO_SHORT = "too_short"
REPEATED_YEAR = "repeated_year"

# Minimum data required to estimate the covariance between blocks.
MIN_CORRECTION_BLOCKS = 2
MIN_CORRECTION_YEARS = 10

_SCORES = pa.struct(
    [
        ("statistic", pa.int64()),
        *[(name, pa.float64()) for name in ("variance", "slope", "tau")],
    ]
)
_SEASONAL_SCORES = pa.struct(
    [*_SCORES, ("n_blocks", pa.int32()), ("variance_corrected", pa.float64())]
)


def _score_kendall_batch(series: pa.Array) -> pa.Array:
    batch = SeriesBatch(series)
    statistic, lower, upper, variance = scores = np.zeros((4, len(series)))
    for series_indices, point_indices in batch.stacks():
        blocks = Blocks(*batch.fields[:, point_indices])
        scores[:, series_indices] = *separate_scores(blocks), blocks.variances()
    n_pairs = np.maximum(batch.lengths * (batch.lengths - 1.0) / 2, 1)
    columns = [
        statistic.astype(np.int64),
        variance,
        (lower + upper) / 2,
        statistic / n_pairs,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, mask=batch.lengths == 0) for column in columns],
        fields=_SCORES,
    )


def _seasonal_score(blocks: Blocks) -> dict:
    n_blocks, n_years = blocks.grid.shape
    if not n_blocks:
        return {"n_blocks": 0}
    statistic, lower, upper = pooled_score([blocks])
    can_correct_variance = (
        n_blocks >= MIN_CORRECTION_BLOCKS and n_years >= MIN_CORRECTION_YEARS
    )
    return {
        "n_blocks": n_blocks,
        "statistic": statistic,
        "variance": blocks.variances().sum(),
        "variance_corrected": (
            blocks.dependent_variance() if can_correct_variance else None
        ),
        "slope": (lower + upper) / 2,
        "tau": statistic / blocks.n_pairs,
    }


def _score_seasonal_batch(series: pa.Array) -> pa.Array:
    scores = [
        _seasonal_score(Blocks.by_label(*fields))
        for fields in SeriesBatch(series).each()
    ]
    return pa.array(scores, _SEASONAL_SCORES)


def _with_scores(series_df: DataFrame, scores: Column) -> DataFrame:
    return series_df.withColumn("_scores", scores).select(
        *columns_except(series_df, POINTS), "_scores.*"
    )


def _with_status(series_df: DataFrame, time: str) -> DataFrame:
    count = F.col("n")
    status = (
        F.when(count > count_steps(time), REPEATED_YEAR)
        .when(count < MIN_BLOCK_POINTS, TOO_SHORT)
        .otherwise(OK)
    )
    return series_df.withColumn("status", status)


def _mann_kendall(series_df: DataFrame, time: str, value: str) -> DataFrame:
    valid_points = F.when(
        F.col("status") == OK, F.arrays_zip(field(time), field(value))
    )
    scored_df = _with_scores(
        series_df,
        F.arrow_udf(_score_kendall_batch, from_arrow_type(_SCORES))(valid_points),
    )
    return scored_df.withColumn(
        "p_value", kendall_p_value(F.col("statistic"), F.col("variance"))
    ).select(
        *columns_except(series_df, POINTS),
        "statistic",
        "variance",
        "p_value",
        "slope",
        "tau",
        significance_stars(F.col("p_value")).alias("stars"),
    )


def prepare_kendall_series(
    df: DataFrame, keys: Sequence[str], time: str, value: str, gathered: bool = False
) -> DataFrame:
    """Nest raw rows into series with ``n`` and ``status``. Duplicate time steps are counted, not collected."""
    valid_value = F.when(F.col(time).isNotNull(), finite_or_null(F.col(value)))
    steps_df = df.groupBy(*keys, time).agg(
        F.min(valid_value).alias(value), F.count(valid_value).alias("_rows")
    )
    series_df = nest_series(
        steps_df, keys, [time, value], F.sum("_rows").alias("n"), gathered=gathered
    )
    return _with_status(
        series_df.withColumn(
            POINTS, F.filter(POINTS, lambda point: point[value].isNotNull())
        ),
        time,
    )


def mann_kendall(
    df: DataFrame,
    keys: Sequence[str],
    time: str = "year",
    value: str = "value",
    gathered: bool = False,
) -> DataFrame:
    """Run the Mann-Kendall test on each series in a long-format table.

    Returns the keys, ``n``, ``status``, ``statistic``, ``variance``, ``p_value``, ``slope``, ``tau``
    and ``stars``, unrounded. Rows without a time or a finite value are ignored. A series with duplicate
    time steps or too few points is returned with the corresponding status and null results.
    Set ``gathered`` to avoid a shuffle when ``apply_per_key`` has already partitioned the input.
    """
    return _mann_kendall(
        prepare_kendall_series(df, keys, time, value, gathered), time, value
    )


def mann_kendall_series(
    series_df: DataFrame, time: str = "year", value: str = "value"
) -> DataFrame:
    """Run the Mann-Kendall test on a series table. See ``mann_kendall`` for the output columns."""
    return _mann_kendall(
        _with_status(series_df.withColumn("n", F.size(POINTS).cast("long")), time),
        time,
        value,
    )


def seasonal_kendall(
    series_df: DataFrame, time: str = "year", block: str = "month", value: str = "value"
) -> DataFrame:
    """Run the seasonal Kendall test on a series table, comparing values only within a block, such as a month.

    The uncorrected variance assumes independent blocks. The corrected variance accounts for covariance
    between blocks (a wet or warm year affects all its months), and is null if the series is too short
    to estimate it.
    """
    statistic = F.col("statistic")
    score_udf = F.arrow_udf(_score_seasonal_batch, from_arrow_type(_SEASONAL_SCORES))
    return _with_scores(
        series_df, score_udf(F.arrays_zip(field(time), field(value), field(block)))
    ).select(
        *columns_except(series_df, POINTS),
        "n_blocks",
        statistic,
        "variance",
        "variance_corrected",
        kendall_p_value(statistic, F.col("variance")).alias("p_plain"),
        kendall_p_value(statistic, F.col("variance_corrected")).alias("p_corrected"),
        "slope",
        "tau",
    )


def select_corrected_p_value(seasonal_df: DataFrame) -> DataFrame:
    """Select the corrected p-value from ``seasonal_kendall`` results, falling back to the uncorrected one."""
    p_value = F.coalesce("p_corrected", "p_plain")
    return seasonal_df.select(
        *seasonal_df.columns[: seasonal_df.columns.index("n_blocks")],
        F.col("p_corrected").isNotNull().alias("corrected"),
        "statistic",
        p_value.alias("p_value"),
        "slope",
        "tau",
        significance_stars(p_value).alias("stars"),
    )


def round_for_publication(
    results_df: DataFrame, round_slope: Callable[[Column], Column] = round_decimals
) -> DataFrame:
    """Round test results for publication. Significance stars still reflect the unrounded p-value."""
    rounded_cols = {name: round_decimals(F.col(name)) for name in ("p_value", "tau")}
    return results_df.drop("variance").withColumns(
        {**rounded_cols, "slope": round_slope(F.col("slope"))}
    )
