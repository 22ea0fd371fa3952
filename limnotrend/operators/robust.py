"""Smooth trends that are robust to outliers.

Each row is reweighted on every iteration, so a series cannot be pre-aggregated to yearly statistics.
A series is normally fitted in one task from its distinct rows. Very large series stay distributed
instead, and Spark aggregates the partial sums on each iteration. Both paths run the same iterations.
"""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import (
    materialise,
    get_shuffle_partition_count,
    repartition_for_compute,
)
from limnotrend.functions.numeric import is_finite
from limnotrend.kernels.batches import SeriesBatch, to_list_array
from limnotrend.kernels.reweighting import Curve, RobustFit
from limnotrend.operators.joins import join_on
from limnotrend.operators.series import POINTS, field, nest_series
from limnotrend.operators.smoothing import (
    CONSTANT,
    COVARIATE_BASIS_DEFICIT,
    FAILED,
    MIN_YEARS,
    NOT_POSITIVE,
    OK,
    unfittable_status,
)

_ROW_COLUMNS = ["_time", "_value", "_covariate", "_copies"]
_SUMMARY_COLUMNS = ["_time", "n", "_mean_log", "_level", "_low", "_high"]


def robust_trend(
    df: DataFrame,
    keys: Sequence[str],
    covariate: str,
    time: str = "year",
    value: str = "value",
    task_rows: int = 200_000,
) -> DataFrame:
    """Fit a thin-plate trend with a log link and scaled-t errors, evaluated at the series' ``mean_covariate``.

    Accepts any number of rows per time step and returns one, with ``n``, the mean value, ``trend``,
    ``effect`` and ``fit_status``. The effect is the change in the log value per unit of the covariate.
    Zero and negative values are treated as outliers, but at least one value must be positive.
    The largest series with more than ``task_rows`` distinct rows use a distributed fit, up to as many
    series as there are shuffle partitions.
    """
    valid_df = df.where(
        F.col(time).isNotNull() & is_finite(F.col(value)) & F.col(covariate).isNotNull()
    )
    distinct_df = materialise(
        valid_df.groupBy(*keys, time, value, covariate)
        .count()
        .toDF(*keys, *_ROW_COLUMNS),
        "rows",
    )
    series_df = materialise(_summarise_series(distinct_df, keys), "series")

    large_series_df = series_df.where(
        F.col("fit_status").isNull() & (F.col("_size") > task_rows)
    )
    large_series_df = large_series_df.orderBy(F.desc("_size"), "_id").limit(
        get_shuffle_partition_count(df.sparkSession)
    )
    large_ids_df = F.broadcast(large_series_df.select(*keys, "_id"))
    distributed_fits = _fit_distributed(
        large_series_df,
        join_on(distinct_df, large_ids_df, keys, "inner").select("_id", *_ROW_COLUMNS),
    )

    remaining_df = join_on(distinct_df, large_ids_df, keys, "anti")
    nested_df = remaining_df.groupBy(*keys).agg(
        F.collect_list(F.struct(*_ROW_COLUMNS)).alias("_rows")
    )
    fitted_df = _with_fits(
        repartition_for_compute(join_on(series_df, nested_df, keys), ["_id"]),
        distributed_fits,
    )
    status = F.col("fit_status")
    is_constant = F.col("fit_status") == CONSTANT
    steps_df = fitted_df.select(
        *keys, status, "mean_covariate", F.inline(F.arrays_zip(POINTS, "_fit"))
    )
    return steps_df.select(
        *keys,
        field("_time").alias(time),
        field("n").alias("n"),
        field("_mean").alias(value),
        F.when(is_constant, field("_mean"))
        .otherwise(F.nanvl("_fit.trend", F.lit(None)))
        .alias("trend"),
        F.when(is_constant, 0.0)
        .otherwise(F.nanvl("_fit.effect", F.lit(None)))
        .alias("effect"),
        F.coalesce(status, F.when(F.isnan("_fit.effect"), FAILED).otherwise(OK)).alias(
            "fit_status"
        ),
        "mean_covariate",
    )


def _summarise_series(distinct_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with an ``_id``, a summary of each time step, and a status if it cannot be fitted."""
    steps_df = distinct_df.groupBy(*keys, "_time").agg(
        F.sum("_copies").alias("n"),
        F.count("*").alias("_size"),
        F.expr("sum(_value * _copies) / sum(_copies) AS _mean"),
        F.expr(
            "sum(ln(_value) * _copies) / sum(if(_value > 0, _copies, NULL)) AS _mean_log"
        ),
        F.expr("sum(_covariate * _copies) / sum(_copies) AS _level"),
        F.min("_covariate").alias("_low"),
        F.max("_covariate").alias("_high"),
        F.min("_value").alias("_lowest"),
        F.max("_value").alias("_highest"),
    )
    series_df = nest_series(
        steps_df,
        keys,
        [*_SUMMARY_COLUMNS, "_mean"],
        F.sum("_size").alias("_size"),
        F.min("_lowest").alias("_lowest"),
        F.max("_highest").alias("_highest"),
        F.expr("sum(_level * n) / sum(n) AS mean_covariate"),
    )
    skip_reason = unfittable_status(
        F.col("_lowest"), F.col("_highest"), "_time", MIN_YEARS
    )
    status = F.when(F.col("_highest") <= 0, NOT_POSITIVE).otherwise(skip_reason)
    return series_df.withColumns(
        {"_id": F.monotonically_increasing_id(), "fit_status": status}
    )


def _init_robust_fit(points: np.ndarray) -> RobustFit:
    return RobustFit(
        points[: len(_SUMMARY_COLUMNS)], points.shape[1] - COVARIATE_BASIS_DEFICIT
    )


def _with_fits(
    series_df: DataFrame, distributed_fits: Mapping[int, np.ndarray]
) -> DataFrame:
    """Add ``_fit`` to each series, reusing its result from ``distributed_fits`` or fitting its nested ``_rows``."""

    def fit_series(
        series_id: int | None, points: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        if series_id is None or series_id in distributed_fits:
            return distributed_fits.get(series_id, np.empty((2, 0)))
        fit = _init_robust_fit(points)
        while not fit.is_done:
            fit.advance(fit.curve.row_sums(*rows))
        return fit.result()

    @F.arrow_udf("array<struct<trend: double, effect: double>>")
    def fit_batch(series_ids: pa.Array, points: pa.Array, rows: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            fits = list(
                map(
                    fit_series,
                    series_ids.to_pylist(),
                    SeriesBatch(points).each(),
                    SeriesBatch(rows).each(),
                )
            )
        return to_list_array(
            np.hstack(fits), [fit.shape[1] for fit in fits], ["trend", "effect"]
        )

    fittable_id = F.when(F.col("fit_status").isNull(), F.col("_id"))
    return series_df.withColumn(
        "_fit", fit_batch(fittable_id, POINTS, F.sort_array("_rows"))
    )


def _fit_distributed(series_df: DataFrame, rows_df: DataFrame) -> dict[int, np.ndarray]:
    """Fit a few large series with one Spark job per iteration, collecting only sums per series and time step."""
    series_table = series_df.select("_id", POINTS).toArrow()
    points = SeriesBatch(series_table[POINTS].combine_chunks()).each()
    fits = dict(
        zip(series_table["_id"].to_pylist(), map(_init_robust_fit, points), strict=True)
    )
    rows_df = (
        materialise(repartition_for_compute(rows_df, rows_df.columns), "large-series")
        if fits
        else rows_df
    )
    while curves := {
        series_id: fit.curve for series_id, fit in fits.items() if not fit.is_done
    }:
        pending_df = rows_df.where(F.col("_id").isin(*curves))
        partial_sums_df = pending_df.mapInArrow(
            functools.partial(_partial_sums, curves), "id long, cell long, part double"
        )
        sums_pdf = (
            partial_sums_df.groupBy("id", "cell")
            .agg(F.sum("part").alias("total"))
            .toPandas()
            .sort_values("cell")
        )
        for series_id, group_pdf in sums_pdf.groupby("id"):
            fits[series_id].advance(
                group_pdf["total"].to_numpy().reshape(-1, len(curves[series_id].times))
            )
    return {series_id: fit.result() for series_id, fit in fits.items()}


def _partial_sums(
    curves: Mapping[int, Curve], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for series_id, group_pdf in batch.to_pandas().groupby("_id"):
            sums = (
                curves[series_id]
                .row_sums(*group_pdf[_ROW_COLUMNS].to_numpy(float).T)
                .ravel()
            )
            yield pa.record_batch(
                {
                    "id": np.full(len(sums), series_id),
                    "cell": np.arange(len(sums)),
                    "part": sums,
                }
            )
