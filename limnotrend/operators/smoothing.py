"""Distributed fitting of smooth trends to time series.

Spark aggregates the rows to sufficient statistics per time step, determines which series can be
fitted and distributes them across the cluster. Each task then fits one small model per series.
Every row gets a ``fit_status``, and a failed fit does not affect other series.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.functions.numeric import is_close, is_finite
from limnotrend.kernels import reweighting, splines
from limnotrend.kernels.batches import SeriesBatch, to_list_array
from limnotrend.operators.columns import columns_except
from limnotrend.operators.series import POINTS, count_steps, field, nest_series

OK = "ok"
CONSTANT = "constant"
TOO_SHORT = "too_short"
NOT_POSITIVE = "not_positive"
FAILED = "failed"

MIN_YEARS = 5
MIN_ADAPTIVE_YEARS = 8
# Subtracted from the number of distinct years to get the basis size, without and with a covariate.
BASIS_DEFICIT = 2
COVARIATE_BASIS_DEFICIT = 1

# Takes input arrays with one row per series and returns the trends and the covariate effect.
Model = Callable[..., tuple[np.ndarray, np.ndarray | float]]


def _fit_stack(model: Model, inputs: np.ndarray) -> np.ndarray:
    """Return the trend and effect at each point of a stack of series. A series whose fit fails is all NaN."""
    n_series = inputs.shape[1]
    try:
        fits = np.array(np.broadcast_arrays(*model(*inputs)))
    except np.linalg.LinAlgError:
        if n_series == 1:
            return np.full((2, *inputs.shape[1:]), np.nan)
        return np.hstack(
            [
                _fit_stack(model, series_inputs)
                for series_inputs in np.hsplit(inputs, n_series)
            ]
        )
    return np.where(np.isfinite(fits).all(axis=(0, 2), keepdims=True), fits, np.nan)


def _fit_batch(model: Model, series: pa.Array) -> pa.Array:
    batch = SeriesBatch(series)
    fits = np.empty((2, batch.fields.shape[1]))
    with np.errstate(all="ignore"):
        for _, indices in batch.stacks():
            fits[:, indices] = _fit_stack(model, batch.fields.take(indices, axis=1))
    return to_list_array(fits, batch.lengths, ["trend", "effect"])


def _fit_series(
    series: DataFrame, model: Model, input_fields: Sequence[str], skip_status: Column
) -> DataFrame:
    """Fit each series and return one row per point with ``trend``, ``effect`` and ``fit_status``.

    The second input field must be the value. ``skip_status`` is the status of a series that needs
    no fit or cannot be fitted, and null otherwise.
    """

    def fit_batch(points: pa.Array) -> pa.Array:
        return _fit_batch(model, points)

    fit_udf = F.arrow_udf(fit_batch, "array<struct<trend: double, effect: double>>")
    keys = columns_except(series, POINTS)
    status = F.col("fit_status")
    fitted = (
        series.withColumn("fit_status", skip_status)
        .withColumn(
            "_fit",
            fit_udf(F.when(status.isNull(), F.arrays_zip(*map(field, input_fields)))),
        )
        .withColumn(
            "fit_status",
            F.coalesce(
                status, F.when(F.expr("isnan(_fit[0].trend)"), FAILED).otherwise(OK)
            ),
        )
        .select(*keys, status, F.inline(F.arrays_zip(POINTS, "_fit")))
    )
    return fitted.select(
        *keys,
        f"{POINTS}.*",
        F.when(status == CONSTANT, field(input_fields[1]))
        .otherwise(F.col("_fit.trend"))
        .alias("trend"),
        F.when(status == CONSTANT, 0.0).otherwise(F.col("_fit.effect")).alias("effect"),
        status,
    )


def unfittable_status(
    min_value: Column, max_value: Column, time: str, min_years: int
) -> Column:
    """Return the status of a constant or too short series, and null otherwise."""
    return F.when(is_close(min_value, max_value), CONSTANT).when(
        count_steps(time) < min_years, TOO_SHORT
    )


def smooth_trend(
    series: DataFrame, time: str = "year", value: str = "value"
) -> DataFrame:
    """Fit a thin-plate spline with Gaussian errors to each series and return its points with ``trend`` and ``resid``.

    Smoothness is estimated from the data, so the fit can shrink to a line or a constant. Duplicate times are allowed.
    """

    def model(times: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float]:
        return (
            splines.fit_gaussian_trend(
                times, values, len(np.unique(times[0])) - BASIS_DEFICIT
            ),
            0.0,
        )

    skip_status = unfittable_status(
        F.array_min(field(value)), F.array_max(field(value)), time, MIN_YEARS
    )
    fitted = _fit_series(series, model, [time, value], skip_status)
    resid = (F.col(value) - F.col("trend")).alias("resid")
    return fitted.select(
        *columns_except(fitted, "effect", "fit_status"), resid, "fit_status"
    )


def _fit_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    model: Model,
    statistics: dict[str, Column],
    min_years: int = MIN_YEARS,
    must_be_positive: Column | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Aggregate rows to a count, mean and extra ``statistics`` per time step, and return the fitted steps."""
    steps = (
        rows.filter(F.col(time).isNotNull() & is_finite(F.col(value)))
        .groupBy(*keys, time)
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias(value),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
            *[statistic.alias(name) for name, statistic in statistics.items()],
        )
    )
    bounds = F.min("_lowest").alias("_lowest"), F.max("_highest").alias("_highest")
    series = nest_series(
        steps, keys, [time, "n", value, *statistics], *bounds, gathered=gathered
    )
    skip_status = unfittable_status(
        F.col("_lowest"), F.col("_highest"), time, min_years
    )
    if must_be_positive is not None:
        skip_status = F.when(must_be_positive <= 0, NOT_POSITIVE).otherwise(skip_status)
    return _fit_series(
        series, model, [time, value, "n", *statistics], skip_status
    ).drop("_lowest", "_highest")


def _fit_gamma(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    model: Model,
    min_years: int,
    gathered: bool,
) -> DataFrame:
    log_gap = {"_log_gap": F.log(F.avg(value)) - F.avg(F.log(value))}
    fitted = _fit_rows(
        rows, keys, time, value, model, log_gap, min_years, F.col("_lowest"), gathered
    )
    return fitted.drop("effect", *log_gap)


def gamma_trend(
    rows: DataFrame,
    keys: Sequence[str],
    time: str = "year",
    value: str = "value",
    basis_size: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Fit a positive thin-plate trend with Gamma errors, for quantities whose variance grows with the mean.

    Accepts any number of rows per time step and returns one, with ``n``, the mean value, ``trend`` and
    ``fit_status``. The result is identical to fitting the unaggregated rows. By default, ``basis_size``
    is derived from the length of each series. Set ``gathered`` if ``apply_per_key`` has already
    partitioned the rows, to fit them without another shuffle.
    """

    def model(times: np.ndarray, *statistics: np.ndarray) -> tuple[np.ndarray, float]:
        return (
            splines.fit_gamma_trend(
                times, *statistics, basis_size or times.shape[1] - BASIS_DEFICIT
            ),
            0.0,
        )

    return _fit_gamma(rows, keys, time, value, model, basis_size or MIN_YEARS, gathered)


def adaptive_trend(
    rows: DataFrame,
    keys: Sequence[str],
    time: str = "year",
    value: str = "value",
    gathered: bool = False,
) -> DataFrame:
    """Fit a trend like ``gamma_trend``, but allow the smoothness to vary along the series."""

    def model(*inputs: np.ndarray) -> tuple[np.ndarray, float]:
        return reweighting.adaptive_trend(*inputs), 0.0

    return _fit_gamma(rows, keys, time, value, model, MIN_ADAPTIVE_YEARS, gathered)


def covariate_trend(
    rows: DataFrame,
    keys: Sequence[str],
    covariate: str,
    time: str = "year",
    value: str = "value",
) -> DataFrame:
    """Fit a trend with Gaussian errors and a linear covariate ``effect``, evaluated at the series' ``mean_covariate``.

    Returns one row per time step, like ``gamma_trend``. The effect is 0 if the covariate is constant.
    """

    def model(
        times: np.ndarray, *statistics: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        means, counts, x_means, *products = statistics
        n_basis = times.shape[1] - COVARIATE_BASIS_DEFICIT
        fitted, effect = splines.fit_covariate_trend(
            times, means, counts, x_means, np.sum(products, axis=-1), n_basis
        )
        return (
            fitted
            + effect
            * (np.average(x_means, axis=1, weights=counts, keepdims=True) - x_means),
            effect,
        )

    statistics = {
        "_level": F.avg(covariate),
        "_xx": F.regr_sxx(value, covariate),
        "_xy": F.regr_sxy(value, covariate),
        "_yy": F.regr_syy(value, covariate),
    }
    steps = _fit_rows(
        rows.dropna(subset=[covariate]), keys, time, value, model, statistics
    )
    return _with_mean_covariate(steps.drop("_xx", "_xy", "_yy"), keys)


def _with_mean_covariate(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    mean = F.sum(F.col("n") * F.col("_level")).over(window) / F.sum("n").over(window)
    return steps.withColumn("mean_covariate", mean).drop("_level")


def flag_outliers(
    trends: DataFrame, keys: Sequence[str], resid: str = "resid", threshold: float = 2.0
) -> DataFrame:
    """Add ``std_resid``, the residual divided by its per-series standard deviation, and an ``outlier`` flag."""
    stddev = F.stddev_samp(resid).over(Window.partitionBy(*keys))
    scaled = trends.withColumn(
        "std_resid", F.when(stddev >= 1e-9, F.col(resid) / stddev)
    )
    return scaled.withColumn(
        "outlier", F.coalesce(F.abs("std_resid") > threshold, F.lit(False))
    )
