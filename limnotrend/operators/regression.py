"""Per-group least-squares regression and flow normalisation of annual river loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.functions.numeric import finite_or_null, flush_to_zero
from limnotrend.operators.joins import skew_lookup_join, with_group_aggregates
from limnotrend.operators.reshape import to_long

# The log-linear normalisation depends on the unit of the loads, and is defined for kilograms.
KG_PER_TONNE = 1000.0
MIN_FIT_ROWS = 3


def least_squares(y: Column, x: Column) -> list[Column]:
    """Return aggregates for the ``intercept``, ``slope`` and residual mean square ``mse`` of a linear fit.

    Rows with a null x or y are ignored. All three are null with fewer than three rows or a constant x.
    """
    count = F.regr_count(y, x)
    valid_x = F.when(y.isNotNull(), x)
    can_fit = (count >= MIN_FIT_ROWS) & (F.min(valid_x) < F.max(valid_x))
    slope = F.regr_slope(y, x)
    residual_sum_squares = F.greatest(
        F.regr_syy(y, x) - slope * F.regr_sxy(y, x), F.lit(0.0)
    )
    return [
        F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
        F.when(can_fit, slope).alias("slope"),
        F.when(can_fit, residual_sum_squares / (count - 2)).alias("mse"),
    ]


def linear_trend(
    df: DataFrame, keys: Sequence[str], time: str = "year", value: str = "value"
) -> DataFrame:
    """Add the ``slope`` and fitted ``trend`` of a linear regression per series. Expects one row per time step."""
    series_window = Window.partitionBy(*keys)
    slope = F.regr_slope(value, time).over(series_window)
    trend = F.avg(value).over(series_window) + slope * (
        F.col(time) - F.avg(time).over(series_window)
    )
    return df.withColumns(
        {"slope": flush_to_zero(slope, 1e-10), "trend": flush_to_zero(trend, 1e-10)}
    )


def _usable_flow(load: str, flow: str) -> Column:
    return F.when((F.col(load) > 0) & (F.col(flow) > 0), F.col(flow))


def fit_load_to_flow(
    loads_df: DataFrame, keys: Sequence[str], load: str = "value", flow: str = "flow"
) -> DataFrame:
    """Regress ln(load in kg) on log10(flow) per series, using the ``n`` rows with positive load and flow."""
    valid_flow = _usable_flow(load, flow)
    return loads_df.groupBy(*keys).agg(
        F.count(valid_flow).alias("n"),
        F.avg(valid_flow).alias("long_term_flow"),
        *least_squares(F.log(F.col(load) * KG_PER_TONNE), F.log10(valid_flow)),
    )


def normalise_for_flow(
    annual_df: DataFrame,
    keys: Sequence[str],
    load_cols: Sequence[str] = ("value",),
    flow: str = "flow",
) -> DataFrame:
    """Return one row per year and load, with ``variable``, ``value`` in tonnes and the ``normalised`` value.

    The normalised value estimates the year's load at the series' long-term flow. The log load is
    scaled by the ratio of the fitted values at the long-term and observed flows, and ``exp(mse / 2)``
    corrects the log-transformation bias. Rows excluded from the fit get null. The load columns are
    unpivoted only after the join.
    """
    fits_df = fit_load_to_flow(
        to_long(annual_df, [*keys, flow], load_cols), [*keys, "variable"], flow=flow
    )
    fit_entry = F.struct(
        "variable", F.struct("intercept", "slope", "mse", "long_term_flow")
    )
    joined_df = skew_lookup_join(
        annual_df,
        fits_df.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(fit_entry)).alias("_fits")
        ),
        keys,
    )
    long_df = to_long(
        joined_df,
        [name for name in joined_df.columns if name not in load_cols],
        load_cols,
    )
    fit = F.col("_fit")
    fit_at_long_term_flow = fit["intercept"] + fit["slope"] * F.log10(
        fit["long_term_flow"]
    )
    fit_at_observed_flow = fit["intercept"] + fit["slope"] * F.log10(
        _usable_flow("value", flow)
    )
    normalised_kg = F.exp(
        F.try_divide(
            F.log(F.col("value") * KG_PER_TONNE) * fit_at_long_term_flow,
            fit_at_observed_flow,
        )
    ) * F.exp(fit["mse"] / 2)
    fitted_df = long_df.withColumn("_fit", F.col("_fits")[F.col("variable")])
    return fitted_df.withColumn(
        "normalised", finite_or_null(normalised_kg / KG_PER_TONNE)
    ).drop("_fit", "_fits")


def normalise_linearly(
    loads_df: DataFrame, keys: Sequence[str], load: str = "value", flow: str = "flow"
) -> DataFrame:
    """Add ``normalised``: the load minus the linear effect of the year's deviation from the mean flow."""
    slope = F.when(F.min(flow) < F.max(flow), F.regr_slope(load, flow)).otherwise(0.0)
    fitted_df = with_group_aggregates(
        loads_df, keys, slope.alias("_slope"), F.avg(flow).alias("_mean_flow")
    )
    normalised = F.col(load) - F.col("_slope") * (F.col(flow) - F.col("_mean_flow"))
    return fitted_df.withColumn("normalised", normalised).drop("_slope", "_mean_flow")
