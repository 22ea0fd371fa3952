"""Check the smoothed trends, which cannot be expressed in SQL, against invariants and a dense reference solver."""

import numpy as np
import pandas as pd
import pytest

from limnotrend.plans.loads import MOUTH_SERIES
from limnotrend.sources.schemas import SITE_SERIES
from tests.support import dense_splines
from tests.support.compare import assert_same_rows

PROGRAMME_SERIES_KEYS = [*SITE_SERIES, "regional"]
# The dense solver is slow, so only check about this many series per job.
DENSE_CHECK_SAMPLE_SIZE = 20


def split_into_series(df, keys):
    return [series for _, series in df.sort_values("year").groupby(keys, dropna=False)]


def expected_status(years, values, min_years=5):
    if values.round(9).nunique() == 1:
        return "constant"
    return "too_short" if years.nunique() < min_years else "ok"


def sample_fitted_series(all_series):
    fitted = [series for series in all_series if series.fit_status.iloc[0] == "ok"]
    return fitted[:: max(1, len(fitted) // DENSE_CHECK_SAMPLE_SIZE)]


def assert_gamma_invariants(values, trend):
    assert (trend > 0).all()
    assert (values / trend).mean() == pytest.approx(1)
    assert np.log(trend).sum() <= len(values) * np.log(values.mean()) + 1e-9


@pytest.mark.parametrize("job", ["river_mouth_load_trends"])
def test_load_trends_satisfy_invariants_and_match_dense_solver(results, job):
    df = results.frame(job)
    assert df.trend[df.normalised.isna()].isna().all()
    for series in split_into_series(df, MOUTH_SERIES):
        valid_df = series.dropna(subset="normalised")
        assert set(series.fit_status) == {
            expected_status(valid_df.year, valid_df.normalised)
        }
        if series.fit_status.iloc[0] != "too_short":
            assert_gamma_invariants(valid_df.normalised, valid_df.trend)
    for observed in (False, True):
        errors = []
        for series in sample_fitted_series(
            split_into_series(df.dropna(subset="normalised"), MOUTH_SERIES)
        ):
            dense_trend = dense_splines.fit_gamma_trend(
                series.year.values, series.normalised.values, observed=observed
            )
            errors.append(
                np.abs(np.log(series.trend / dense_trend)).max()
                / np.log(series.normalised).std()
            )
        assert np.quantile(errors, 0.9) < 0.05


@pytest.mark.parametrize("job", ["river_flow_trends", "smooth_flow_fixed"])
def test_flow_trends_satisfy_invariants(results, job):
    df = results.frame(job)
    keys = MOUTH_SERIES
    min_years = 8
    if job == "smooth_flow_fixed":
        keys, min_years = ["basin"], 10
        df = (
            results.sql("flow_values")
            .to_pandas()
            .merge(df.drop(columns="value"), on=["basin", "year"])
        )
    assert (df.fit_status == "ok").any()
    for series in split_into_series(df, keys):
        status = (
            "not_positive"
            if series.value.min() <= 0
            else expected_status(series.year, series.value, min_years)
        )
        assert set(series.fit_status) == {status}
        if status in ("ok", "constant"):
            assert_gamma_invariants(series.value, series.trend)
        else:
            assert series.trend.isna().all()


@pytest.mark.parametrize("job", ["smooth_trend_covariate"])
def test_covariate_trends_satisfy_invariants_and_match_dense_solver(results, job):
    all_series = split_into_series(results.frame(job), MOUTH_SERIES)
    for series in all_series:
        assert set(series.fit_status) == {expected_status(series.year, series.value)}
        if series.fit_status.iloc[0] == "too_short":
            assert series[["fitted", "trend", "flow_effect"]].isna().all(axis=None)
            continue
        design = np.column_stack(
            [
                np.ones(len(series)),
                series.year - series.year.mean(),
                series.flow - series.flow.mean(),
            ]
        )
        resid = (series.value - series.fitted).values
        assert np.allclose(
            series.trend, series.fitted - series.flow_effect * design[:, 2]
        )
        assert (
            np.abs(resid @ design)
            <= 1e-8 * np.abs(series.value.values) @ np.abs(design)
        ).all()
        assert resid @ resid <= (
            (series.value - design @ np.linalg.lstsq(design, series.value)[0]) ** 2
        ).sum() * (1 + 1e-9)
    errors = [
        np.abs(
            series.trend
            - dense_splines.fit_covariate_trend(
                series.year.values, series.value.values, series.flow.values
            )
        ).max()
        / series.value.std()
        for series in sample_fitted_series(all_series)
    ]
    assert np.quantile(errors, 0.9) < 0.03


@pytest.mark.parametrize("job", ["smooth_trend_robust"])
def test_robust_trends_have_low_median_relative_error(results, job):
    df = results.frame(job)
    assert set(df.fit_status) <= {"ok", "constant", "too_short", "not_positive"}
    fitted_df = df[df.fit_status == "ok"]
    assert len(fitted_df) > 0.8 * len(df) and (fitted_df.trend > 0).all()
    median_errors = [
        (series.value / series.fitted - 1).abs().median()
        for series in split_into_series(fitted_df, MOUTH_SERIES)
    ]
    assert np.quantile(median_errors, 0.95) < 0.2


def unpivot_trends(trends, keys, value_columns):
    return trends.rename(columns={"value": "observed"}).melt(
        [*keys, "year"], value_columns, "kind", "amount"
    )


@pytest.mark.parametrize("job", ["stack_load_series", "stack_fish_series"])
def test_chart_tables_match_unpivoted_trends(results, job):
    if job == "stack_load_series":
        expected = unpivot_trends(
            results.frame("river_mouth_load_trends"),
            MOUTH_SERIES,
            ["observed", "normalised", "trend"],
        )
    else:
        themes = ("lake_fish", "river_fish")
        trends = pd.concat(
            results.frame(f"{theme}_trends").assign(theme=theme) for theme in themes
        )
        expected = unpivot_trends(
            trends, ["theme", *SITE_SERIES], ["observed", "trend"]
        )
    assert_same_rows(results.job(job), expected)
