"""Tests for trend smoothing on synthetic series: reference parity, signal recovery and edge cases."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from limnotrend.operators import smoothing
from limnotrend.operators.custom import apply_per_series
from limnotrend.operators.robust import robust_trend
from limnotrend.operators.series import nest_series
from tests.support import dense_splines
from tests.support.compare import to_sorted_tuples

YEARS = np.array([*range(1975, 1990), *range(1995, 2020)], float)
ONES = np.ones(len(YEARS))
SINE_WAVE = np.sin((YEARS - 1975) / 5)


def generate_noise(seed, size=len(YEARS)):
    return np.random.default_rng(seed).normal(size=size)


def make_series_df(spark, series):
    """Build a DataFrame from a mapping of series name to (years, values) or (years, values, flows)."""
    rows = [
        (name, int(year), float(value), float(flow[0]) if flow else 1.0)
        for name, columns in series.items()
        for year, value, *flow in zip(*columns, strict=True)
    ]
    return spark.createDataFrame(
        rows, "name string, year int, value double, flow double"
    )


def collect_by_name(trends_df):
    return {
        name: group.sort_values("year")
        for name, group in trends_df.toPandas().groupby("name")
    }


def get_fit_statuses(fits):
    return {name: fit.fit_status.unique().item() for name, fit in fits.items()}


def test_gaussian_trends(spark):
    noisy = SINE_WAVE + 0.2 * generate_noise(1)
    series = {
        "line": (YEARS, 3 * YEARS - 17),
        "wave": (YEARS, noisy),
        "rescaled": (YEARS, 1e6 - 250 * noisy),
        "shared years": ([*YEARS, *YEARS[:7]], [*noisy, *generate_noise(2, 7)]),
        "constant": (YEARS[:3], [0.3, 0.1 + 0.2, 0.3]),
        "four years": ([1, 2, 3, 4, 4], [1, 5, 2, 4, 3]),
        "overflow": (YEARS, np.where(SINE_WAVE > 0, 1.7e308, -1.7e308)),
    }
    fits = collect_by_name(
        smoothing.smooth_trend(
            nest_series(make_series_df(spark, series), ["name"], ["year", "value"])
        )
    )
    unfitted_statuses = {
        "constant": "constant",
        "four years": "too_short",
        "overflow": "failed",
    }
    assert get_fit_statuses(fits) == dict.fromkeys(series, "ok") | unfitted_statuses
    assert fits["four years"].trend.isna().all() and fits["overflow"].trend.isna().all()
    assert (fits["constant"].resid == 0).all()
    assert np.abs(fits["line"].resid).max() < 1e-8
    assert np.abs(fits["wave"].trend - SINE_WAVE).max() < 0.3
    assert np.allclose(
        (1e6 - fits["rescaled"].trend) / 250, fits["wave"].trend, atol=1e-8
    )
    shared_fit = fits["shared years"]
    assert shared_fit.groupby("year").trend.agg(np.ptp).max() < 1e-9
    assert np.allclose(
        shared_fit.trend,
        dense_splines.fit_gaussian_trend(
            shared_fit.year.values, shared_fit.value.values
        ),
        atol=0.02,
    )


@pytest.mark.parametrize("operator", [smoothing.gamma_trend, smoothing.adaptive_trend])
def test_positive_trends(spark, operator):
    growth = 5 * np.exp(0.07 * (YEARS - 2000))
    noisy = np.exp(SINE_WAVE) * np.random.default_rng(3).gamma(50, 1 / 50, len(YEARS))
    series = {
        "growth": (YEARS, growth),
        "wave": (YEARS, noisy),
        "rescaled": (YEARS, 1e-3 * noisy),
        "spikes": (YEARS, noisy * [1e4, *ONES[:20], 1e-6, *ONES[:17], 300]),
        "zero": (YEARS, [0, *growth[1:]]),
        "four years": (YEARS[:4], growth[:4]),
        "constant": (YEARS, ONES),
    }
    fits = collect_by_name(operator(make_series_df(spark, series), ["name"]))
    unfitted_statuses = {
        "zero": "not_positive",
        "four years": "too_short",
        "constant": "constant",
    }
    assert get_fit_statuses(fits) == dict.fromkeys(series, "ok") | unfitted_statuses
    assert np.allclose(fits["growth"].trend, growth, rtol=1e-7)
    assert np.abs(np.log(fits["wave"].trend) - SINE_WAVE).max() < 0.3
    assert np.allclose(fits["rescaled"].trend * 1e3, fits["wave"].trend, rtol=1e-6)
    for name in ("wave", "spikes"):
        ratio_to_trend = fits[name].value / fits[name].trend
        ratio_to_mean = fits[name].value / fits[name].value.mean()
        assert ratio_to_trend.mean() == pytest.approx(1)
        assert np.log(ratio_to_trend).sum() >= np.log(ratio_to_mean).sum()


def test_fits_on_yearly_aggregates_match_fits_on_all_rows(spark):
    rng = np.random.default_rng(7)
    years = np.sort(rng.choice(YEARS, 160))
    flows = rng.uniform(10, 30, len(years))
    values = 0.5 * flows + 3 * np.sin(years / 5) + rng.gamma(9, 1, len(years))
    df = make_series_df(spark, {"river": (years, values, flows)})
    first_indices = np.unique(years, return_index=True)[1]

    gamma_fit = collect_by_name(smoothing.gamma_trend(df, ["name"], basis_size=10))[
        "river"
    ]
    assert np.allclose(
        gamma_fit.trend,
        dense_splines.fit_gamma_trend(years, values, 10)[first_indices],
        rtol=2e-3,
    )
    additive_fit = collect_by_name(smoothing.covariate_trend(df, ["name"], "flow"))[
        "river"
    ]
    assert np.allclose(
        additive_fit.trend,
        dense_splines.fit_covariate_trend(years, values, flows)[first_indices],
        rtol=2e-3,
    )
    assert np.allclose(additive_fit.mean_covariate, flows.mean())


def test_constant_or_collinear_covariate_has_no_effect(spark):
    flows = 20 + generate_noise(8)
    series = {
        "plane": (YEARS, 2 * flows + 0.1 * YEARS, flows),
        "steady": (YEARS, SINE_WAVE + generate_noise(9), 0.1 * ONES),
        "in step with time": (YEARS, SINE_WAVE + generate_noise(9), 0.1 * YEARS),
    }
    fits = collect_by_name(
        smoothing.covariate_trend(make_series_df(spark, series), ["name"], "flow")
    )
    assert {name: fit.effect.iloc[0] for name, fit in fits.items()} == pytest.approx(
        {"plane": 2, "steady": 0, "in step with time": 0}
    )
    assert np.allclose(fits["plane"].trend, 2 * flows.mean() + 0.1 * YEARS)


def test_covariate_trend_uses_min_penalty_for_exact_duplicates(spark):
    years, values, flows = (
        np.tile(column[:12], 3)
        for column in (YEARS, SINE_WAVE + generate_noise(3), 20 + generate_noise(4))
    )
    fits = collect_by_name(
        smoothing.covariate_trend(
            make_series_df(spark, {"copied": (years, values, flows)}), ["name"], "flow"
        )
    )
    expected = dense_splines.fit_min_penalty_covariate_trend(years, values, flows)[:12]
    assert fits["copied"].trend.values == pytest.approx(expected, abs=1e-6)


def test_robust_trend_recovers_true_trend_despite_outliers(spark):
    true_trend = 100 * np.exp(0.3 * SINE_WAVE)
    series = {}
    for seed in range(30):
        rng = np.random.default_rng(seed)
        flows = rng.uniform(10, 30, len(YEARS))
        values = true_trend * np.exp(0.04 * (flows - flows.mean())) + rng.normal(
            0, 4, len(YEARS)
        )
        values[rng.choice(len(YEARS), 4, replace=False)] *= [25, 8, 0, -1]
        series[f"river {seed}"] = (YEARS, values, flows)
    df = make_series_df(spark, series | {"dry": (YEARS, -true_trend, ONES)})
    robust_fits = collect_by_name(robust_trend(df, ["name"], "flow"))
    baseline_fits = collect_by_name(smoothing.covariate_trend(df, ["name"], "flow"))
    assert get_fit_statuses(robust_fits) == dict.fromkeys(series, "ok") | {
        "dry": "not_positive"
    }
    for name in series:
        robust_error, baseline_error = (
            np.abs(fits[name].trend / true_trend - 1).mean()
            for fits in (robust_fits, baseline_fits)
        )
        assert robust_error < 0.03 and robust_error < baseline_error / 5
        assert robust_fits[name].effect.iloc[0] == pytest.approx(0.04, abs=0.006)


def make_series_with_outliers(seed, samples_per_year):
    """Return (years, values, flows) for a known curve, with about 10% of the values multiplied by 25."""
    rng = np.random.default_rng(seed)
    years = np.repeat(YEARS, samples_per_year)
    flows = rng.uniform(10, 30, len(years))
    values = 100 * np.exp(
        0.3 * np.repeat(SINE_WAVE, samples_per_year) + 0.04 * (flows - flows.mean())
    )
    return (
        years,
        (values + rng.normal(0, 4, len(years)))
        * np.where(rng.random(len(years)) < 0.1, 25, 1),
        flows,
    )


def test_robust_trend_weights_each_row_in_single_task_and_distributed_fits(spark):
    series = {
        "five a year": make_series_with_outliers(1, 5),
        "copied": np.tile(make_series_with_outliers(2, 2), 2),
    }
    df = make_series_df(spark, series)
    single_task, distributed = (
        collect_by_name(robust_trend(df, ["name"], "flow", task_rows=limit))
        for limit in (1000, 50)
    )
    for name, columns in series.items():
        assert (
            np.abs(single_task[name].trend / (100 * np.exp(0.3 * SINE_WAVE)) - 1).mean()
            < 0.02
        )
        assert np.allclose(
            single_task[name].trend, dense_splines.fit_robust_trend(*columns), rtol=3e-3
        )
        assert np.allclose(
            distributed[name][["trend", "effect"]],
            single_task[name][["trend", "effect"]],
            rtol=1e-8,
        )


def test_fit_propagates_memory_error():
    with pytest.raises(MemoryError):
        smoothing._fit_stack(Mock(side_effect=MemoryError), np.ones((2, 1, 5)))


def test_apply_per_series_returns_multiple_rows_and_isolates_failures(spark):
    def compute_differences(points):
        first_value = points.value.iloc[0]
        if first_value == 0:
            raise ZeroDivisionError
        if first_value < 0:
            return {"year": "never", "step": 0}
        return pd.DataFrame({"year": points.year, "step": points.value.diff()})

    series = {
        "good": ([3, 1, 2], [9, 1, 4]),
        "raises": ([1], [0]),
        "wrong type": ([1], [-1]),
    }
    nested_df = nest_series(make_series_df(spark, series), ["name"], ["year", "value"])
    results = to_sorted_tuples(
        apply_per_series(nested_df, compute_differences, "year int, step double")
    )
    assert results[:3] == [
        ("good", 1, None, "ok", None),
        ("good", 2, 3.0, "ok", None),
        ("good", 3, 5.0, "ok", None),
    ]
    assert [row[:4] for row in results[3:]] == [
        ("raises", None, None, "failed"),
        ("wrong type", None, None, "failed"),
    ]
    assert "ZeroDivisionError" in results[3][4] and results[4][4]
