"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pytest


@pytest.mark.parametrize("job", ["approx_network_coverage"])
def test_coverage_is_within_five_percent(results, job):
    joined_df = results.frame(job).merge(
        results.sql("network_coverage").to_pandas(),
        "outer",
        ["water", "year", "regional"],
        suffixes=("", "_exact"),
    )
    assert (joined_df.n_rows == joined_df.n_rows_exact).all()
    for col in ("n_sites", "n_visits", "n_samples"):
        assert (
            (joined_df[col] - joined_df[f"{col}_exact"]).abs()
            <= np.maximum(2, 0.05 * joined_df[f"{col}_exact"])
        ).all()


@pytest.mark.parametrize("job", ["approx_measurement_quantiles"])
def test_quantile_rank_error_is_within_one_percent(results, job):
    def group_by_measure_and_year(df):
        return df.fillna({"year": np.inf}).groupby(["measure", "year"])

    cells_df = results.sql("lake_cells").to_pandas().dropna(subset="value")
    cell_groups = group_by_measure_and_year(
        cells_df.rename(columns={"sample_year": "year"})
    )
    estimate_groups = group_by_measure_and_year(results.frame(job))
    assert len(results.job(job)) == len(estimate_groups) == len(cell_groups)
    for group_key, estimate_df in estimate_groups:
        values = cell_groups.get_group(group_key).value
        row = estimate_df.iloc[0]
        assert (row.n, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for prob, quantile in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert (values == quantile).any()
            assert (values < quantile).mean() <= prob + 0.01 and (
                values <= quantile
            ).mean() >= prob - 0.01
