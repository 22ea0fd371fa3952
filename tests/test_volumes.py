"""Tests for storage size, shuffle volume and per-task data volume. All data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from limnotrend.operators import copies, joins, smoothing
from limnotrend.operators.series import get_contributing_sites, mean_series
from limnotrend.plans import lake_chemistry, lake_sheets, loads, themes
from limnotrend.plans.run import Run
from limnotrend.sources.outputs import Output
from limnotrend.sources.schemas import LOADS
from tests import test_shuffles
from tests.support.compare import assert_same_rows
from tests.support.results import Results
from tests.test_scale import get_query_plan
from tests.test_shuffles import count_shuffles

large = test_shuffles.large
skewed_dir = test_shuffles.skewed_dir


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert output.write_table(spark.range(0, 100, 1, 1)).count() == 100
    (part_file,) = Path(output.current_path()).glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_get_contributing_sites_does_not_shuffle_values(large):
    rows = [
        ("a", "used", 2000, 1.0, None),
        ("a", "other variable", 2000, None, 1.0),
        ("a", "early", 1990, 1.0, 1.0),
    ]
    rows += [
        ("a", "infinite", 2000, 1.0, None),
        ("a", "infinite", 2000, float("inf"), None),
    ]
    rows += [
        (None, None, 2000, None, 2.0),
        ("b", "unlisted", 2000, 1.0, 1.0),
        ("a", "undated", None, 1.0, 1.0),
    ]
    samples_df = large.createDataFrame(
        rows * 2, "site string, id string, year int, x double, y double"
    )
    series_df = mean_series(
        samples_df.filter("id = 'used' OR id IS NULL"), ["site"], ["year"], ["x", "y"]
    ).localCheckpoint()
    sites_df = get_contributing_sites(
        samples_df, series_df, ["site"], ["id"], ["x", "y"]
    )
    assert sorted(map(tuple, sites_df.collect()), key=str) == [
        ("a", "used"),
        (None, None),
    ]
    assert "sum(" not in get_query_plan(sites_df) and count_shuffles(sites_df) <= 5


@pytest.fixture(scope="module")
def skewed(large, skewed_dir, tmp_path_factory):
    """Return job arguments for tables skewed by a hot station key, with the lake samples already materialised."""
    job_args = large, skewed_dir, str(tmp_path_factory.mktemp("stored"))
    lake_sheets.get_samples(Run(*job_args))
    return job_args


def test_lake_themes_share_one_identity_table(skewed):
    run = Run(*skewed)
    for theme in (themes.LAKE_CHEMISTRY, themes.LAKE_PHYTOPLANKTON):
        ids_df = theme.ids(run)
        assert {Path(path).parents[1].name for path in ids_df.inputFiles()} == {
            "lake_identities"
        }
        assert dict(ids_df.select("station", "water_id").collect()) == {
            "Warm": "B",
            None: "A",
            "B": None,
        }


def make_river_mouth_years_df(spark, n_rows):
    """Build 12 yearly rows for each of two stations (one null) and assign the remaining rows to a hot station."""
    return spark.range(n_rows).selectExpr(
        "string(id DIV 9000) AS sea_area",
        "string(id DIV 8000) AS basin",
        "CASE WHEN id < 12 THEN 'one' WHEN id >= 24 THEN 'hot' END AS station",
        "int(2000 + id % 12) AS year",
        "double(10 + id % 5) AS flow",
        *[
            f"double(20 + id % 7 + id % 12 * {index}) AS {name}"
            for index, name in enumerate(LOADS)
        ],
    )


def test_river_mouths_are_fitted_after_one_shuffle(large):
    annual_df = make_river_mouth_years_df(large, 24)
    normalised_df = loads.load_values(annual_df).selectExpr("*", "value AS normalised")
    for trends_df in (
        loads.fit_load_trends(normalised_df),
        loads.fit_flow_trends(annual_df),
    ):
        upstream_plan = get_query_plan(trends_df).partition("ArrowEvalPython")[2]
        assert upstream_plan.count("Exchange ") == 1


def test_skewed_river_mouth_fit_matches_gamma_trend(large):
    normalised_df = loads.load_values(
        make_river_mouth_years_df(large, 1500)
    ).selectExpr("*", "value AS normalised")
    columns = [*loads.MOUTH_SERIES, "year", "trend", "fit_status"]
    expected_df = smoothing.gamma_trend(normalised_df, loads.MOUTH_SERIES).select(
        columns
    )
    assert_same_rows(
        loads.fit_load_trends(normalised_df).select(columns).distinct(), expected_df
    )


def test_river_mouth_trend_tests_do_not_shuffle_by_year(large):
    assert not re.search(
        "Exchange .*year#",
        get_query_plan(loads.run_tests(make_river_mouth_years_df(large, 24))),
    )
    counts_df = (
        loads.run_tests(make_river_mouth_years_df(large, 1500))
        .groupBy("station", "n", "status")
        .count()
    )
    expected = [("one", 12, "ok"), (None, 12, "ok"), ("hot", 1476, "repeated_year")]
    assert set(map(tuple, counts_df.collect())) == {
        (*row, len(LOADS) + 1) for row in expected
    }


def run_reference_sql(job_args, query_name):
    return Results(*job_args[:2], {}).sql(query_name)


def test_linear_trend_does_not_shuffle_unskewed_stations(skewed):
    trends_df = lake_chemistry.linear_trend(*skewed)
    assert "Exchange" not in get_query_plan(trends_df).partition("Union")[0]
    assert_same_rows(trends_df, run_reference_sql(skewed, "linear_trend"))


def get_shuffle_partition_counts(df, key):
    return set(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key}#\w+, (\d+)\)", get_query_plan(df)
            ),
        )
    )


def test_annual_partition_count_scales_with_sample_count(skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 30)
    annual_df = lake_chemistry.lake_chemistry_annual(*skewed)
    (n_partitions,) = get_shuffle_partition_counts(annual_df, "station")
    assert n_partitions * 30 >= lake_sheets.get_samples(Run(*skewed)).count()
    assert_same_rows(annual_df, run_reference_sql(skewed, "lake_chemistry_annual"))


def test_lake_observations_sorts_samples_once(skewed):
    observations_df = lake_chemistry.lake_observations(*skewed)
    assert get_query_plan(observations_df).count("- Window ") == 1
    assert_same_rows(observations_df, run_reference_sql(skewed, "lake_observations"))


def test_repeat_rows_repartitions_when_source_has_large_counts(large):
    counts_df = large.createDataFrame([("a", 2), ("b", 25)], "name string, copies long")
    repeated_df = copies.repeat_rows(counts_df, run_length=10, taken_from=counts_df)
    assert count_shuffles(repeated_df) == 1
    assert dict(repeated_df.groupBy("name").count().collect()) == {"a": 2, "b": 25}


def test_wide_table_adds_no_shuffle_on_skewed_data(skewed):
    wide_df = lake_chemistry.lake_chemistry_wide(*skewed)
    assert count_shuffles(wide_df) == count_shuffles(
        lake_chemistry.lake_chemistry_annual(*skewed)
    )
    assert_same_rows(wide_df, run_reference_sql(skewed, "lake_chemistry_wide"))


def test_lake_sheet_partition_count_scales_with_row_count(
    large, skewed_dir, monkeypatch
):
    run = Run(large, skewed_dir)
    baseline_shuffles = count_shuffles(lake_sheets.get_samples(run, stored=False))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    samples_df = lake_sheets.get_samples(run, stored=False)
    (n_partitions,) = get_shuffle_partition_counts(samples_df, "part")
    assert (
        n_partitions * 100 >= run.input("lake_chemistry").count()
        and count_shuffles(samples_df) == baseline_shuffles
    )
    assert_same_rows(
        copies.repeat_rows(samples_df),
        run_reference_sql((large, skewed_dir), "lake_samples"),
    )
