"""Check job shuffle counts and verify that shuffle optimisations preserve results. All data is synthetic."""

import datetime
import re
import shutil

import pytest
from pyspark.sql import functions as F

from limnotrend.jobs import get_all_jobs
from limnotrend.operators import copies, periods
from limnotrend.operators.reshape import to_long
from limnotrend.plans import laboratory, lake_sheets, themes
from limnotrend.plans.run import Run
from limnotrend.sources.keyed_table import KeyedTable
from limnotrend.sources.outputs import Output
from tests.support.compare import assert_same_rows
from tests.support.deliveries import write_tables
from tests.support.results import Results
from tests.test_scale import get_max_partition_fraction, get_query_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session without automatic broadcast joins, and with AQE disabled so that plans are final."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_station_history(station, station_id, per_year=2):
    return [
        {
            "sample_id": year * 1000 + sample_no,
            "source_file": "NMÖ_a",
            "station": station,
            "station_id": station_id,
            "sample_date": datetime.date(year, 7, 1 + sample_no // 10),
            "sample_year": year,
            "sample_month": 7,
            "max_depth": float(sample_no % 5),
            "tot_p": f"{'<' * (sample_no % 2)}{year - 1990}",
            "alk_acid": "-0,0",
        }
        for year in range(2005, 2017)
        for sample_no in range(per_year)
    ]


def write_history_tables(folder, rows):
    rule_specs = [
        ("lake_id", "A", "B"),
        ("lake_id", "B", "A"),
        ("water_body", "A", "W"),
        ("lake_name", "Hot", "Warm"),
    ]
    rules = [
        {"rule_no": rule_no, "rule_set": rule_set, "old_value": old, "new_value": new}
        for rule_no, (rule_set, old, new) in enumerate(rule_specs)
    ]
    chemistry = (
        rows
        + rows[::3]
        + [row | {"source_file": "NMÖ_b", "alk_acid": "0"} for row in rows[::2]]
    )
    plankton = [row | {"biovolume": "2", "cyanobacteria": "1"} for row in rows[::4]]
    tables = {
        "lake_chemistry": chemistry,
        "river_chemistry": chemistry,
        "corrections": rules,
        "delivery_files": [],
    }
    return write_tables(
        folder, tables | {"plankton_indices": plankton, "plankton_taxa": plankton[::2]}
    )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    rows = (
        make_station_history("One", "A")
        + make_station_history(None, "B")
        + make_station_history("B", None)
        + make_station_history(None, None)
    )
    return write_history_tables(tmp_path_factory.mktemp("even"), rows)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rows = (
        make_station_history("Hot", "A", per_year=150)
        + make_station_history(None, "B")
        + make_station_history("B", None)
    )
    return write_history_tables(tmp_path_factory.mktemp("skewed"), rows)


def count_shuffles(df):
    return len(re.findall(r"\bExchange hashpartitioning", get_query_plan(df)))


def test_lake_sheets_are_merged_and_corrected_in_one_shuffle(large, skewed_dir, capsys):
    samples_df = lake_sheets.get_samples(Run(large, skewed_dir), stored=False)
    samples_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning", capsys.readouterr().out
    )
    assert (
        sum(
            "chemistry#" in columns or "tot_p#" in columns for columns in shuffle_inputs
        )
        == 1
    )
    assert get_max_partition_fraction(samples_df) < 0.5
    actual = copies.repeat_rows(samples_df).toArrow()
    assert_same_rows(actual, Results(large, skewed_dir, {}).sql("lake_samples"))
    assert set(map(str, actual["alk_acid"].to_pylist())) == {"0.0"}


@pytest.fixture(scope="module")
def stored_dir(large, even_dir, tmp_path_factory):
    """Return an output directory with the lake samples already materialised."""
    output_dir = str(tmp_path_factory.mktemp("stored"))
    lake_sheets.lake_samples(large, even_dir, output_dir)
    return output_dir


@pytest.fixture
def after_samples(large, even_dir, stored_dir, tmp_path, monkeypatch):
    """Return a function that counts shuffles in a job's result and table writes, given materialised lake samples."""
    output_dir = str(shutil.copytree(stored_dir, tmp_path / "out"))
    original_write = Output.write_table
    counts = []

    def count_and_write(output, df, *args):
        if output.folder.startswith(output_dir):
            counts.append(count_shuffles(df))
        return original_write(output, df, *args)

    monkeypatch.setattr(Output, "write_table", count_and_write)
    return lambda job_name: count_shuffles(
        get_all_jobs()[job_name](large, even_dir, output_dir)
    ) + sum(counts)


def test_lake_trends_use_one_shuffle_from_samples(after_samples):
    assert after_samples("lake_chemistry_trends") == 1


def test_river_trend_tests_use_one_shuffle_from_sheet(large, even_dir, skewed_dir):
    assert count_shuffles(themes.RIVER_CHEMISTRY.tests(Run(large, even_dir))) == 1
    expected = Results(large, skewed_dir, {}).sql("river_chemistry_tests")
    assert_same_rows(themes.RIVER_CHEMISTRY.tests(Run(large, skewed_dir)), expected)


def test_union_distinct_partitions_by_station_and_spreads_hot_keys(large):
    station_expr = "CASE id % 4 WHEN 0 THEN string(id % 100) WHEN 1 THEN NULL ELSE 'hot' END AS water_id"
    df = large.range(8000).selectExpr(station_expr, "id / 10 AS value")
    merged_df = copies.union_distinct(
        [df, df.withColumn("value", F.col("value") + 1e-12)], "water_id"
    )
    assert re.search(
        r"hashpartitioning\(water_id#\d+, \d+\)", get_query_plan(merged_df)
    )
    assert get_max_partition_fraction(merged_df) < 0.25
    assert_same_rows(merged_df, df)


def test_periods_are_joined_to_samples_before_unpivoting(large):
    rows = [
        (site, year, 1.0, 2.0 if year % 4 == 0 else None)
        for site in ("a", None)
        for year in range(2000, 2009)
    ]
    rows += [
        rows[0],
        ("a", None, 3.0, None),
        ("a", 2020, float("inf"), None),
        ("b", 2000, None, None),
    ]
    wide_df = large.createDataFrame(rows, "site string, year int, x double, y double")
    result_df = periods.assign_periods(
        wide_df, ["site"], "year", min_length=2, variables=["x", "y"]
    )
    assert not re.search("Exchange .*variable", get_query_plan(result_df))
    long_df = to_long(wide_df, ["site", "year"], ["x", "y"])
    assert_same_rows(
        result_df,
        periods.assign_periods(long_df, ["site", "variable"], "year", min_length=2),
    )


def test_counting_trend_tests_by_variable_adds_one_shuffle(large, even_dir, stored_dir):
    for theme in (themes.LAKE_CHEMISTRY, themes.RIVER_CHEMISTRY):
        assert (
            count_shuffles(
                theme.tests_of(Run(large, even_dir, stored_dir))
                .groupBy("variable")
                .count()
            )
            == 2
        )


def test_monthly_means_do_not_shuffle_unpivoted_measurements(
    large, even_dir, skewed_dir, tmp_path, monkeypatch
):
    original_upsert, plans = KeyedTable.upsert, []

    def capture_plan_and_upsert(table, changes, batch_no):
        if table.folder.startswith(str(tmp_path)):
            plans.append(get_query_plan(changes))
        original_upsert(table, changes, batch_no)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    streaming_job = get_all_jobs()["stream_monthly_means"]
    streaming_job(large, even_dir, str(tmp_path))
    assert plans and not re.search("Exchange .*measure", "".join(plans))
    assert_same_rows(
        streaming_job(large, skewed_dir),
        Results(large, skewed_dir, {}).sql("current_river_means"),
    )


def test_linear_trends_use_one_shuffle_from_samples(after_samples):
    assert after_samples("linear_trend") == 1


def test_annual_values_use_one_shuffle_from_samples(after_samples):
    assert after_samples("lake_chemistry_annual") == 1


def test_annual_values_match_reference_on_skewed_data(large, skewed_dir):
    annual_df = get_all_jobs()["lake_chemistry_annual"](large, skewed_dir)
    assert_same_rows(
        annual_df, Results(large, skewed_dir, {}).sql("lake_chemistry_annual")
    )


def test_observations_are_selected_without_join(large, even_dir, stored_dir):
    observations_df = get_all_jobs()["lake_observations"](large, even_dir, stored_dir)
    assert "Join" not in get_query_plan(observations_df)
    assert_same_rows(
        observations_df, Results(large, even_dir, {}).sql("lake_observations")
    )


def test_wide_table_uses_one_shuffle_from_samples(after_samples):
    assert after_samples("lake_chemistry_wide") == 1


def test_lake_trend_tests_use_one_shuffle_from_samples(after_samples):
    assert after_samples("lake_chemistry_tests") == 1


def test_ranking_steepest_trends_adds_one_shuffle(after_samples):
    assert after_samples("steepest_lake_trends") == 2


def test_limit_substitution_uses_fixed_partition_count_to_prevent_coalescing(
    large, even_dir, skewed_dir
):
    censored_df = laboratory.highest_limit_substitution(large, even_dir)
    assert count_shuffles(censored_df) == 1 and re.search(
        "hashpartitioning.*REPARTITION_BY_NUM", get_query_plan(censored_df)
    )
    expected = Results(large, skewed_dir, {}).sql("highest_limit_substitution")
    assert_same_rows(laboratory.highest_limit_substitution(large, skewed_dir), expected)


def test_river_trends_use_one_shuffle_from_sheet(large, even_dir):
    assert count_shuffles(themes.RIVER_CHEMISTRY.trends(Run(large, even_dir))) == 1
