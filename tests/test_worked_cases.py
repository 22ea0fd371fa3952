"""Test jobs on small synthetic datasets against manually calculated results."""

import math
from datetime import date

import pytest

from limnotrend.plans import audits, fish, laboratory, lake_chemistry, loads, provenance
from limnotrend.plans.method import Method
from tests.support.compare import to_sorted_tuples
from tests.support.deliveries import write_tables

COORDINATES = {"north": 1.0, "east": 2.0}
YEARS = range(2006, 2016)
INLAND = "Sjöar och Vattendrag"
MOUTHS = "Flodmynningar"


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_tables(tmp_path, rows_by_table)


def rows(columns, *values):
    """Build row dicts with the given columns and sequential line and rule numbers."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    return [
        {"line_no": number, "rule_no": number} | row
        for number, row in enumerate(records, start=1)
    ]


def make_rules(*values):
    return rows("rule_set old_value new_value", *values)


def make_sample(station, year, month=6, **results):
    date_fields = {
        "sample_date": date(year, month, 1),
        "sample_year": year,
        "sample_month": month,
    }
    return (
        {
            "sample_id": year,
            "source_file": "a.xlsx",
            "station": station,
            "max_depth": 0.5,
        }
        | COORDINATES
        | date_fields
        | results
    )


def make_survey(station, year, **results):
    return {
        "station": station,
        "station_id": station.lower(),
        "survey_year": year,
        **COORDINATES,
        **results,
    }


def test_sample_validation_counts_each_failure_type(spark, tables):
    overrides = [
        {},
        {"north": math.nan, "sample_date": None},
        {"sample_month": 0},
        {"sample_year": 1999},
    ]
    overrides += [{"max_depth": None, "min_depth": 1.0}, {"min_depth": 1.0}]
    report_df = audits.validate_samples(
        spark,
        tables(
            river_chemistry=[
                make_sample("A", 2000) | override for override in overrides
            ]
        ),
    )
    assert to_sorted_tuples(report_df) == [
        ("river_chemistry", "a.xlsx", 6, 1, 1, 1, 1, 1, 1, 5)
    ]


def test_correction_rules_are_audited_per_rule_set(spark, tables):
    id_rules = [("lake_id", old, new) for old, new in ("ab", "ba", "ac", "dc")] + [
        ("lake_fish_id", "c", "a")
    ]
    samples = [make_sample("A", 2000, station_id="a")]
    input_dir = tables(
        corrections=make_rules(*id_rules, ("lake_name", "c", "e")),
        lake_chemistry=samples * 2,
        plankton_taxa=samples,
    )
    assert to_sorted_tuples(
        audits.correction_rule_audit(spark, input_dir).drop(
            "rule_set", "old_value", "new_value"
        )
    ) == [
        (1, 3, False, True, True, False),
        (2, 0, False, True, True, False),
        (3, 3, True, False, False, True),
        (4, 0, False, False, False, True),
        (5, 0, False, False, False, False),
    ]


def test_reports_censoring_and_substitutes_highest_detection_limit(spark, tables):
    values_by_year = {
        2000: ["<4", "<4,0", "<2", "7", "[3]", "saknas", None],
        2001: ["3", "4"],
    }
    input_dir = tables(
        lake_chemistry=[
            make_sample("A", year, tot_p=value)
            for year in values_by_year
            for value in values_by_year[year]
        ]
    )
    assert to_sorted_tuples(laboratory.censoring_report(spark, input_dir)) == [
        ("tot_p", 2000, 0, 6, 1, 3, 1, 1, 2, 2.0, 4.0),
        ("tot_p", 2001, 0, 2, 2, 0, 0, 0, 0, None, None),
    ]
    substituted_df = laboratory.highest_limit_substitution(spark, input_dir).drop(
        "station", "north", "east", "measure"
    )
    assert to_sorted_tuples(substituted_df) == [
        (2000, 4.0, 4, 3, 3.0, 3.25),
        (2001, 4.0, 2, 1, 3.5, 3.0),
    ]


def test_nitrogen_methods_are_compared_where_both_are_positive(spark, tables):
    results = [
        ("100", "40", "10", "100"),
        ("300", "40", None, "100"),
        ("0", "40", "10", "100"),
    ]
    samples = [
        make_sample("A", 1990) | row
        for row in rows("tot_n_tnb kjeldahl_n no2_no3_n tot_n_ps", *results)
    ]
    assert to_sorted_tuples(
        laboratory.nitrogen_method_overlap(spark, tables(river_chemistry=samples))
    ) == [
        ("river", "kjeldahl", 1990, 1, 50.0, 100.0, 2.0),
        ("river", "persulphate", 1990, 2, 100.0, 200.0, 2.0),
    ]


def test_fish_series_are_profiled_and_respect_method_settings(spark, tables):
    years_by_station = {"A": [1990, *YEARS], "B": YEARS[1:], "C": range(2000, 2010)}
    surveys = [
        make_survey(station, year, npue_total=float(year))
        for station, years in years_by_station.items()
        for year in years
    ]
    input_dir = tables(
        lake_fish=surveys + [make_survey("D", year, npue_total=5e-13) for year in YEARS]
    )
    variance = pytest.approx(55 / 6)
    assert to_sorted_tuples(
        fish.series_profile(spark, input_dir).drop("north", "east", "variable")
    ) == [
        ("A", 11, 10, 2015, variance, "smooth", 8),
        ("B", 9, 0, None, None, "too_short", None),
        ("C", 10, 10, 2009, variance, "inactive", None),
        ("D", 10, 10, 2015, 0.0, "constant", None),
    ]
    annual_df = fish.lake_fish_annual(
        spark, input_dir, Method(max_step=16, min_period_years=9, active_from=2009)
    )
    assert to_sorted_tuples(annual_df.groupBy("station").count()) == [
        ("A", 11),
        ("B", 9),
        ("C", 10),
        ("D", 10),
    ]
    assert annual_df.filter("station = 'D'").first().value == 5e-13


def test_repeated_year_check_distinguishes_duplicates_from_conflicts(spark, tables):
    year_densities = [
        (2000, None),
        (2000, math.nan),
        (2001, 0.0),
        (2001, None),
        (2002, 1.0),
        (None, 1.0),
        (None, 1.0),
    ]
    surveys = [
        make_survey("A", 0) | row
        for row in rows("survey_year trout_density", *year_densities)
    ]
    assert to_sorted_tuples(
        fish.repeated_year_check(spark, tables(river_fish=surveys))
    ) == [
        ("river_fish", "A", 1.0, 2.0, 2000, 2, 1, 1),
        ("river_fish", "A", 1.0, 2.0, 2001, 2, 2, 3),
    ]


def test_fits_linear_trends_and_ranks_steepest_slopes(spark, tables):
    slopes = {"A": 1, "B": 3, "C": 3, "D": -2, "E": 0}
    samples = [
        make_sample(station, year, toc=str(50 + slope * (year - 2006)))
        for station, slope in slopes.items()
        for year in YEARS
    ]
    input_dir = tables(
        lake_chemistry=samples
        + [make_sample("F", year, toc="55" if year == 2015 else "0") for year in YEARS]
    )
    trends_df = lake_chemistry.linear_trend(
        spark, input_dir, f"{input_dir}/out"
    ).filter("year = 2015")
    expected = [
        ("A", 1, 59),
        ("B", 3, 77),
        ("C", 3, 77),
        ("D", -2, 32),
        ("E", 0, 50),
        ("F", 3, 19),
    ]
    assert (
        to_sorted_tuples(
            trends_df.selectExpr("station", "round(slope, 8)", "round(trend, 8)")
        )
        == expected
    )
    steepest_df = lake_chemistry.steepest_lake_trends(
        spark, input_dir, f"{input_dir}/out", count=2
    )
    assert to_sorted_tuples(steepest_df.select("direction", "place", "station")) == [
        (-1, 1, "D"),
        (1, 1, "B"),
        (1, 2, "C"),
    ]


def test_sea_area_totals_count_duplicate_station_years_once(spark, tables):
    station_loads = rows(
        "station tot_p_ton",
        ("A", 2.0),
        ("A", 4.0),
        ("B", -1.0),
        (None, 50.0),
        ("Dropped", 70.0),
    )
    load_rows = [{"sea_area": "Bay", "load_year": 2000} | row for row in station_loads]
    input_dir = tables(
        river_loads=load_rows, corrections=make_rules(("mouth_drop", "Dropped", None))
    )
    assert to_sorted_tuples(loads.sea_area_load_totals(spark, input_dir)) == [
        ("Bay", "tot_p_ton", 2000, 2, 2.0, 0, None)
    ]


def test_observations_are_mapped_to_periods(spark, tables):
    samples = [
        make_sample("A", year, month, si="[2]")
        for year, month in [(2000, 5), (2000, 6), (2003, 12), (2007, 6)]
    ]
    input_dir = tables(lake_chemistry=samples, river_chemistry=samples)
    method = Method(keep_doubtful=True, min_period_years=2, silicon_factor=10)
    periods_df = provenance.observation_periods(spark, input_dir, method=method)
    assert to_sorted_tuples(
        periods_df.select(
            "theme", "year", "value", "period", "n_year_period", "kept_period"
        )
    ) == [
        *[("lake_chemistry", 2000, 20.0, 1, 1, None)] * 2,
        ("lake_chemistry", 2004, 20.0, 2, 2, 1),
        ("lake_chemistry", 2007, 20.0, 2, 2, 1),
        *[("river_chemistry", 2000, 20.0, 1, 2, 1)] * 2,
        ("river_chemistry", 2003, 20.0, 1, 2, 1),
        ("river_chemistry", 2007, 20.0, 2, 1, None),
    ]
