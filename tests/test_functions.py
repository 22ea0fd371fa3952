"""Unit tests for column expressions, using hand-picked inputs."""

import datetime
import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from limnotrend.functions import dates, measurements, numeric, significance, text


@pytest.fixture
def evaluate(spark):
    def _evaluate(function, types, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return _evaluate


@pytest.fixture
def check(evaluate):
    def _check(function, types, cases):
        assert dict(zip(cases, evaluate(function, types, cases), strict=True)) == cases

    return _check


# Each case is (raw text, state, parsed value, parsed value when doubtful results are kept).
CELL_PARSING_CASES = [
    ("1,5", "measured", 1.5, 1.5),
    ("1.5", "measured", 1.5, 1.5),
    ("-0,02", "measured", -0.02, -0.02),
    (">5", "measured", 5.0, 5.0),
    ("ca 3", "measured", 3.0, 3.0),
    ("1e3", "measured", 1.0, 1.0),
    ("1,5,7", "measured", 1.5, 1.5),
    (".5", "measured", 5.0, 5.0),
    (" < 0,5 ", "below_limit", 0.25, 0.25),
    ("[1,2]", "doubtful", None, 1.2),
    (" [ 3 ] ", "doubtful", None, 3.0),
    ("[<0,5]", "doubtful", None, None),
    ("[]", "doubtful", None, None),
    ("<LOQ", "unreadable", None, None),
    ("٣", "unreadable", None, None),
    ("", "unreadable", None, None),
    (None, None, None, None),
]


def test_parses_measurement_cells(check):
    check(
        measurements.cell_state,
        "string",
        {case[0]: case[1] for case in CELL_PARSING_CASES},
    )
    check(
        measurements.cell_value,
        "string",
        {case[0]: case[2] for case in CELL_PARSING_CASES},
    )
    check(
        lambda cell: measurements.cell_value(cell, True),
        "string",
        {case[0]: case[3] for case in CELL_PARSING_CASES},
    )
    check(
        measurements.detection_limit,
        "string",
        {"<0,5": 0.5, "0,5": None, "[<0,5]": None, "<LOQ": None},
    )


def test_regional_flag_requires_exact_file_prefix(check):
    nfd_name = "RMO\N{COMBINING DIAERESIS}_a.xlsx"
    cases = {
        "RMÖ_a.xlsx": 1,
        "SRK_a_b.xlsx": 1,
        "NMÖ_a.xlsx": 0,
        "SRK.xlsx": 0,
        "SRK": 0,
        "srk_a": 0,
        nfd_name: 0,
    }
    check(measurements.regional_flag, "string", cases)
    check(measurements.file_prefix, "string", {"SRK_a_b.xlsx": "SRK", "SRK.xlsx": None})


def test_parses_and_formats_typed_values(check):
    check(
        text.parse_whole_number,
        "string",
        {"2019": 2019, "2019.5": None, "9" * 12: None, "12\n": None},
    )
    check(
        text.parse_decimal_point,
        "string",
        {"1.5": 1.5, "1e-04": 0.0001, "1,5": None, "NaN": None, "1d": None},
    )
    check(
        text.parse_decimal_comma,
        "string",
        {"-1,5": -1.5, "2": 2.0, "1.5": None, "1,": None},
    )
    date_cases = {
        "2020-02-29": datetime.date(2020, 2, 29),
        "2019-02-29": None,
        "2020-2-9": None,
        "0000-01-01": None,
    }
    check(text.parse_iso_date, "string", date_cases)
    format_cases = {
        1e-4: "0.0001",
        7.0: "7",
        -0.0: "0",
        -1.25: "-1.25",
        6e10: "60000000000",
        None: None,
    }
    check(text.format_plain_decimal, "double", format_cases)


def test_december_belongs_to_the_next_winter(check):
    check(
        dates.season,
        "int",
        dict(zip(range(1, 13), [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1], strict=True)),
    )
    check(
        dates.season_year,
        "int int",
        {(2010, 11): 2010, (2010, 12): 2011, (2010, None): None, (2**31 - 1, 12): None},
    )


def test_nulls_values_before_method_start_month(check):
    cases = {
        (2009, 9): None,
        (2009, 10): 5,
        (2010, 1): 5,
        (2010, None): None,
        (2**31 - 1, 1): 5,
    }
    check(
        lambda year, month: dates.null_before(F.lit(5), year, month, (2009, 10)),
        "int int",
        cases,
    )


def test_splits_periods_at_gaps_of_four_or_more_years(evaluate):
    rng = random.Random(1)
    year_lists = [
        [],
        [5],
        [-(2**31), 2**31 - 1],
        *(rng.choices(range(60), k=size) for size in range(2, 60)),
    ]
    for years, periods in zip(
        year_lists, evaluate(dates.split_periods, "array<int>", year_lists), strict=True
    ):
        assert [year for period in periods for year in period] == sorted(set(years))
        assert all(
            later - earlier <= 3
            for period in periods
            for earlier, later in pairwise(period)
        )
        assert all(later[0] - earlier[-1] >= 4 for earlier, later in pairwise(periods))


def test_uses_decimal_half_even_rounding(check):
    decimal_cases = {
        0.00125: 0.0012,
        0.00135: 0.0014,
        0.00125 + 1e-15: 0.0012,
        0.00125001: 0.0013,
        -0.00125: -0.0012,
    }
    check(numeric.round_decimals, "double", {**decimal_cases, 1e300: 1e300, None: None})
    sig_fig_cases = {
        0.000123456: 0.0001235,
        123456.0: 123500.0,
        12.345: 12.34,
        -12.355: -12.36,
        999.95: 1000.0,
    }
    check(
        numeric.round_significant,
        "double",
        {**sig_fig_cases, 0.0: 0.0, 1e-12: 0.0, 0.001: 0.001, None: None},
    )


def test_handles_null_zero_and_non_finite_values(evaluate):
    assert evaluate(
        numeric.finite_or_null, "double", [math.nan, math.inf, -math.inf, -1e308]
    ) == [None, None, None, -1e308]
    assert evaluate(numeric.zero_to_null, "double", [0.0, -0.0, 2.0]) == [
        None,
        None,
        2.0,
    ]
    assert evaluate(
        numeric.flush_to_zero, "double", [0.1 + 0.2 - 0.3, 1e-11, None]
    ) == [0.0, 1e-11, None]
    assert evaluate(
        numeric.array_sum, "array<double>", [[1.0, 2.5], [1.0, None], []]
    ) == [3.5, None, 0.0]


def test_erfc_is_accurate_in_extreme_tail(evaluate):
    xs = [0.0, 1e-3, 6.28, 6.29, 40.0, 1e4, *(step / 8 for step in range(1, 200))]
    assert evaluate(significance.erfc, "double", xs) == pytest.approx(
        list(map(math.erfc, xs)), rel=1e-12, abs=0
    )


def test_kendall_p_values(evaluate):
    cases = [(45, 125.0), (-35, 123.0), (1, 8.0), (0, 0.0), (0, None), (None, None)]
    expected = [8.303070e-05, 2.171780e-03, 1.0, 1.0, None, None]
    assert evaluate(
        significance.kendall_p_value, "long double", cases
    ) == pytest.approx(expected)


def test_significance_stars_and_trend_direction_at_thresholds(check):
    star_cases = {
        0.0: "****",
        0.0001: "****",
        0.001: "***",
        0.01: "**",
        0.05: "*",
        0.0501: "ns",
        1.0: "ns",
        None: None,
    }
    check(significance.significance_stars, "double", star_cases)
    direction_cases = {
        (0.01, 2.0): 1,
        (0.01, -2.0): -1,
        (0.2, 2.0): 0,
        (0.05, 2.0): None,
        (0.01, 0.0): None,
    }
    check(significance.trend_direction, "double double", direction_cases)
