"""Check the trend statistics against worked examples and brute-force pairwise implementations."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limnotrend.kernels import slopes
from limnotrend.operators import kendall
from limnotrend.operators.regional import pooled_slope, regional_kendall
from limnotrend.operators.series import nest_series
from tests.support import plain_kendall
from tests.support.compare import assert_same_rows

A = [4, 6, 5, 5, 8, 7, 9, 9, 12, 10]
B = [7, 8, 6, 9, 9, 11, 10, 13, 12, 14]

VALUE_STRATEGY = st.sampled_from([0.0, 0.3, 0.1 + 0.2, -2.5, 7.0]) | st.integers(
    -(10**6), 10**6
).map(lambda n: n / 1000)
BLOCKS_STRATEGY = st.lists(
    st.dictionaries(st.integers(1990, 2010), VALUE_STRATEGY, min_size=4),
    min_size=1,
    max_size=4,
)


def to_kernel_blocks(blocks):
    points = [
        (year, value, label)
        for label, block in enumerate(blocks)
        for year, value in block.items()
    ]
    return slopes.Blocks.by_label(*np.array(points, float).T)


def make_monthly_series_df(spark, series):
    rows = [
        (name, year, month, float(value))
        for name, blocks in series.items()
        for month, block in enumerate(blocks)
        for year, value in block.items()
    ]
    df = spark.createDataFrame(rows, "name string, year int, month int, value double")
    return nest_series(df, ["name"], ["year", "month", "value"])


@settings(deadline=None, database=None)
@given(BLOCKS_STRATEGY, st.sampled_from([7, slopes.CHUNK_SLOPES]))
def test_scores_match_reference_for_any_chunk_size(blocks, chunk_size):
    expected = plain_kendall.compute_mann_kendall(blocks)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slopes, "CHUNK_SLOPES", chunk_size)
        kernel_blocks = to_kernel_blocks(blocks)
        statistic, lower, upper = slopes.pooled_score([kernel_blocks])
        assert kernel_blocks.dependent_variance() == pytest.approx(
            plain_kendall.compute_variance_with_covariance(blocks)
        )
        first_block = to_kernel_blocks(blocks[:1])
        assert tuple(slopes.separate_scores(first_block)[:, 0]) == slopes.pooled_score(
            [first_block]
        )
    assert (statistic, (lower + upper) / 2) == (
        expected["statistic"],
        expected["slope"],
    )
    assert kernel_blocks.variances().sum() == pytest.approx(expected["variance"])


def test_mann_kendall_worked_examples_and_invalid_series(spark):
    series = {
        "line": range(1, 11),
        "a": A,
        "negated": [-x for x in A],
        None: [3] * 10,
        "three": [1, 2, 3],
    }
    rows = [
        (name, 2000 + i, float(value))
        for name in series
        for i, value in enumerate(series[name])
    ]
    rows += [("repeat", year, 1.0) for year in (1, 2, 3, 4, 4)] + [("nothing", 1, None)]
    rows += [
        ("a", 2003, None),
        ("a", 2010, math.nan),
        ("a", 2011, math.inf),
        ("a", None, 1.0),
    ]
    result_df = kendall.mann_kendall(
        spark.createDataFrame(rows, "name string, year int, value double"), ["name"]
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        "line": pytest.approx((10, "ok", 45, 125, 8.303070e-05, 1, 1, "****")),
        "a": pytest.approx((10, "ok", 35, 123, 2.171780e-03, 5 / 7, 7 / 9, "**")),
        "negated": pytest.approx(
            (10, "ok", -35, 123, 2.171780e-03, -5 / 7, -7 / 9, "**")
        ),
        None: (10, "ok", 0, 0, 1, 0, 0, "ns"),
        "three": (3, "too_short", *[None] * 6),
        "nothing": (0, "too_short", *[None] * 6),
        "repeat": (5, "repeated_year", *[None] * 6),
    }


def test_mann_kendall_uses_all_points_of_long_series(spark):
    values = np.random.default_rng(4).normal(size=3500).round(2)
    df = spark.createDataFrame(
        [("daily", *point) for point in enumerate(values.tolist())],
        ["name", "day", "x"],
    )
    earlier, later = np.triu_indices(len(values), 1)
    pair_slopes = (values[later] - values[earlier]) / (later - earlier)
    result = kendall.mann_kendall(df, ["name"], "day", "x").first()
    assert (result.n, result.statistic, result.slope) == (
        3500,
        np.sign(pair_slopes).sum(),
        np.median(pair_slopes),
    )


def test_seasonal_kendall_worked_example_and_covariance_correction_thresholds(spark):
    a = dict(enumerate(A))
    b = dict(enumerate(B))
    short = {20: 1, 21: 2, 22: 3}
    series = {
        "both": [a, b, short],
        "one": [a],
        "nine": [dict(enumerate(A[:9]))] * 2 + [short],
        "none": [short],
    }
    seasonal_df = kendall.seasonal_kendall(make_monthly_series_df(spark, series))
    actual = {row[0]: row[1:] for row in seasonal_df.collect()}
    assert actual["both"] == pytest.approx(
        (2, 71, 247, 453, 8.428772e-06, 1.005844e-03, 0.75, 71 / 90)
    )
    assert actual["one"] == pytest.approx(
        (1, 35, 123, None, 2.171780e-03, None, 5 / 7, 7 / 9)
    )
    assert actual["none"] == (0, *[None] * 7)
    published = {
        row[0]: row[1:]
        for row in kendall.round_for_publication(
            kendall.select_corrected_p_value(seasonal_df)
        ).collect()
    }
    assert published["both"] == (True, 71, 0.001, 0.75, 0.7889, "**")
    assert published["nine"][0] is False


@pytest.mark.parametrize("shard_pairs", [600, 1_000_000])
def test_regional_slopes_are_exact_for_any_shard_count(spark, shard_pairs):
    rng = random.Random(5)

    def make_station_blocks(n_stations, value_fn):
        years_by_station = [
            rng.sample(range(1970, 2020), rng.randint(4, 40)) for _ in range(n_stations)
        ]
        return [{year: value_fn(year) for year in years} for years in years_by_station]

    regions = {
        "hot": make_station_blocks(150, lambda year: rng.gauss(0.01 * year, 1)),
        "tied": make_station_blocks(30, lambda _: float(rng.randrange(3))),
        "wild": make_station_blocks(30, lambda _: rng.lognormvariate(0, 8)),
        "two camps": [
            {year: slope * year for year in range(30)} for slope in [1.0, 2.0] * 5
        ],
        None: make_station_blocks(1, lambda _: rng.random()),
    }
    rows = [
        (name, i, *point)
        for name in regions
        for i, block in enumerate(regions[name])
        for point in block.items()
    ]
    rows += [
        (name, -1, year, 1.0)
        for name in ("hot", "unusable")
        for year in (1, 2, 3, 4, 4)
    ] + [("hot", -2, 1, 1.0)]
    df = spark.createDataFrame(
        rows, "region string, station int, year int, value double"
    )

    expected = [
        {
            "region": name,
            "n_blocks": len(blocks),
            "n_skipped": 2 * (name == "hot"),
            **plain_kendall.compute_mann_kendall(blocks),
        }
        for name, blocks in regions.items()
    ]
    expected.append(
        dict.fromkeys(expected[0])
        | {"region": "unusable", "n_blocks": 0, "n_skipped": 1}
    )
    result_df = regional_kendall(df, ["region"], ["station"], shard_pairs=shard_pairs)
    assert_same_rows(result_df, expected, ignore=("variance", "stars"))


def assert_median_slope(slope, pair_slopes):
    assert slope == pytest.approx(np.median(pair_slopes), abs=1e-9)


def test_pooled_slope_is_exact_for_short_and_long_series(spark):
    rng = random.Random(6)
    series = {"tiny": [{1: 1.0, 2: 5.0, 4: 2.0, 8: 3.5}], "unusable": [{1: 1.0}]}
    series["long"] = [{year: rng.random() for year in range(50)} for _ in range(12)]
    estimates = pooled_slope(
        make_monthly_series_df(spark, series), ["name"], shard_pairs=3000
    ).collect()
    assert {row[:3] for row in estimates} == {("tiny", 1, 6), ("long", 12, 14_700)}
    for row in estimates:
        assert_median_slope(row.slope, plain_kendall.slopes(series[row.name]))


@pytest.mark.parametrize("job", ["approx_regional_sen_slope"])
def test_nationwide_slope_is_median_of_pairwise_slopes(results, job):
    pairs = results.sql("river_pair_slopes").flatten().to_pandas()
    estimates = results.frame(job).set_index("variable")
    assert set(estimates.index) == set(pairs.variable)
    for variable, group in pairs.groupby("variable"):
        assert estimates.n_pairs[variable] == len(group)
        assert estimates.n_blocks[variable] == len(
            group.drop(columns="pair_slope").drop_duplicates()
        )
        assert_median_slope(estimates.slope[variable], group.pair_slope)
