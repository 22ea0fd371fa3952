"""Tests for the physical plan properties that let jobs scale to large and skewed tables."""

import contextlib
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from limnotrend.operators import depths, joins, kendall, rules, smoothing
from limnotrend.operators.copies import repeat_rows
from limnotrend.operators.series import mean_series
from limnotrend.operators.sheets import merge_compatible_rows
from limnotrend.plans import lake_chemistry, lake_sheets, loads
from limnotrend.sources.schemas import LAKE_SHEETS
from limnotrend.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.deliveries import write_tables
from tests.support.results import Results

ROWS = 300_000
SKEWED_SITE = {
    "station": "Hot",
    "station_id": None,
    "north": 1.0,
    "east": None,
    "sample_date": None,
    "max_depth": 0.5,
}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = (
        df.select(F.spark_partition_id())
        .toArrow()[0]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and AQE, including its skew handling, disabled."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def hot(large):
    """Return a skewed DataFrame in which one station has a third of the rows."""
    return large.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS station",
        "int(id DIV 3 % 50) AS year",
        "1 + rand(1) AS value",
    )


def lake_samples(table_reader):
    return lake_sheets.join_sheets(*map(table_reader, LAKE_SHEETS))


def build_monitored_years(table_reader):
    return loads.monitored_years(
        table_reader("river_loads"), table_reader("corrections")
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: joins.with_group_aggregates(
            df, ["station"], F.avg("value").alias("mean")
        ),
        lambda df: depths.mark_layers(
            df.withColumn("max_depth", F.lit(1.0) + F.col("year") % 2), ["station"]
        ),
        lambda df: rules.rewrite_column(
            df,
            df.selectExpr(
                "year AS rule_no",
                "'names' AS rule_set",
                "station AS old_value",
                "'new' AS new_value",
            ),
            "station",
            "names",
        ),
    ],
    ids=["group values", "layers", "rules"],
)
def test_joins_spread_hot_key_across_partitions(hot, operator):
    table = operator(hot).withColumn("task", F.spark_partition_id()).toArrow()
    assert len(table) == ROWS
    assert max(table["task"].value_counts().field("counts").to_pylist()) < ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(large, hot, how):
    df = hot.withColumn(
        "north", F.expr("CASE year % 3 WHEN 0 THEN NULL WHEN 1 THEN -0D ELSE 1D END")
    )
    lookup_rows = [
        ("hot", None, 1),
        ("hot", 0.0, 2),
        ("hot", 0.0, 3),
        ("17", 1.0, 4),
        ("unused", 1.0, 5),
    ]
    lookup_df = large.createDataFrame(lookup_rows, "name string, y float, entry int")
    join_keys = {"station": "name", "north": "y"}
    salted_df = joins.skew_lookup_join(df, lookup_df, join_keys, how)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(salted_df, joins.join_on(df, lookup_df, join_keys, how))


def test_small_table_is_broadcast_without_hot_key_detection(spark):
    df = spark.range(10**15)
    assert "BroadcastHashJoin" in get_query_plan(
        joins.skew_lookup_join(df, spark.range(3), ["id"])
    )


def test_hot_key_is_aggregated_by_year_before_nesting(hot):
    series_df = mean_series(hot, ["station"], ["year"], ["value"])
    assert series_df.select(F.max(F.size("points"))).first()[0] == 50
    assert kendall.mann_kendall(hot, ["station"]).filter("station = 'hot'").first()[
        1:3
    ] == (ROWS // 3, "repeated_year")
    trend_df = smoothing.gamma_trend(hot.filter("station = 'hot'"), ["station"])
    assert trend_df.groupBy("fit_status").agg(F.count("*"), F.sum("n")).collect() == [
        ("ok", 50, ROWS // 3)
    ]


def test_full_join_spreads_key_skewed_on_both_sides(large):
    left_df = large.range(2400).selectExpr(
        "if(id < 300, NULL, if(id < 400, string(id), 'only left')) AS key", "id"
    )
    right_df = large.range(300).selectExpr(
        "if(id < 200, NULL, string(id + 150)) AS key", "1 AS copy"
    )
    joined_df = joins.skew_full_join(left_df, right_df, ["key"])
    assert get_max_partition_fraction(joined_df) < 0.2
    assert_same_rows(joined_df, joins.join_on(left_df, right_df, ["key"], "full"))


def test_hot_keys_differing_only_in_null_position_do_not_match(large):
    left_df = large.range(50).selectExpr(
        "struct(1 AS low, int(NULL) AS high) AS key", "id"
    )
    right_df = large.range(50).selectExpr(
        "struct(int(NULL) AS low, 1 AS high) AS key", "id AS other"
    )
    assert joins.skew_full_join(left_df, right_df, ["key"]).count() == 100


def test_sample_with_many_depths_is_joined_correctly_across_partitions(large, tmp_path):
    def make_depth_profile(sample_id, max_depths, **measurements):
        return [
            {
                "sample_id": sample_id,
                "source_file": "a",
                "max_depth": float(depth),
                **measurements,
            }
            for depth in max_depths
        ]

    sheets = {
        "lake_chemistry": make_depth_profile(1, range(16_000), ph="7")
        + make_depth_profile(2, [1, 1, 2], ph="6"),
        "plankton_indices": make_depth_profile(1, range(100, 16_100), biovolume="2")
        + make_depth_profile(2, [1, 3], biovolume="1"),
        "plankton_taxa": make_depth_profile(1, [0, 0], cyanobacteria="3")
        + make_depth_profile(1, [0])
        + make_depth_profile(3, [0]),
        "delivery_files": [],
    }
    input_dir = write_tables(tmp_path, sheets)
    joined_df = lake_samples(
        lambda table_name: read_table(large, input_dir, table_name)
    )
    assert get_max_partition_fraction(joined_df) < 0.25
    assert_same_rows(
        repeat_rows(joined_df), Results(large, input_dir, {}).sql("lake_samples")
    )


def test_rows_with_null_metadata_are_merged_without_skew(large):
    cells_expr = "map('ph', double(id DIV 2), if(id % 2 = 0, 'si', 'toc'), 1D) AS cells"
    df = large.range(20_000).selectExpr(
        "string(NULL) AS sample", "id % 2 AS file", cells_expr
    )
    merged_df = merge_compatible_rows(df, ["sample"], "cells", "file")
    assert get_max_partition_fraction(merged_df) < 0.1
    assert merged_df.groupBy(F.size("cells")).count().collect() == [(3, 10_000)]
