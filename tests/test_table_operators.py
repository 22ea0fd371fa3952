"""Tests for joins, deduplication, rules, reshaping, medians and connected components on small synthetic data."""

import random
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from limnotrend.operators import columns, copies, joins, reshape, rules
from limnotrend.operators.components import connected_components
from limnotrend.operators.medians import summarise_with_median
from limnotrend.operators.sheets import merge_compatible_rows
from tests.support.compare import to_sorted_tuples


def test_natural_join_is_null_safe_and_fans_out_duplicate_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("k", 2), ("k", 2), ("l", 3)], "`a key.` string, x int"
    )
    right_df = spark.createDataFrame(
        [(None, 7), ("k", 8), ("k", 8), ("k", 8), ("r", 9)], "`a key.` string, y int"
    )
    assert to_sorted_tuples(joins.natural_join(left_df, right_df)) == [
        *[("k", 2, 8)] * 6,
        ("l", 3, None),
        ("r", None, 9),
        (None, 1, 7),
    ]
    assert to_sorted_tuples(joins.natural_join(left_df, right_df, "anti")) == [("l", 3)]


def test_join_on_maps_key_names_and_suffixes_overlapping_columns(spark):
    stations_df = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0)], "id string, lon double"
    )
    centroids_df = spark.createDataFrame(
        [("b", 3.0), ("c", 4.0)], "code string, lon double"
    )
    joined_df = joins.join_on(stations_df, centroids_df, {"id": "code"}, "right")
    assert joined_df.columns == ["id", "lon_left", "lon_right"]
    assert to_sorted_tuples(joined_df) == [("b", 2.0, 3.0), ("c", None, 4.0)]


def test_natural_join_raises_without_join_keys(spark):
    with pytest.raises(ValueError, match="at least one key"):
        joins.natural_join(spark.range(2), spark.range(2).toDF("other"))


def test_nullify_where_treats_null_condition_as_true(spark):
    df = spark.createDataFrame(
        [(2.0, 1, 1), (2.1, 1, 1), (None, 1, 1)],
        "depth double, chlorophyll int, volume int",
    )
    nullified_df = columns.nullify_where(df, F.col("depth") > 2, ["chlorophyll"])
    assert to_sorted_tuples(nullified_df) == [
        (2.0, 1, 1),
        (2.1, None, 1),
        (None, None, 1),
    ]


def test_count_copies_takes_max_count_across_files(spark):
    df = spark.createDataFrame(
        [("a", 1)] * 2 + [("b", 1)] * 3 + [("a", None), ("b", None)],
        "file string, x int",
    )
    assert to_sorted_tuples(copies.count_copies(df, "file")) == [(1, 3), (None, 1)]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("few", 10), ("eleven", 11), ("many", 1000)], "name string, copies long"
    )
    repeated_df = copies.repeat_rows(counts_df, run_length=10).withColumn(
        "task", F.spark_partition_id()
    )
    assert to_sorted_tuples(repeated_df.groupBy("name").count()) == [
        ("eleven", 11),
        ("few", 10),
        ("many", 1000),
    ]
    assert repeated_df.filter("name = 'many'").distinct().count() > 1


def test_first_per_key_treats_null_as_one_key(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 1), ("a", 4), ("a", 3)], "key string, line int"
    )
    assert to_sorted_tuples(copies.first_per_key(df, ["key"], ["line"])) == [
        ("a", 3),
        (None, 1),
    ]


def test_union_distinct_ignores_floating_point_error_and_column_order(spark):
    first_df = spark.createDataFrame(
        [("Å", 0.3), ("Å", None), ("Å", 0.4)], "id string, value double"
    )
    second_df = spark.createDataFrame(
        [(0.1 + 0.2, "Å"), (None, "Å")], "value double, id string"
    )
    assert to_sorted_tuples(copies.union_distinct([first_df, second_df, first_df])) == [
        ("Å", 0.3),
        ("Å", 0.4),
        ("Å", None),
    ]
    with pytest.raises(ValueError, match="different columns.*station"):
        copies.union_distinct([first_df, first_df.withColumn("station", F.lit("x"))])


def test_rules_apply_once_and_first_valid_rule_takes_precedence(spark):
    id_rules = [
        (1, "A", None),
        (2, "A", "B"),
        (3, "B", "A"),
        (4, "A", "Z"),
        (5, "C", "A"),
    ]
    rules_df = spark.createDataFrame(
        [(rule_no, "ids", old, new) for rule_no, old, new in id_rules]
        + [(6, "bodies", "A", "W"), (7, "other", "D", "X")],
        "rule_no long, rule_set string, old_value string, new_value string",
    )
    df = spark.createDataFrame(
        [(*row, "w") for row in enumerate([*"ABCD", None])],
        "n int, id string, w string",
    )
    rewritten_df = rules.apply_rules(df, rules_df, "id", {"id": "ids", "w": "bodies"})
    assert to_sorted_tuples(rewritten_df) == [
        (0, "B", "W"),
        (1, "A", "w"),
        (2, "A", "w"),
        (3, "D", "w"),
        (4, None, "w"),
    ]
    assert to_sorted_tuples(rules.find_duplicate_rules(rules_df)) == [
        ("ids", "A", 3, "B")
    ]
    assert to_sorted_tuples(
        rules.drop_listed(df, rules_df, "id", "ids").select("id")
    ) == [("D",), (None,)]
    assert [
        row[-1]
        for row in to_sorted_tuples(rules.flag_listed(df, rules_df, "id", "ids"))
    ] == [True, True, True, False, False]


def test_to_long_and_to_wide_round_trip(spark):
    wide_df = spark.createDataFrame(
        [("a", 1, None, None), (None, 2, 3, None)], "k string, x int, y int, z int"
    )
    long_df = reshape.to_long(wide_df, ["k"], ["x", "y", "z"])
    assert to_sorted_tuples(long_df) == [
        ("a", "x", 1.0),
        (None, "x", 2.0),
        (None, "y", 3.0),
    ]
    assert to_sorted_tuples(
        reshape.to_wide(long_df, ["k"], ["x", "y", "z"])
    ) == to_sorted_tuples(wide_df)
    assert (
        reshape.to_long(wide_df, ["k"], ["x", "y", "z"], keep_nulls=True).count() == 6
    )


def test_to_wide_raises_on_duplicate_key_and_variable(spark):
    long_df = spark.createDataFrame(
        [("a", "x", 1.0)] * 2, "k string, variable string, value double"
    )
    with pytest.raises(
        PySparkException, match="More than one row gives 'x' for .*\"a\""
    ):
        reshape.to_wide(long_df, ["k"], ["x"]).collect()


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    sizes = [*range(1, 50), 5000, 5001]
    groups = {
        f"size {size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in sizes
    }
    groups |= {"tied": [0.0] * 900 + [1.0] * 900, None: [-1.0, 4.0]}
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("empty", None),
        ("tied", None),
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, x double")
    medians = dict(
        summarise_with_median(df, ["name"], "x", "median", accuracy=accuracy).collect()
    )
    assert medians == {"empty": None} | {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(100)] + [
        (200, 201),
        (201, 202),
        (202, 200),
        (300, 300),
        (301, None),
    ]
    edges += [(450, spoke) for spoke in range(400, 500)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    component_by_node = {}
    for edge in edges:
        if None not in edge:
            merged_component = set(edge).union(
                *(component_by_node.get(node, ()) for node in edge)
            )
            component_by_node |= dict.fromkeys(merged_component, merged_component)
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert (
        to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_merges_rows_when_shared_measures_match(spark):
    rows = [
        ("agree", 1, {"ph": 7.0, "toc": 3.0}),
        ("agree", 1, {"ph": 7.0, "toc": 3.0}),
        ("agree", 2, {"si": 1.0, "ph": 7.0}),
        ("agree", 3, {"so4": None}),
        ("conflict", 1, {"ph": 7.0}),
        ("conflict", 2, {"ph": 6.0, "si": 2.0}),
        ("conflict", 3, {"ph": 6.0, "toc": 5.0}),
        (None, 1, {"ph": None, "si": 1.0}),
        (None, 2, {"ph": 7.0, "si": 1.0}),
    ]
    df = spark.createDataFrame(
        rows, "sample string, file int, cells map<string, double>"
    )
    merged = [
        tuple(row)
        for row in merge_compatible_rows(df, ["sample"], "cells", "file").collect()
    ]
    expected = [
        ("agree", {"ph": 7.0, "toc": 3.0, "si": 1.0, "so4": None}, 2),
        ("conflict", {"ph": 7.0}, 1),
        ("conflict", {"ph": 6.0, "si": 2.0, "toc": 5.0}, 1),
        (None, {"ph": None, "si": 1.0}, 1),
        (None, {"ph": 7.0, "si": 1.0}, 1),
    ]
    assert len(merged) == len(expected)
    assert all(row in merged for row in expected)
