"""Tests for the per-row cost of processing sheets and registers. All data is synthetic."""

import re
from pathlib import Path

from limnotrend.operators import copies
from limnotrend.operators.copies import count_copies, repeat_rows
from limnotrend.operators.sheets import merge_compatible_rows
from limnotrend.plans import lake_sheets
from limnotrend.plans.run import Run
from tests import test_shuffles
from tests.support.compare import assert_same_rows
from tests.support.results import Results
from tests.test_scale import get_max_partition_fraction, get_query_plan
from tests.test_shuffles import (
    make_station_history,
    count_shuffles,
    write_history_tables,
)

large = test_shuffles.large


def test_count_copies_avoids_normalising_float_arrays(spark):
    nan = float("nan")
    files_by_row = {
        (1, 0.5, (1.0, None)): "aabbbc",
        (1, 0.5, (1.0, 2.0)): "ab",
        (1, None, None): "aa",
        (2, nan, (nan,)): "abb",
    }
    rows = [
        (0, sample, depth, values, file)
        for (sample, depth, values), files in files_by_row.items()
        for file in files
    ]
    rows += [
        (0, None, 0.0, (-0.0,), None),
        (0, None, -0.0, (0.0,), None),
        (0, None, 0.0, (0.0,), "a"),
    ]
    sheet_df = spark.createDataFrame(
        rows, "part int, sample long, depth double, results array<double>, file string"
    )
    counted_df = count_copies(sheet_df, "file", "part")
    assert (
        "transform(" not in get_query_plan(counted_df)
        and get_query_plan(counted_df).count("Sort [") == 1
    )
    actual = [
        (row.sample, row.copies)
        for row in counted_df.orderBy("sample", "depth", "results").collect()
    ]
    assert actual == [(None, 2), (1, 2), (1, 3), (1, 1), (2, 2)]
    assert counted_df.dtypes == count_copies(sheet_df, "file").dtypes
    non_float_df = sheet_df.select("part", "sample", "file")
    assert set(count_copies(non_float_df, "file", "part").collect()) == set(
        count_copies(non_float_df, "file").collect()
    )


def test_lake_sheet_join_sorts_once_without_normalising_samples(large, tmp_path):
    coordinates = [(1.0, 2.0), (1.0, None), (None, 2.0), (None, None)]
    rows = [
        row | {"north": north, "east": east}
        for north, east in coordinates
        for row in make_station_history("One", "A", per_year=3)
    ]
    input_dir = write_history_tables(tmp_path, rows)
    samples_df = lake_sheets.get_samples(Run(large, input_dir), stored=False)
    (sort_node,) = re.findall(r"Sort \[part#.*", get_query_plan(samples_df))
    assert "transform(" not in sort_node and "remark" not in sort_node
    assert_same_rows(
        repeat_rows(samples_df), Results(large, input_dir, {}).sql("lake_samples")
    )


def test_repeat_rows_sorted_spreads_copies_across_partitions(large, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 100)
    df = large.createDataFrame(
        [("c", 1), ("b", 995), ("a", 2)], "name string, copies long"
    )
    repeated_df = copies.repeat_rows_sorted(df, ["name"], run_length=10)
    assert "".join(row.name for row in repeated_df.collect()) == "aa" + "b" * 995 + "c"
    assert get_max_partition_fraction(repeated_df) < 0.2
    assert copies.repeat_rows_sorted(df.limit(0), ["name"]).collect() == []


def test_samples_with_few_versions_are_merged_in_one_shuffle(large):
    rows = [
        (1, {"x": 1.0}, 1),
        (1, {"x": 1.0, "y": 2.0}, 2),
        (None, {"x": 1.0}, 1),
        (None, {"x": 3.0}, 2),
    ]
    sheets_df = large.createDataFrame(
        rows, "sample int, cells map<string, double>, file int"
    )
    merged_df = merge_compatible_rows(sheets_df, ["sample"], "cells", "file")
    assert count_shuffles(merged_df) == 1
    actual = {
        (row.sample, row.cells["x"], row.cells.get("y"), row.copies)
        for row in merged_df.collect()
    }
    assert actual == {(1, 1.0, 2.0, 1), (None, 1.0, None, 1), (None, 3.0, None, 1)}
