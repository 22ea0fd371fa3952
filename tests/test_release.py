"""Tests for the annual release: output files and resuming an interrupted run."""

import csv
import io
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from limnotrend.__main__ import main
from limnotrend.jobs import get_all_jobs
from tests.support.compare import assert_same_rows
from tests.support.results import Results

LABEL_COLUMNS = ["VattenID", "Vattenkategori", "VariabelID"]
STATUS = [*LABEL_COLUMNS, "Trendens signifikans", "p-värde", "Medianförändring per år"]
SERIES_COLUMNS = [
    *LABEL_COLUMNS,
    "Bedömningsår",
    "Årsvärde",
    "Standardfel",
    "Trendvärde",
]
SERIES_COLUMNS += ["Antal provtagningstillfällen", "Andel regionala data"]
REGISTER_COLUMNS = [
    "Stationsnamn",
    "StationsID",
    "VattenförekomstID",
    "Typ",
    "Vattenmiljö",
    "Region",
    "long",
    "lat",
]
INTERRUPTED_OUTPUTS = ("deliveries/lake_fish_status", "tables/river_chemistry_trends")


def find_completed_outputs(folder):
    return {marker.parent for marker in Path(folder).glob("*/*/*/_SUCCESS")}


def read_delivery(run, name):
    part_files = sorted(Path(run.delivery_output(name).current_path()).glob("*.csv"))
    tables = [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in part_files
    ]
    assert all(table[0] == tables[0][0] for table in tables)
    return tables[0][0], [row for table in tables for row in table[1:]]


@pytest.mark.parametrize("name", ["series_periods"])
def test_cli_writes_job_output(spark, small_dir, tmp_path, capsys, name):
    main([name, small_dir, str(tmp_path)])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_same_rows(output_df, Results(spark, small_dir, {}).sql(name))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []
