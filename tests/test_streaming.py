"""Test that output tables are the same regardless of arrival order, batch size or where a job is interrupted."""

import datetime
import random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from limnotrend.plans import ingest
from limnotrend.plans.run import Run
from limnotrend.sources.keyed_table import KeyedTable
from limnotrend.sources.outputs import filter_accepted
from limnotrend.sources.tables import SchemaError
from limnotrend.streaming import refresh, samples, workbooks
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.deliveries import make_input_table
from tests.support.results import Results


def split_into_random_batches(input_dir, table_name):
    """Shuffle a table into three batches, the last of which also duplicates rows from the first."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    permutation = random.Random(1).sample(range(len(table)), len(table))
    return [
        table.take(permutation[0::3]),
        table.take(permutation[1::3]),
        table.take(permutation[2::3] + permutation[0::9]),
    ]


def write_to_inbox(folder, table_name, batch):
    inbox = folder / f"{table_name}.parquet"
    inbox.mkdir(exist_ok=True)
    pq.write_table(batch, inbox / f"{len(list(inbox.iterdir()))}.parquet")


def run_with_interruption(spark, job, table_name, input_dir, folder, fail_after_upsert):
    """Process one batch, add two more, fail the first of those before Spark commits it, then restart the job."""
    first_batch, *remaining_batches = split_into_random_batches(input_dir, table_name)
    job_args = (spark, str(folder), str(folder / "out"))
    original_upsert = KeyedTable.upsert

    def inject_failure(*args):
        if fail_after_upsert:
            original_upsert(*args)
        raise InterruptedError

    def patched_upsert(table, *args):
        return (
            inject_failure if table.folder.startswith(str(folder)) else original_upsert
        )(table, *args)

    write_to_inbox(folder, table_name, first_batch)
    job(*job_args)
    for batch in remaining_batches:
        write_to_inbox(folder, table_name, batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", patched_upsert)
        job(*job_args, files_per_batch=1)
    return job(*job_args, files_per_batch=1)


@pytest.mark.parametrize(
    ("stream", "name", "statement", "after_storing"),
    [
        (samples.stream_sample_upsert, "lake_chemistry", "current_lake_samples", True),
        (samples.stream_monthly_means, "river_chemistry", "current_river_means", False),
        (samples.stream_monthly_means, "river_chemistry", "current_river_means", True),
        (
            samples.stream_series_eligibility,
            "lake_chemistry",
            "series_eligibility",
            True,
        ),
    ],
)
def test_sheet_streams_match_sql_after_restart(
    spark, rough_dir, tmp_path, stream, name, statement, after_storing
):
    result_df = run_with_interruption(
        spark, stream, name, rough_dir, tmp_path, after_storing
    )
    assert_same_rows(result_df, Results(spark, rough_dir, {}).sql(statement))


@pytest.mark.parametrize("after_storing", [False, True])
def test_workbooks_are_ingested_exactly_once(spark, rough_dir, tmp_path, after_storing):
    stream = workbooks.stream_workbook_ingest
    ingest_log_df = run_with_interruption(
        spark, stream, "delivery_files", rough_dir, tmp_path, after_storing
    )
    ingested_df = (
        Run(spark, str(tmp_path), str(tmp_path / "out"))
        .table_output(workbooks.MEASUREMENTS)
        .read_appended()
    )
    assert_same_rows(ingest_log_df, stream(spark, rough_dir))
    assert_same_rows(
        filter_accepted(ingested_df),
        ingest.import_monitoring_workbooks(spark, rough_dir),
        ("folder", "file_name"),
    )


def test_stream_raises_schema_error_on_missing_column(spark, small_dir, tmp_path):
    write_to_inbox(
        tmp_path,
        "lake_chemistry",
        pq.read_table(f"{small_dir}/lake_chemistry.parquet").drop("ph"),
    )
    with pytest.raises(SchemaError, match="ph is missing"):
        samples.stream_sample_upsert(spark, str(tmp_path))


def test_refresh_backfills_skipped_years_and_is_idempotent(spark, small_dir, tmp_path):
    sheet = pq.read_table(f"{small_dir}/river_chemistry.parquet")
    is_old = pc.less(pc.year(sheet["delivered_at"]), 2012)
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    for batch in (sheet.filter(is_old), sheet.filter(pc.invert(is_old))):
        write_to_inbox(tmp_path, "river_chemistry", batch)
        refreshed = refresh.incremental_trend_refresh(*job_args).toArrow()
    assert_same_rows(
        refreshed,
        Results(spark, small_dir, {}).sql("river_chemistry_tests"),
        ignore=("outcome",),
    )
    expected = refreshed.drop("outcome").append_column(
        "outcome", pa.repeat("unchanged", len(refreshed))
    )
    assert_same_rows(refresh.incremental_trend_refresh(*job_args), expected)


def test_late_arriving_sample_can_insert_update_or_delete_series(spark, tmp_path):
    def sample(station, year, delivery_year, depth=0.5):
        date_fields = {
            "sample_date": datetime.date(year, 6, 1),
            "sample_year": year,
            "sample_month": 6,
        }
        delivered_at = datetime.datetime(
            delivery_year, 12, 31, 23, 30, tzinfo=datetime.UTC
        )
        return {
            "station": station,
            "delivered_at": delivered_at,
            "max_depth": depth,
            "ph": str(year % 7),
            **date_fields,
        }

    historical_rows = [
        sample(station, year, 2019)
        for station in ("loses", "grows", "rests")
        for year in range(2000, 2010)
    ]
    historical_rows += [sample(None, year, 2019) for year in range(2000, 2009)]
    late_rows = [
        sample("loses", 2005, 2020, depth=None),
        sample("grows", 2010, 2020),
        sample(None, 1999, 2020),
    ]
    make_input_table(
        spark, "river_chemistry", historical_rows + late_rows
    ).write.parquet(str(tmp_path / "river_chemistry.parquet"))
    refreshed_df = refresh.incremental_trend_refresh(spark, str(tmp_path))
    outcomes = to_sorted_tuples(refreshed_df.select("station", "outcome"))
    assert outcomes == [
        ("grows", "updated"),
        ("rests", "unchanged"),
        (None, "inserted"),
    ]


def test_second_yearly_refresh_recomputes_only_sites_with_new_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "changes_after", Mock(wraps=refresh.changes_after))
    for station, year in (("first", 2019), ("second", 2020)):
        rows = [{"station": station, "delivered_at": datetime.datetime(year, 6, 1)}]
        make_input_table(spark, "river_chemistry", rows).write.parquet(
            f"{tmp_path}/river_chemistry.parquet", mode="append"
        )
        refresh.incremental_trend_refresh(spark, str(tmp_path), str(tmp_path / "out"))
        assert to_sorted_tuples(
            refresh.changes_after.call_args.args[0].select("station")
        ) == [(station,)]
