"""Analysis jobs that read delivered workbooks and CSV files directly instead of stored tables."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.functions.numeric import flush_to_zero
from limnotrend.operators.columns import with_missing_columns
from limnotrend.operators.copies import repeat_rows
from limnotrend.operators.joins import (
    append,
    append_labelled,
    join_on,
    skew_lookup_join,
)
from limnotrend.operators.series import unnest_series
from limnotrend.plans import (
    exports,
    ingest,
    lake_chemistry,
    phytoplankton,
    release,
    themes,
)
from limnotrend.plans.lake_sheets import get_samples
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources import headers, monitoring_sheets
from limnotrend.sources.files import delivered_files_path
from limnotrend.sources.schemas import RIVER_MEASURES, SITE_SERIES, TABLES
from limnotrend.sources.tables import conform_to_schema

__all__ = [
    "lake_workbooks_to_samples",
    "lake_workbooks_to_tests",
    "river_workbooks_to_tests",
    "load_workbooks_to_tests",
    "fish_files_to_tests",
    "mouth_deliveries_to_status",
    "publish_release_from_files",
]

SCREENED_OUT = "screened_out"

_LAKE_LAYOUTS = {
    "lake_chemistry": monitoring_sheets.LAKE_CHEMISTRY,
    "plankton_indices": monitoring_sheets.PLANKTON_INDICES,
    "plankton_taxa": monitoring_sheets.PLANKTON_TAXA,
}


def _land_lake_sheets(run: Run, name: str) -> DataFrame:
    return run.table(
        f"folded_{name}",
        lambda: ingest.land_and_merge_sheets(run, name, _LAKE_LAYOUTS[name]),
    )


def _land_river_sheets(run: Run, name: str) -> DataFrame:
    chunks = ingest.read_sheet_chunks(run, [monitoring_sheets.RIVER_CHEMISTRY])
    measures = {column: headers.CHEMISTRY[column] for column in RIVER_MEASURES}
    return run.land(
        f"delivered_{name}",
        monitoring_sheets.wide_samples(chunks, measures, run.method.keep_doubtful),
    )


def _land_mouth_lists(run: Run, name: str) -> DataFrame:
    return ingest.land_csv(run, "mouth_lists").select(
        F.lit("mouth").alias("list_name"), "station_id", "station"
    )


def _land_catches(run: Run, name: str) -> DataFrame:
    # line_no is only used to sort rows in file order, and (file_id, record_no) gives the same ordering.
    catches = ingest.land_csv(run, name).withColumn(
        "line_no", F.struct("file_id", "record_no")
    )
    return with_missing_columns(catches, TABLES[name])


def _land_loads(run: Run, name: str) -> DataFrame:
    return conform_to_schema(ingest.land_loads(run), name)


class DeliveredRun(Run):
    """A run that lazily ingests its sample, load and fish tables from the delivered files.

    Manually maintained tables, such as ``corrections``, are still read from the input directory.
    Delivered river-mouth lists are appended to the manually maintained list.
    """

    has_folded_sheets = True
    landings = {
        **dict.fromkeys(_LAKE_LAYOUTS, _land_lake_sheets),
        **dict.fromkeys(["lake_fish", "river_fish"], _land_catches),
        "river_chemistry": _land_river_sheets,
        "river_loads": _land_loads,
        "station_lists": _land_mouth_lists,
    }
    # Tables whose stored rows are unioned with the ingested rows.
    extended = ("station_lists",)

    def load_input(self, name: str) -> DataFrame:
        """Load an input from the delivered files, the stored table or the union of both."""
        ingested = [self.landings[name](self, name)] if name in self.landings else []
        return (
            append([super().load_input(name), *ingested])
            if self._is_stored(name)
            else ingested[0]
        )

    def input_paths(self, name: str) -> Sequence[str]:
        """Return a table's source paths, including the delivered files if it is ingested from them."""
        files = (
            [delivered_files_path(self.spark, self.input_dir)]
            if name in self.landings
            else []
        )
        return [*super().input_paths(name), *files] if self._is_stored(name) else files

    def _is_stored(self, name: str) -> bool:
        return name in self.extended or name not in self.landings


class _ExtendedMouthRun(DeliveredRun):
    extended = ("station_lists", "river_loads")


def lake_workbooks_to_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Merge the delivered lake chemistry and plankton workbooks into the cleaned sample table."""
    return repeat_rows(get_samples(DeliveredRun(spark, input_dir, output_dir, method)))


def _join_tests_to_all_series(tests: DataFrame, unscreened: DataFrame) -> DataFrame:
    """Return every series with its observation count, the mean of its annual values and its test result, if any."""
    keys = [*SITE_SERIES, "regional"]
    aggregations = F.sum("n").alias("n_observations"), flush_to_zero(
        F.avg("value")
    ).alias("mean_value")
    summaries = unnest_series(unscreened).groupBy(*keys).agg(*aggregations)
    return join_on(summaries, tests, keys).fillna({"n": 0, "status": SCREENED_OUT})


def lake_workbooks_to_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Run the lake chemistry and phytoplankton trend tests directly from the delivered workbooks.

    Sheets with different measures are merged first to deduplicate redelivered samples. Series that are
    too short or ended too early to be tested are still included, with the status ``screened_out``.
    """
    run = DeliveredRun(spark, input_dir, output_dir, method)
    samples = get_samples(run)
    no_screening = dataclasses.replace(method, min_period_years=1, active_from=-(2**31))
    series = [
        (themes.LAKE_CHEMISTRY, lake_chemistry.annual_series(samples, no_screening)),
        (themes.LAKE_PHYTOPLANKTON, phytoplankton.summer_series(samples, no_screening)),
    ]
    tests = {
        theme.name: _join_tests_to_all_series(theme.tests(run), unscreened)
        for theme, unscreened in series
    }
    return run.table("delivered_lake_tests", lambda: append_labelled("theme", tests))


def river_workbooks_to_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Run the river chemistry trend tests directly from the delivered workbooks."""
    run = DeliveredRun(spark, input_dir, output_dir, method)
    return run.table(
        "delivered_river_chemistry_tests", lambda: themes.RIVER_CHEMISTRY.tests(run)
    )


def load_workbooks_to_tests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise and test the river-mouth loads directly from the delivered workbooks."""
    run = DeliveredRun(spark, input_dir, output_dir)
    return run.table(
        "delivered_river_load_tests", lambda: themes.RIVER_MOUTH_LOAD.tests(run)
    )


def fish_files_to_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Run the lake and river fish trend tests directly from the delivered CSV files."""
    run = DeliveredRun(spark, input_dir, output_dir, method)
    run.inputs([theme.name for theme in themes.FISH_THEMES])
    tests = {theme.name: theme.tests(run) for theme in themes.FISH_THEMES}
    return run.table("delivered_fish_tests", lambda: append_labelled("theme", tests))


def mouth_deliveries_to_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the river-mouth status of stored and delivered loads, using ids from stored and delivered station lists.

    The ``listing`` column flags mismatches to fix: ``unlisted`` for a station missing from every list,
    and ``no_loads`` for a list entry that matches no station. The latter rows are returned but not published.
    """
    run = _ExtendedMouthRun(spark, input_dir, output_dir)
    theme = themes.RIVER_MOUTH_LOAD
    status = exports.publish_theme(run, exports.STATUS, theme)
    entries = theme.ids(run).distinct()
    listed = entries.select("station", F.lit("listed").alias("listing")).distinct()
    unmatched = skew_lookup_join(
        entries, status.select("station").distinct(), ["station"], "anti"
    )
    unmatched = unmatched.withColumns(
        {"category": F.lit(theme.category), "listing": F.lit("no_loads")}
    )
    return append(
        [
            skew_lookup_join(status, listed, ["station"]).fillna(
                {"listing": "unlisted"}
            ),
            unmatched,
        ]
    )


def publish_release_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Publish the full annual release directly from the delivered files and return its manifest."""
    return release.publish_release(
        DeliveredRun(spark, input_dir, output_dir, method, made_from=release.INPUTS)
    )
