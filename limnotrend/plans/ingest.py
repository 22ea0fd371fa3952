"""Ingestion jobs for delivered workbooks and text files.

The input directory contains either the ``delivery_files`` table or the raw files, in subfolders such
as ``lakes/chemistry``. Rejected records are written to the ``outcome=quarantined`` partition of the
job's table, along with the rejection reason.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.operators.columns import unpack_array
from limnotrend.operators.copies import repeat_rows
from limnotrend.operators.sheets import merge_compatible_rows
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources import headers, metadata_types, monitoring_sheets
from limnotrend.sources.files import read_delivered_files
from limnotrend.sources.load_sheets import read_load_sheets
from limnotrend.sources.monitoring_sheets import (
    ROW_ADDRESS,
    SheetLayout,
    read_monitoring_sheets,
)
from limnotrend.sources.outputs import REASON
from limnotrend.sources.schemas import TABLES
from limnotrend.sources.text_files import (
    CsvFormat,
    read_csv_records,
    repair_split_records,
    text_export_measurements,
)
from limnotrend.sources.workbooks import scan_cells

__all__ = [
    "scan_workbooks",
    "import_monitoring_workbooks",
    "infer_metadata_types",
    "import_typed_metadata",
    "merge_unequal_sheets",
    "import_load_workbooks",
    "import_lake_fish_csv",
    "import_river_fish_csv",
    "import_mouth_lists",
    "import_utf16_text",
]

# The folder and format of each kind of CSV delivery.
CSV_DELIVERIES = {
    "lake_fish": (
        "lakes/fish",
        CsvFormat("UTF-8", headers.LAKE_FISH, TABLES["lake_fish"]),
    ),
    "river_fish": (
        "rivers/fish",
        CsvFormat("ISO-8859-1", headers.RIVER_FISH, TABLES["river_fish"], trim=True),
    ),
    "mouth_lists": (
        "rivers/mouths",
        CsvFormat(
            "Windows-1252", headers.MOUTH_LIST, TABLES["station_lists"], trim=True
        ),
    ),
}
LOADS_FOLDER = "rivers/loads"
TEXT_EXPORT_FOLDER = "legacy"
TEXT_EXPORT_FIRST_MEASURE = 26

_PROVENANCE = ["folder", "file_name", "rejected_text"]


def land_csv(run: Run, kind: str) -> DataFrame:
    """Ingest one kind of CSV delivery and return the accepted records."""
    folder, csv_format = CSV_DELIVERIES[kind]
    records = read_csv_records(
        read_delivered_files(run.spark, run.input_dir, [folder]), csv_format
    )
    return run.land(f"delivered_{kind}", records).drop(*_PROVENANCE)


def land_loads(run: Run) -> DataFrame:
    """Ingest the river load workbooks and return the rows from accepted workbooks."""
    rows = read_load_sheets(
        read_delivered_files(run.spark, run.input_dir, [LOADS_FOLDER])
    )
    return run.land("delivered_river_loads", rows).drop(*_PROVENANCE)


def read_sheet_chunks(run: Run, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Read delivered sheets as chunks, scanning only the folders of the given layouts."""
    files = read_delivered_files(
        run.spark, run.input_dir, [layout.folder for layout in layouts]
    )
    return read_monitoring_sheets(files, layouts)


def land_and_merge_sheets(run: Run, name: str, layout: SheetLayout) -> DataFrame:
    """Ingest a folder's sheets into ``delivered_<name>`` and merge rows that match on their shared measures.

    Each output row has its metadata, the cleaned ``results`` keyed by header, and a ``copies`` count.
    """
    rows = monitoring_sheets.samples_with_own_measures(
        read_sheet_chunks(run, [layout]), run.method.keep_doubtful
    )
    sample_keys = [*headers.SAMPLE, "regional", "other_metadata"]
    return merge_compatible_rows(
        run.land(f"delivered_{name}", rows), sample_keys, "results", "file_id"
    )


def column_names(
    raw_headers: Sequence[str], canonical: Mapping[str, str], reserved: Collection[str]
) -> dict[str, str]:
    """Map unique column names to headers, using the canonical name if there is one and snake_case otherwise."""
    columns = {
        name: header for name, header in canonical.items() if header in raw_headers
    }
    for header in sorted(set(raw_headers) - set(columns.values())):
        name = re.sub(r"\W+", "_", header.lower()).strip("_") or "column"
        while name in columns or name in reserved:
            name += "_"
        columns[name] = header
    return columns


def scan_workbooks(
    spark: SparkSession,
    input_dir: str,
    sheet: int | None = None,
    skip_columns: Sequence[int] = (),
    text_columns: Sequence[int] = (),
) -> DataFrame:
    """List the cell values of every delivered workbook. A corrupt file yields one row and does not fail the job."""
    return scan_cells(
        read_delivered_files(spark, input_dir), sheet, skip_columns, text_columns
    )


def import_monitoring_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[SheetLayout] = monitoring_sheets.LAYOUTS,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Ingest chemistry and plankton workbooks with varying measure columns into one table of cleaned values."""
    run = Run(spark, input_dir, output_dir, method)
    values = monitoring_sheets.measurements(
        read_sheet_chunks(run, layouts), method.keep_doubtful
    )
    return run.land("delivered_measurements", values).drop(*_PROVENANCE)


def infer_metadata_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the metadata column types of every delivered sheet and flag type conflicts between files."""
    run = Run(spark, input_dir, output_dir)
    inferred_types = metadata_types.guess_metadata_types(
        read_sheet_chunks(run, monitoring_sheets.LAYOUTS)
    )
    stored = run.table("metadata_types", lambda: inferred_types)
    return metadata_types.flag_type_conflicts(stored).drop("folder")


def import_typed_metadata(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: SheetLayout = monitoring_sheets.LAKE_CHEMISTRY,
) -> DataFrame:
    """Ingest all metadata columns of a folder's sheets, casting each to the narrowest type that fits every file.

    The layout defines the number of metadata columns, N. The N most common headers become columns,
    and values under any other header are stored as strings in the ``other_metadata`` map.
    """
    run = Run(spark, input_dir, output_dir)
    chunks = materialise(read_sheet_chunks(run, [layout]), "sheets")
    types = metadata_types.common_metadata_types(chunks, layout.first_measure - 1)
    canonical = {name: header.lower() for name, header in headers.SAMPLE.items()}
    columns = column_names(
        list(types), canonical, [*ROW_ADDRESS, REASON, "other_metadata"]
    )
    return run.land(
        "delivered_metadata", metadata_types.typed_metadata(chunks, columns, types)
    ).drop(*_PROVENANCE)


def merge_unequal_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: SheetLayout = monitoring_sheets.LAKE_CHEMISTRY,
    measures: Mapping[str, str] = headers.CHEMISTRY,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Merge a folder of sheets with different measures into one wide table.

    Rows are merged if they have the same metadata and match on the measures their sheets have in common.
    Conflicting rows remain separate, and replicates within a file are preserved. As in the lake samples,
    the programme type is part of the metadata. ``measures`` maps output columns to sheet headers; all
    other results are stored by header in the ``other_measures`` map. Defaults to lake chemistry.
    """
    run = Run(spark, input_dir, output_dir, method)
    known_headers = list(measures.values())
    measure_exprs = {
        "other_measures": F.map_filter(
            "results", lambda key, value: ~key.isin(known_headers) & value.isNotNull()
        ),
        "results": F.transform(
            F.lit(known_headers).cast("array<string>"),
            lambda key: F.col("results")[key],
        ),
    }
    wide = unpack_array(
        land_and_merge_sheets(run, "sheets", layout).withColumns(measure_exprs),
        "results",
        list(measures),
    )
    return repeat_rows(run.table("merged_sheets", lambda: wide))


def import_load_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the river-mouth load workbooks into a typed annual table."""
    return land_loads(Run(spark, input_dir, output_dir))


def import_lake_fish_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the UTF-8 lake fish files into a typed table that tracks the original record order."""
    return land_csv(Run(spark, input_dir, output_dir), "lake_fish")


def import_river_fish_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the space-padded Latin-1 river fish files into a typed table."""
    return land_csv(Run(spark, input_dir, output_dir), "river_fish")


def import_mouth_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the hand-kept Windows-1252 lists of river-mouth stations, trimmed to match the names in the loads."""
    return land_csv(Run(spark, input_dir, output_dir), "mouth_lists")


def import_utf16_text(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair records split across two lines in the legacy UTF-16 exports and ingest the cleaned values."""
    records = repair_split_records(
        read_delivered_files(spark, input_dir, [TEXT_EXPORT_FOLDER])
    )
    values = text_export_measurements(records, TEXT_EXPORT_FIRST_MEASURE)
    return (
        Run(spark, input_dir, output_dir)
        .land("delivered_text_exports", values)
        .drop(*_PROVENANCE)
    )
