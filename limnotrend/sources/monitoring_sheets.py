"""Readers for monitoring workbooks, whose sheets have a header row, sample metadata columns and measure columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.functions.expressions import let
from limnotrend.functions.measurements import regional_flag
from limnotrend.operators.columns import unpack_array
from limnotrend.sources import cells, headers
from limnotrend.sources.files import FILE_COLUMNS
from limnotrend.sources.outputs import REASON
from limnotrend.sources.schemas import DEPTHS
from limnotrend.sources.workbooks import (
    first_non_blank_cell,
    find_columns_by_title,
    non_blank_cells,
    read_columns,
    read_sheets,
)

ROW_ADDRESS = [*FILE_COLUMNS, "sheet_no", "row_no"]
# Column listing the duplicate headers for which a row has conflicting values. The first value is used.
CONFLICTS = "conflicting_headers"


@dataclass(frozen=True)
class SheetLayout:
    """Position of the sample sheet and its first measure column in a folder's workbooks. Both are 1-based."""

    folder: str
    sheet_no: int
    first_measure: int

    def __post_init__(self) -> None:
        if not isinstance(self.first_measure, int) or self.first_measure < 2:
            raise ValueError(
                f"Give the column of the first measure on sheet {self.sheet_no} of {self.folder}."
            )


LAKE_CHEMISTRY = SheetLayout("lakes/chemistry", sheet_no=2, first_measure=26)
RIVER_CHEMISTRY = SheetLayout("rivers/chemistry", sheet_no=2, first_measure=26)
PLANKTON_TAXA = SheetLayout("lakes/plankton", sheet_no=2, first_measure=29)
PLANKTON_INDICES = SheetLayout("lakes/plankton", sheet_no=3, first_measure=31)
LAYOUTS = (LAKE_CHEMISTRY, RIVER_CHEMISTRY, PLANKTON_TAXA, PLANKTON_INDICES)

_METADATA_READERS = {
    "site_id": cells.long_number,
    "station_id": cells.name,
    "station": cells.name,
    "north": cells.number,
    "east": cells.number,
    "water_body_id": cells.name,
    "sample_id": cells.long_number,
    "sample_date": cells.date,
    "sample_year": cells.whole_number,
    "sample_month": cells.whole_number,
    "min_depth": cells.decimal,
    "max_depth": cells.decimal,
    "remark": cells.as_text,
}


def in_layouts(layouts: Sequence[SheetLayout] = LAYOUTS) -> Column:
    """Return a predicate that matches files in the folders of the given layouts."""
    return F.col("folder").isin(sorted({layout.folder for layout in layouts}))


def read_monitoring_sheets(
    files_df: DataFrame, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Read the layouts' sheets with ``read_sheets`` and add ``first_measure`` to each chunk."""
    folder = F.col("folder")
    sheets = F.array_compact(
        F.array(
            [F.when(folder == layout.folder, layout.sheet_no) for layout in layouts]
        )
    )
    first_measures = [
        F.when(
            (folder == layout.folder) & (F.col("sheet_no") == layout.sheet_no),
            layout.first_measure,
        )
        for layout in layouts
    ]
    chunks_df = read_sheets(files_df.filter(in_layouts(layouts)), sheets)
    return chunks_df.withColumn("first_measure", F.coalesce(*first_measures))


def _rows_with_metadata(
    chunks_df: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    df = read_columns(
        chunks_df,
        {name: _METADATA_READERS[name] for name in metadata_columns},
        headers.SAMPLE,
        DEPTHS,
    )
    return df.withColumn("regional", regional_flag(F.col("file_name")))


def measurements(chunks_df: DataFrame, keep_doubtful: bool = False) -> DataFrame:
    """Unpivot sheets to one row per non-null measure, with the sample's station, date and depth.

    Sheets may have any measures in any order. An unreadable file or missing sheet yields one row with a ``reason``.
    """
    metadata_columns = ["station", "sample_date", "max_depth"]
    measure_cells = F.map_filter(
        "cells", lambda column_no, _: column_no >= F.col("first_measure")
    )
    values = F.transform(
        F.map_entries(measure_cells),
        lambda entry: F.struct(
            entry["key"].alias("column_no"),
            F.col("header")[entry["key"]]["text"].alias("measure"),
            cells.measure(entry["value"], keep_doubtful).alias("value"),
        ),
    )
    return (
        _rows_with_metadata(chunks_df, metadata_columns)
        .select(
            *ROW_ADDRESS, "regional", *metadata_columns, REASON, F.inline_outer(values)
        )
        .filter(F.col("value").isNotNull() | F.col(REASON).isNotNull())
        .select(
            *ROW_ADDRESS,
            "column_no",
            "regional",
            *metadata_columns,
            "measure",
            "value",
            REASON,
        )
    )


def group_columns_by_title(header: Column) -> Column:
    """Group column numbers by header text, returning an array of (``title``, ``columns``) structs sorted by title."""

    def to_title_entry(entry: Column) -> Column:
        return F.struct(
            entry["value"]["text"].alias("title"), entry["key"].alias("column_no")
        )

    def group_sorted_entries(entries: Column) -> Column:
        def build_group(start: Column, stop: Column) -> Column:
            columns = F.slice(
                entries, start + 1, F.coalesce(stop, F.size(entries)) - start
            )["column_no"]
            return F.struct(
                entries[start]["title"].alias("title"), columns.alias("columns")
            )

        def mark_group_start(entry: Column, index: Column) -> Column:
            # Null titles sort first and the first entry is compared with null, so they never start a group.
            return F.when(
                ~entry["title"].eqNullSafe(F.get(entries, index - 1)["title"]), index
            )

        group_starts = F.array_compact(F.transform(entries, mark_group_start))
        return let(
            group_starts,
            lambda starts: F.zip_with(
                starts, F.slice(starts, 2, F.size(starts)), build_group
            ),
        )

    return let(
        F.sort_array(F.transform(F.map_entries(header), to_title_entry)),
        group_sorted_entries,
    )


def map_values_by_title(column_groups: Column, reader: cells.Reader) -> Column:
    """Map each title in ``column_groups`` (see ``group_columns_by_title``) to the row's value, which may be null."""
    selected_cells = F.transform(column_groups["columns"], first_non_blank_cell)
    return F.map_from_arrays(
        column_groups["title"], F.transform(selected_cells, lambda cell: reader(cell))
    )


def _samples(chunks_df: DataFrame) -> DataFrame:
    """Return all rows with their metadata and conflicting headers. Requires a ``_titled`` column in ``chunks_df``."""

    def has_conflict(group: Column) -> Column:
        return (
            F.size(
                F.array_distinct(
                    F.transform(non_blank_cells(group["columns"]), cells.canonical_text)
                )
            )
            > 1
        )

    duplicate_headers = F.filter("_titled", lambda group: F.size(group["columns"]) > 1)
    rows_df = _rows_with_metadata(
        chunks_df.withColumn("_repeated", duplicate_headers), list(headers.SAMPLE)
    )
    return rows_df.withColumn(CONFLICTS, F.filter("_repeated", has_conflict)["title"])


def wide_samples(
    chunks_df: DataFrame, measures: Mapping[str, str], keep_doubtful: bool = False
) -> DataFrame:
    """Return one wide-format row per sheet row, with typed metadata and cleaned measures.

    ``measures`` maps column names to headers; a missing header yields nulls.
    """
    lookups = {
        "_measures": find_columns_by_title(list(measures.values())),
        "_titled": group_columns_by_title(F.col("header")),
    }
    values = F.transform(
        F.transform("_measures", first_non_blank_cell),
        lambda cell: cells.measure(cell, keep_doubtful),
    )
    rows_df = _samples(chunks_df.withColumns(lookups))
    wide_df = rows_df.select(
        *ROW_ADDRESS,
        "delivered_at",
        REASON,
        CONFLICTS,
        *headers.SAMPLE,
        values.alias("_values"),
    )
    return unpack_array(wide_df, "_values", list(measures))


def samples_with_own_measures(
    chunks_df: DataFrame, keep_doubtful: bool = False
) -> DataFrame:
    """Return one row per sheet row, with ``results`` mapping each of the sheet's measure headers to a value or null.

    Metadata cells with unrecognised headers are preserved as JSON in ``other_metadata``.
    """
    known_titles = [title.lower() for title in headers.SAMPLE.values()]

    def filter_header(is_measure: bool) -> Column:
        return F.map_filter(
            "header",
            lambda column_no, _: (column_no >= F.col("first_measure")) == is_measure,
        )

    metadata_groups = group_columns_by_title(filter_header(is_measure=False))
    indexed_df = chunks_df.withColumns(
        {
            "_titled": group_columns_by_title(F.col("header")),
            "_measures": group_columns_by_title(filter_header(is_measure=True)),
            "_others": F.filter(
                metadata_groups,
                lambda group: ~F.lower(group["title"]).isin(known_titles),
            ),
        }
    )
    other_metadata = F.map_filter(
        map_values_by_title(F.col("_others"), cells.canonical_text),
        lambda _, text: text.isNotNull(),
    )
    return _samples(indexed_df).select(
        *ROW_ADDRESS,
        REASON,
        CONFLICTS,
        "regional",
        *headers.SAMPLE,
        F.to_json(other_metadata).alias("other_metadata"),
        map_values_by_title(
            F.col("_measures"), partial(cells.measure, keep_doubtful=keep_doubtful)
        ).alias("results"),
    )
