"""Tests for ingesting edge-case and corrupt workbooks. All files are synthetic."""

import lzma
import zipfile
from datetime import date
from unittest.mock import Mock

import pytest

from limnotrend.plans import ingest
from limnotrend.plans.run import Run
from limnotrend.sources import metadata_types, monitoring_sheets, workbooks
from limnotrend.sources.files import read_delivered_files
from limnotrend.sources.load_sheets import read_load_sheets
from limnotrend.sources.monitoring_sheets import SheetLayout
from limnotrend.sources.outputs import filter_quarantined
from limnotrend.streaming.workbooks import stream_workbook_ingest
from tests.support.compare import to_sorted_tuples
from tests.support.deliveries import (
    XmlCell,
    make_delivery_files,
    with_wrong_compression,
    make_workbook,
    write_files,
)

LAYOUT = SheetLayout("sjöar/kemi", sheet_no=2, first_measure=4)
HEADER = ["Provdatum", "MAX PROVDJUP (M)", "Stationsnamn"]


def test_scan_cells_parses_all_cell_types(spark):
    expected_by_xml = {
        '<c t="s"><v>0</v></c>': ("text", " Å<", None, None),
        '<c t="str"><f>A1</f><v>x</v></c>': ("text", "x", None, None),
        '<c t="b"><v>0</v></c>': ("text", "FALSE", None, None),
        '<c t="e"><v>#N/A</v></c>': ("text", "#N/A", None, None),
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': ("text", "a\rb", None, None),
        '<c s="2"><v>43831.75</v></c>': ("date", None, None, date(2020, 1, 1)),
        '<c s="3"><v>1E-3</v></c>': ("number", None, 0.001, None),
        '<c s="1"><v>1e30</v></c>': ("number", None, 1e30, None),
        "<c><v>0</v></c>": ("number", None, 0.0, None),
    }
    shared_strings = '<si><r><t xml:space="preserve"> Å</t></r><r><t>&lt;</t></r><rPh><t>sound</t></rPh></si>'
    content = make_workbook(
        [[*map(XmlCell, expected_by_xml), XmlCell('<c s="1"/>')]],
        [[], [*[None] * 27, 5]],
        shared=shared_strings,
    )
    date1904_content = make_workbook(
        [[XmlCell('<c s="1"><v>0</v></c>')]], properties='<workbookPr date1904="1"/>'
    )
    files_df = make_delivery_files(
        spark, {"a.xlsx": content, "b.xlsx": date1904_content, "c.csv": content}
    )
    assert to_sorted_tuples(workbooks.scan_cells(files_df)) == [
        *[
            (1, 1, 1, column_no, *cell)
            for column_no, cell in enumerate(expected_by_xml.values(), start=1)
        ],
        (1, 2, 2, 28, "number", None, 5.0, None),
        (2, 1, 1, 1, "date", None, None, date(1904, 1, 1)),
    ]


def test_corrupt_file_yields_one_row_regardless_of_error_position(spark):
    long_sheet = [[number] for number in range(60_000)]
    files = {
        "empty.xlsx": b"",
        "text.xlsx": b"not a workbook",
        "cut.xlsx": make_workbook([[1]])[:300],
        "second sheet.xlsx": make_workbook([[1]], [[XmlCell("<c><v>1</c>")]]),
        "last row.xlsx": make_workbook(
            [*long_sheet, [XmlCell('<c t="s"><v>9</v></c>')]]
        ),
        "sound.xlsx": make_workbook(long_sheet),
    }
    counts_df = (
        workbooks.scan_cells(make_delivery_files(spark, files))
        .groupBy("file_id", "kind")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        *[(file_id, "unreadable", 1) for file_id in range(1, 6)],
        (6, "number", 60_000),
    ]


def test_scan_cells_selects_sheet_and_columns(spark):
    two_sheet_workbook = make_workbook(
        [["first"]], [[7, "skip", 1.5, date(2020, 5, 1), 2]]
    )
    files_df = make_delivery_files(
        spark, {"a.xlsx": two_sheet_workbook, "b.xlsx": make_workbook([])}
    )
    cells_df = workbooks.scan_cells(
        files_df, sheet=2, skip_columns=[2], text_columns=[1, 3, 4]
    )
    assert to_sorted_tuples(
        cells_df.select("column_no", "text_value", "number_value")
    ) == [
        (1, "7", None),
        (3, "1.5", None),
        (4, "2020-05-01", None),
        (5, None, 2.0),
    ]


def test_sheet_layout_requires_first_measure_column():
    with pytest.raises(ValueError, match="first measure"):
        SheetLayout("lakes/chemistry", 2, None)


def test_ingests_workbooks_from_folder_and_quarantines_invalid_files(spark, tmp_path):
    sheet = [
        [*HEADER, "pH", "Si (mg/l)"],
        [date(2019, 7, 1), "0,5", " Åsjön ", 7.25, "<0,5"],
        ["2019-02-30", "0.5", 17, "[6,1]", "ca 3"],
        ["2019-08-01", 2, "  ", date(2019, 1, 1), "saknas", 9],
    ]
    files = {
        "sjöar/kemi/RMÖ_uttag 1 %20.xlsx": make_workbook([], sheet),
        "sjöar/kemi/one tab.xlsx": make_workbook(sheet),
        "sjöar/kemi/broken.xlsx": b"PK",
        "sjöar/kemi/empty.xlsx": b"",
        "elsewhere/other.xlsx": make_workbook([], sheet),
    }
    input_dir = write_files(tmp_path / "in box", files)
    output_dir = str(tmp_path / "out")
    ingested_df = ingest.import_monitoring_workbooks(
        spark, input_dir, output_dir, layouts=(LAYOUT,)
    )
    assert to_sorted_tuples(ingested_df.drop("file_id")) == [
        (2, 2, 4, 1, "Åsjön", date(2019, 7, 1), 0.5, "pH", 7.25),
        (2, 2, 5, 1, "Åsjön", date(2019, 7, 1), 0.5, "Si (mg/l)", 0.25),
        (2, 3, 5, 1, None, None, None, "Si (mg/l)", 3.0),
        (2, 4, 6, 1, None, date(2019, 8, 1), 2.0, None, 9.0),
    ]
    quarantined_df = filter_quarantined(
        Run(spark, input_dir, output_dir)
        .table_output("delivered_measurements")
        .read_table()
    )
    assert to_sorted_tuples(quarantined_df.select("file_name", "reason")) == [
        ("broken.xlsx", "unreadable"),
        ("empty.xlsx", "unreadable"),
        ("one tab.xlsx", "missing_sheet"),
    ]


def test_merges_sheets_with_different_schemas_into_wide_table(spark, tmp_path):
    typed_cells = [date(2019, 7, 1), 0.5]
    text_cells = ["2019-07-01", "0,5"]
    sheet_a = [
        [*HEADER, "pH", "Järn (µg/l)"],
        [*typed_cells, "A", 7, 30],
        [*typed_cells, "B", 6, 40],
    ]
    sheet_b = [
        [*HEADER, "Si (mg/l)", "pH"],
        [*text_cells, "A", 2, "7,0"],
        [*text_cells, "B", 3, 5],
    ]
    files = {
        "sjöar/kemi/a.xlsx": make_workbook([], sheet_a),
        "sjöar/kemi/b.xlsx": make_workbook([], sheet_b),
    }
    wide_df = ingest.merge_unequal_sheets(
        spark, write_files(tmp_path, files), layout=LAYOUT
    )
    assert to_sorted_tuples(
        wide_df.select("station", "ph", "si", wide_df.other_measures["Järn (µg/l)"])
    ) == [
        ("A", 7.0, 2.0, 30.0),
        ("B", 5.0, 3.0, None),
        ("B", 6.0, None, 40.0),
    ]


def test_infers_types_from_all_rows_and_flags_conflicts(spark):
    long_sheet = [
        ["a", "b", "c"],
        *[["2020-01-31", " TRUE", "1,5"]] * 1200,
        [date(2020, 1, 1), "NA", "1.5"],
    ]
    short_sheet = [["a", "b", "c"], [" ", None, 2]]
    files = {
        "sjöar/kemi/1.xlsx": make_workbook([], long_sheet),
        "sjöar/kemi/2.xlsx": make_workbook([], short_sheet),
    }
    chunks_df = monitoring_sheets.read_monitoring_sheets(
        make_delivery_files(spark, files), [LAYOUT]
    )
    types_df = metadata_types.flag_type_conflicts(
        metadata_types.guess_metadata_types(chunks_df)
    )
    assert to_sorted_tuples(
        types_df.select("file_id", "header", "n_values", "guessed_type", "clash")
    ) == [
        (1, "a", 1201, "date", False),
        (1, "b", 1200, "boolean", False),
        (1, "c", 1201, "string", True),
        (2, "a", 0, "boolean", False),
        (2, "b", 0, "boolean", False),
        (2, "c", 1, "double", True),
    ]


def test_load_sheets_are_typed_by_position_or_rejected_entirely(spark):
    header = list("abcdefghijk")
    edge_case_rows = [
        [" Hav ", 3, "Bro", 1999, "12", 2.5],
        [None, None, None, 1999.5],
        [],
        [*[None] * 11, 1],
    ]
    files = {
        "good.xlsx": make_workbook([header, *edge_case_rows]),
        "narrow.xlsx": make_workbook([header[:9], *[["Hav"]] * 1200]),
        "gap.xlsx": make_workbook([[None, *header], ["Hav"]]),
        "broken.xlsx": b"",
    }
    loads_df = read_load_sheets(make_delivery_files(spark, files))
    actual_df = loads_df.select(
        "file_id",
        "row_no",
        "sea_area",
        "basin",
        "load_year",
        "area_km2",
        "mean_flow",
        "reason",
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 2, "Hav", None, 1999, None, 2.5, None),
        (1, 3, *[None] * 6),
        (1, 5, *[None] * 6),
        (2, *[None] * 6, "wrong_columns"),
        (3, *[None] * 6, "wrong_columns"),
        (4, *[None] * 6, "unreadable"),
    ]


def test_wrong_compression_marks_file_unreadable_in_batch_and_streaming(
    spark, tmp_path
):
    valid_workbook = make_workbook([], [HEADER])
    methods = (zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA, 99)
    files_df = make_delivery_files(
        spark,
        {
            f"lakes/chemistry/{method}.xlsx": with_wrong_compression(
                valid_workbook, method
            )
            for method in methods
        },
    )
    assert (
        to_sorted_tuples(workbooks.scan_cells(files_df).select("kind"))
        == [("unreadable",)] * 3
    )
    files_df.write.parquet(str(tmp_path / "delivery_files.parquet"))
    assert (
        to_sorted_tuples(stream_workbook_ingest(spark, str(tmp_path)).select("status"))
        == [("unreadable",)] * 3
    )


def test_errors_other_than_memory_error_mark_file_unreadable(monkeypatch):
    monkeypatch.setattr(
        workbooks, "Workbook", Mock(side_effect=[lzma.LZMAError, MemoryError])
    )
    assert [
        chunk["reason"] for chunk in workbooks._read_chunks_or_reject(b"", None)
    ] == ["unreadable"]
    with pytest.raises(MemoryError):
        workbooks._read_chunks_or_reject(b"", None)


def test_coalesces_duplicate_and_case_variant_headers_and_reports_conflicts(
    spark, tmp_path
):
    header = [
        "Max provdjup (m)",
        "Max Provdjup (m)",
        "Stationsnamn",
        "Kfyll (µg/l)",
        "pH",
        "Kfyll (µg/l)",
    ]
    sheet = [
        header,
        [None, 0.5, "A", " ", 7, 4.5],
        [1, None, "B", 2, 7, "2,0"],
        [2, 2, "C", 3, 7, 9],
    ]
    run = Run(
        spark,
        write_files(tmp_path / "in", {"sjöar/kemi/a.xlsx": make_workbook([], sheet)}),
        str(tmp_path / "out"),
    )
    wide_df = ingest.merge_unequal_sheets(spark, run.input_dir, run.output_dir, LAYOUT)
    assert to_sorted_tuples(wide_df.select("station", "max_depth", "chlorophyll")) == [
        ("A", 0.5, 4.5),
        ("B", 1, 2),
        ("C", 2, 3),
    ]
    ingested_df = (
        run.table_output("delivered_sheets")
        .read_table()
        .select("station", "conflicting_headers")
    )
    assert to_sorted_tuples(ingested_df) == [
        ("A", []),
        ("B", []),
        ("C", ["Kfyll (µg/l)"]),
    ]
    samples_df = monitoring_sheets.wide_samples(
        ingest.read_sheet_chunks(run, [LAYOUT]), {"chlorophyll": "Kfyll (µg/l)"}
    )
    assert to_sorted_tuples(samples_df.select("max_depth", "chlorophyll")) == [
        (0.5, 4.5),
        (1, 2),
        (2, 3),
    ]


def test_ingests_any_number_of_columns(spark, tmp_path):
    wide_sheet = [
        [*HEADER, *[f"measure {index}" for index in range(2500)]],
        [None, 1, "A", *range(2500)],
    ]
    extra_metadata_sheet = [["Rare", *HEADER[1:], "pH"], ["kept", 1, "B", 7]]
    input_dir = write_files(
        tmp_path,
        {
            "sjöar/kemi/a.xlsx": make_workbook([], wide_sheet),
            "sjöar/kemi/b.xlsx": make_workbook([], extra_metadata_sheet),
        },
    )
    wide_df = ingest.merge_unequal_sheets(spark, input_dir, layout=LAYOUT)
    assert to_sorted_tuples(
        wide_df.selectExpr("station", "ph", "size(other_measures)")
    ) == [("A", None, 2500), ("B", 7, 0)]
    typed_df = ingest.import_typed_metadata(spark, input_dir, layout=LAYOUT)
    assert to_sorted_tuples(typed_df.select("station", "other_metadata")) == [
        ("A", None),
        ("B", {"Rare": "kept"}),
    ]


def test_lists_and_reads_only_requested_folders(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "rivers/mouths/a.csv": b"a",
            "rivers/mouths/empty.csv": b"",
            "lakes/b.csv": b"b",
        },
    )
    files_df = read_delivered_files(spark, input_dir, ["rivers/mouths", "absent"])
    assert to_sorted_tuples(files_df.select("file_name", "file_bytes")) == [
        ("a.csv", b"a"),
        ("empty.csv", b""),
    ]
    assert all("rivers/mouths" in path for path in files_df.inputFiles())
    assert read_delivered_files(spark, input_dir, ["absent"]).count() == 0
