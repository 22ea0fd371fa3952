"""Compare the ingest jobs with reference readers that process the same delivery files sequentially."""

import datetime
from collections import Counter, defaultdict
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from limnotrend.sources import headers
from limnotrend.sources.schemas import TABLES
from tests.support import plain_readers as plain
from tests.support.compare import assert_same_rows

CSV_JOBS = {
    "import_lake_fish_csv": (
        "lakes/fish",
        "utf-8-sig",
        False,
        headers.LAKE_FISH,
        "lake_fish",
    ),
    "import_river_fish_csv": (
        "rivers/fish",
        "latin-1",
        True,
        headers.RIVER_FISH,
        "river_fish",
    ),
    "import_mouth_lists": (
        "rivers/mouths",
        "cp1252",
        True,
        headers.MOUTH_LIST,
        "station_lists",
    ),
}


def keep_if_instance(value, kind):
    return value if isinstance(value, kind) else None


METADATA_PARSERS = {
    **dict.fromkeys(headers.SAMPLE, partial(keep_if_instance, kind=float)),
    **dict.fromkeys(["station", "station_id", "water_body_id"], plain.name),
    **dict.fromkeys(["min_depth", "max_depth"], plain.parse_decimal),
    "sample_date": plain.parse_date,
    "remark": lambda value: f"{value:g}" if isinstance(value, float) else value,
}


def to_input_table(results, name, rows):
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{results.input_dir}/{name}.parquet")
    )


def expected_measurement_rows(input_dir):
    for file, sheet_no, first_measure_col, header, rows in plain.iter_monitoring_sheets(
        input_dir
    ):
        for row_no, row in rows.items():
            cells = {header[col].lower(): value for col, value in row.items()}
            for column_no, value in row.items():
                if (
                    column_no >= first_measure_col
                    and plain.parse_measurement(value) is not None
                ):
                    yield {
                        "file_id": file["file_id"],
                        "sheet_no": sheet_no,
                        "row_no": row_no,
                        "column_no": column_no,
                        "regional": int(file["file_name"].startswith(("RMÖ_", "SRK_"))),
                        "station": plain.name(cells.get("stationsnamn")),
                        "sample_date": plain.parse_date(cells.get("provdatum")),
                        "max_depth": plain.parse_decimal(cells.get("max provdjup (m)")),
                        "measure": header[column_no],
                        "value": plain.parse_measurement(value),
                    }


def expected_load_rows(input_dir):
    for file in plain.read_delivery_files(input_dir, "rivers/loads"):
        rows = dict((plain.read_sheets(file["file_bytes"]) or [{}])[0])
        if sorted(rows.pop(1, {})) == list(range(1, 12)):
            for row_no, row in rows.items():
                year = (
                    int(row[4])
                    if keep_if_instance(row.get(4), float) in range(10_000)
                    else None
                )
                values = [*(plain.name(row.get(col)) for col in (1, 2, 3)), year]
                values += [
                    keep_if_instance(row.get(col), float) for col in range(5, 12)
                ]
                row_key = {"file_id": file["file_id"], "row_no": row_no}
                yield row_key | dict(zip(TABLES["river_loads"], values, strict=True))


def expected_csv_rows(input_dir, job):
    folder, encoding, trim, column_headers, table = CSV_JOBS[job]
    return [
        {"file_id": file["file_id"], "record_no": record_no}
        | {
            name: plain.try_cast(fields.get(header), TABLES[table][name])
            for name, header in column_headers.items()
        }
        for file in plain.read_delivery_files(input_dir, folder)
        for record_no, fields in plain.iter_csv_records(
            file["file_bytes"], encoding, trim
        )
    ]


@pytest.mark.parametrize("job", ["scan_workbooks"])
def test_scanned_cells_match_reference(results, job):
    kind_by_type = {str: "text", float: "number", datetime.date: "date"}
    expected = []
    null_fields = dict.fromkeys(
        ["sheet_no", "row_no", "column_no", "text_value", "number_value", "date_value"]
    )
    for file in plain.read_delivery_files(results.input_dir):
        sheets = (
            plain.read_sheets(file["file_bytes"])
            if file["file_name"].endswith(".xlsx")
            else []
        )
        cells = [{"kind": "unreadable"}] if sheets is None else []
        for sheet_no, rows in enumerate(sheets or [], start=1):
            for row_no, row in rows.items():
                for column_no, value in row.items():
                    cell_key = {
                        "sheet_no": sheet_no,
                        "row_no": row_no,
                        "column_no": column_no,
                    }
                    kind = kind_by_type[type(value)]
                    cells.append(cell_key | {"kind": kind, f"{kind}_value": value})
        expected += [
            null_fields | {"file_id": file["file_id"]} | cell for cell in cells
        ]
    assert_same_rows(results.job(job), expected)


@pytest.mark.parametrize("job", ["import_monitoring_workbooks"])
def test_measurements_match_reference(results, job):
    assert_same_rows(
        results.job(job), list(expected_measurement_rows(results.input_dir))
    )


@pytest.mark.parametrize("job", ["stream_workbook_ingest"])
def test_ingest_log_records_status_and_counts_per_file(results, job):
    row_keys_by_file, expected = defaultdict(list), []
    for row in expected_measurement_rows(results.input_dir):
        row_keys_by_file[row["file_id"]].append((row["sheet_no"], row["row_no"]))
    for file in plain.read_delivery_files(results.input_dir, *plain.SHEET_LAYOUTS):
        sheets = plain.read_sheets(file["file_bytes"])
        row_keys = row_keys_by_file[file["file_id"]]
        has_all_sheets = sheets and len(sheets) >= max(
            plain.SHEET_LAYOUTS[file["folder"]]
        )
        status = (
            "loaded" if has_all_sheets else "missing_sheet" if sheets else "unreadable"
        )
        expected.append(
            file
            | {
                "status": status,
                "n_sheet_rows": len(set(row_keys)),
                "n_values": len(row_keys),
            }
        )
    assert_same_rows(results.job(job), expected, ignore=("delivered_at", "file_bytes"))


@pytest.mark.parametrize("job", ["infer_metadata_types"])
def test_infers_metadata_types_and_flags_conflicts(results, job):
    parsers = {
        "boolean": {"TRUE": True, "FALSE": False}.get,
        "double": plain.parse_decimal,
        "date": plain.parse_date,
        "string": str,
    }
    columns, types_by_column = [], defaultdict(set)
    for file, sheet_no, first_measure_col, header, rows in plain.iter_monitoring_sheets(
        results.input_dir
    ):
        for column_no in range(1, first_measure_col):
            cells = [row[column_no] for row in rows.values() if column_no in row]
            trimmed = [
                cell.strip(" ") if isinstance(cell, str) else cell for cell in cells
            ]
            values = [value for value in trimmed if value not in ("", "NA")]
            inferred_type = next(
                dtype
                for dtype, parse in parsers.items()
                if None not in map(parse, values)
            )
            seen_types = types_by_column[
                file["folder"], sheet_no, header.get(column_no)
            ]
            seen_types.update([inferred_type] if values else [])
            column_key = {
                "file_id": file["file_id"],
                "sheet_no": sheet_no,
                "column_no": column_no,
            }
            profile = {
                "header": header.get(column_no),
                "n_values": len(values),
                "guessed_type": inferred_type,
            }
            columns.append((column_key | profile, seen_types))
    assert_same_rows(
        results.job(job),
        [column | {"clash": len(seen_types) > 1} for column, seen_types in columns],
    )


def read_rows_by_file(input_dir, folder, target_sheet_no):
    """Yield each file's rows as (regional flag, metadata by lowercase header, parsed measurements) tuples."""
    for file, sheet_no, first_measure_col, header, rows in plain.iter_monitoring_sheets(
        input_dir, folder
    ):
        regional = int(file["file_name"].startswith(("RMÖ_", "SRK_")))
        if sheet_no == target_sheet_no:
            yield [
                (
                    regional,
                    tuple(
                        (header[col].lower(), row.get(col))
                        for col in sorted(header)
                        if col < first_measure_col
                    ),
                    tuple(
                        (header[col], plain.parse_measurement(row.get(col)))
                        for col in header
                        if col >= first_measure_col
                    ),
                )
                for row in rows.values()
            ]


def merge_sample_rows(input_dir, folder, sheet_no):
    """Return the rows of all files, merging each into the first compatible earlier row of the same sample."""
    samples = defaultdict(list)
    for rows in read_rows_by_file(input_dir, folder, sheet_no):
        for (regional, metadata, values), copies in Counter(rows).items():
            versions = samples[regional, metadata]
            compatible_row = next(
                (
                    old
                    for old in versions
                    if all(old.get(key, new) == new for key, new in values)
                ),
                None,
            )
            if compatible_row is None:
                versions.append(dict(values, copies=copies))
            else:
                compatible_row.update(
                    values, copies=max(copies, compatible_row["copies"])
                )
    return [
        (*sample, row)
        for sample, versions in samples.items()
        for row in versions
        for _ in range(row["copies"])
    ]


@pytest.mark.parametrize("job", ["merge_unequal_sheets"])
def test_wide_table_matches_sequential_file_merge(results, job):
    expected = [
        {"sample_id": dict(metadata)["prov-id"], "regional": regional}
        | {name: row.get(header) for name, header in headers.CHEMISTRY.items()}
        for regional, metadata, row in merge_sample_rows(
            results.input_dir, "lakes/chemistry", 2
        )
    ]
    assert_same_rows(results.job(job).select(list(expected[0])), expected)


@pytest.mark.parametrize("job", ["import_load_workbooks"])
def test_river_loads_match_reference(results, job):
    assert_same_rows(results.job(job), list(expected_load_rows(results.input_dir)))


@pytest.mark.parametrize("job", CSV_JOBS)
def test_csv_records_match_reference(results, job):
    assert_same_rows(results.job(job), expected_csv_rows(results.input_dir, job))


@pytest.mark.parametrize("job", ["import_utf16_text"])
def test_utf16_records_match_reference(results, job):
    expected = [
        {
            "file_id": file["file_id"],
            "line_no": line_no,
            "column_no": col + 1,
            "repaired": repaired,
            "station": plain.name(fields[header.index("Stationsnamn")]),
            "sample_date": plain.parse_date(fields[header.index("Provdatum")]),
            "measure": header[col],
            "value": plain.parse_measurement(fields[col]),
        }
        for file in plain.read_delivery_files(results.input_dir, "legacy")
        for line_no, repaired, header, fields in plain.iter_tsv_records(
            file["file_bytes"]
        )
        for col in range(25, len(header))
        if plain.parse_measurement(fields[col]) is not None
    ]
    assert_same_rows(results.job(job), expected)


@pytest.mark.parametrize("job", ["import_typed_metadata"])
def test_typed_metadata_preserves_all_values(results, job):
    table, expected = results.job(job), []
    dtypes = {
        "granskad": "bool",
        "sample_date": "date32[day]",
        "max_depth": "double",
        "station": "string",
    }
    assert {name: str(table.schema.field(name).type) for name in dtypes} == dtypes
    n_values = 0
    for file, _, first_measure_col, header, rows in plain.iter_monitoring_sheets(
        results.input_dir, "lakes/chemistry"
    ):
        for row_no, row in rows.items():
            cells = {
                header[col].lower(): value
                for col, value in row.items()
                if col < first_measure_col
            }
            n_values += sum(
                str(value).strip(" ") not in ("", "NA") for value in cells.values()
            )
            parsed = {
                name: parse(cells.get(headers.SAMPLE[name].lower()))
                for name, parse in METADATA_PARSERS.items()
            }
            expected.append(
                {name: parsed.get(name) for name in dtypes}
                | {"file_id": file["file_id"], "row_no": row_no}
            )
            expected[-1]["granskad"] = {"TRUE": True, "FALSE": False}.get(
                cells.get("granskad")
            )
    assert_same_rows(table.select(list(expected[0])), expected)
    assert (
        sum(len(column) - column.null_count for column in table.columns[3:]) == n_values
    )


def expected_sheet_rows(input_dir, table_name, folder, sheet_no):
    """Yield the expected rows of a table, merging lake sheets but only concatenating river sheets."""
    column_headers = headers.CHEMISTRY | headers.PLANKTON
    all_rows = chain(*read_rows_by_file(input_dir, folder, sheet_no))
    for regional, metadata, results in (
        merge_sample_rows(input_dir, folder, sheet_no)
        if "lakes" in folder
        else all_rows
    ):
        sample = {
            column: parse(dict(metadata).get(headers.SAMPLE[column].lower()))
            for column, parse in METADATA_PARSERS.items()
        }
        depths = {
            "min_depth_m": sample["min_depth"],
            "max_depth_m": sample["max_depth"],
        }
        values = {
            column: dict(results).get(column_headers.get(column))
            for column in TABLES[table_name]
        }
        formatted_values = {
            column: f"{value:.12f}"
            for column, value in values.items()
            if value is not None
        }
        yield sample | depths | formatted_values | {
            "source_file": "SRK_all" if regional else "all"
        }


@pytest.fixture(scope="module")
def sql_on_files(results):
    """Return a SQL runner that uses rows from the delivery files instead of the stored tables."""
    sheet_sources = {
        "lake_chemistry": ("lakes/chemistry", 2),
        "river_chemistry": ("rivers/chemistry", 2),
        "plankton_taxa": ("lakes/plankton", 2),
        "plankton_indices": ("lakes/plankton", 3),
    }
    tables = {
        name: expected_sheet_rows(results.input_dir, name, *source)
        for name, source in sheet_sources.items()
    }
    for name in ("lake_fish", "river_fish"):
        tables[name] = [
            row | {"line_no": i}
            for i, row in enumerate(
                expected_csv_rows(results.input_dir, f"import_{name}_csv")
            )
        ]
    tables["river_loads"] = expected_load_rows(results.input_dir)
    tables["station_lists"] = pq.read_table(
        f"{results.input_dir}/station_lists.parquet"
    ).to_pylist()
    tables["station_lists"] += [
        row | {"list_name": "mouth"}
        for row in expected_csv_rows(results.input_dir, "import_mouth_lists")
    ]
    return partial(
        results.sql,
        **{
            name: to_input_table(results, name, list(rows))
            for name, rows in tables.items()
        },
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("lake_workbooks_to_samples", "lake_samples"),
        ("river_workbooks_to_tests", "river_chemistry_tests"),
        ("load_workbooks_to_tests", "river_mouth_load_tests"),
    ],
)
def test_workbook_pipelines_match_reference_sql(results, sql_on_files, job, statement):
    assert_same_rows(results.job(job), sql_on_files(statement))
