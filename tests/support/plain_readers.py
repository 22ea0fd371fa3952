"""Plain Python reference readers for delivery files, used to verify the Spark jobs."""

import csv
import datetime
import functools
import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.dom import minidom

import pyarrow.parquet as pq

SHEET_LAYOUTS = {
    "lakes/chemistry": {2: 26},
    "rivers/chemistry": {2: 26},
    "lakes/plankton": {2: 29, 3: 31},
}


def read_delivery_files(input_dir: str, *folders: str) -> list[dict]:
    rows = pq.read_table(f"{input_dir}/delivery_files.parquet").to_pylist()
    return [row for row in rows if not folders or row["folder"] in folders]


def _extract_text(node: minidom.Element, tag: str = "t") -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


@functools.cache
def read_sheets(content: bytes) -> list[dict[int, dict[int, object]]] | None:
    """Return each sheet's cell values keyed by row and column number, or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list[minidom.Element]:
        exists = f"xl/{member}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(tag)
            if exists
            else []
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    members = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item) for item in read_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId") for style in read_elements("styles.xml", "xf")
    ]
    sheets = []
    for sheet in read_elements("workbook.xml", "sheet"):
        sheets.append({})
        for cell in read_elements(members[sheet.getAttribute("r:id")], "c"):
            if not cell.childNodes:
                continue
            if cell.getAttribute("t"):
                value = (
                    shared_strings[int(_extract_text(cell, "v"))]
                    if cell.getAttribute("t") == "s"
                    else _extract_text(cell)
                )
            elif format_ids[int(cell.getAttribute("s") or 0)] == "14":
                value = datetime.date(1899, 12, 30) + datetime.timedelta(
                    float(_extract_text(cell, "v"))
                )
            else:
                value = float(_extract_text(cell, "v"))
            letters, row_no = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            column_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            sheets[-1].setdefault(int(row_no), {})[column_no] = value
    return sheets


def iter_monitoring_sheets(
    input_dir: str, *folders: str
) -> Iterator[tuple[dict, int, int, dict, dict]]:
    """Yield file, sheet number, first measure column, header and the other rows."""
    for file in read_delivery_files(input_dir, *(folders or SHEET_LAYOUTS)):
        sheets = read_sheets(file["file_bytes"]) or []
        for sheet_no, first_measure_column in SHEET_LAYOUTS[file["folder"]].items():
            if sheet_no <= len(sheets):
                rows = dict(sheets[sheet_no - 1])
                yield file, sheet_no, first_measure_column, rows.pop(1, {}), rows


def parse_measurement(value: object) -> float | None:
    if not isinstance(value, str):
        return value if isinstance(value, float) else None
    text = value.strip(" ")
    match = re.search("-?[0-9]+([.,][0-9]+)?", text)
    if not match or text.startswith("["):
        return None
    return float(match[0].replace(",", ".")) / (2 if text.startswith("<") else 1)


def name(value: object) -> str | None:
    return (value.strip(" ") or None) if isinstance(value, str) else None


def parse_date(value: object) -> datetime.date | None:
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        try:
            return datetime.date.fromisoformat(value)
        except ValueError:
            return None
    return value if isinstance(value, datetime.date) else None


def parse_decimal(value: object) -> float | None:
    if isinstance(value, str) and re.fullmatch("-?[0-9]+(,[0-9]+)?", value):
        return float(value.replace(",", "."))
    return value if isinstance(value, float) else None


def iter_csv_records(
    content: bytes, encoding: str, trim: bool
) -> Iterator[tuple[int, Mapping[str, str]]]:
    """Yield (record number, fields keyed by header) for each well-formed record."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if row
    ]
    header, *records = [
        [field.strip(" ") if trim else field for field in row] for row in rows
    ]
    for record_no, record in enumerate(records, start=1):
        if len(record) == len(header):
            yield record_no, dict(zip(header, record, strict=True))


def try_cast(text: str | None, kind: str) -> object:
    try:
        return (
            None
            if text in (None, "", "NA")
            else {"string": str, "int": int, "double": float}[kind](text)
        )
    except ValueError:
        return None


def iter_tsv_records(
    content: bytes,
) -> Iterator[tuple[int, bool, list[str], list[str]]]:
    """Yield (line number, repaired flag, header, fields) for each valid record, rejoining any split over two lines."""
    header_line, *lines = (
        content.decode("utf-16").replace("\r\n", "\n").removesuffix("\n").split("\n")
    )
    header = header_line.removesuffix("\t").split("\t")
    partial_line = None
    for line_no, line in enumerate(lines, start=2):
        if len(line.split("\t")) == len(header):
            partial_line = None
            yield line_no, False, header, line.split("\t")
        elif partial_line is None:
            partial_line = line
        else:
            fields = (partial_line + line).split("\t")
            partial_line = None
            if len(fields) == len(header):
                yield line_no - 1, True, header, fields
