"""Builders for delivery files and input tables. All content is synthetic test data."""

import datetime
import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from limnotrend.sources.schemas import TABLES, to_ddl

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
# Styles 1 and 2 are date formats; style 3 is a number format whose unit contains the letters d and y.
STYLES = f"""<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class XmlCell(str):
    """Raw cell XML that is written to the worksheet unchanged."""


def _cell(value: object, column_no: int, row_no: int) -> str:
    letters = ""
    while column_no:
        column_no, remainder = divmod(column_no - 1, 26)
        letters = chr(ord("A") + remainder) + letters
    if value is None or isinstance(value, XmlCell):
        return value or ""
    if isinstance(value, str):
        return f'<c r="{letters}{row_no}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, datetime.date):
        return f'<c r="{letters}{row_no}" s="1"><v>{(value - datetime.date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{letters}{row_no}"><v>{value}</v></c>'


def make_workbook(
    *sheets: Sequence[Sequence], shared: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook whose worksheet archive members are numbered in reverse tab order."""
    members = [f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)]
    targets = [("worksheet", member) for member in members]
    targets += [("styles", "/xl/styles.xml"), ("sharedStrings", "text.xml")]
    tabs = "".join(
        f'<sheet name="T{number}" r:id="r{number}"/>' for number in range(len(sheets))
    )
    relationships = "".join(
        f'<Relationship Id="r{number}" Type="{OFFICE}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(targets)
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}">{properties}<sheets>{tabs}</sheets></workbook>',
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}">{relationships}</Relationships>',
        "styles.xml": STYLES,
        "text.xml": f'<sst xmlns="{MAIN}">{shared}</sst>',
    }
    for member, sheet in zip(members, sheets, strict=True):
        rows = [
            f'<row r="{row_no}">{"".join(_cell(value, col, row_no) for col, value in enumerate(row, start=1))}</row>'
            for row_no, row in enumerate(sheet, start=1)
        ]
        parts[member] = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in parts.items():
            archive.writestr(f"xl/{member}", text)
    return buffer.getvalue()


def make_delivery_files(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build a ``delivery_files`` DataFrame from a path-to-content mapping, with file IDs starting at 1."""
    delivered_at = datetime.datetime(2020, 3, 1)
    rows = [
        (file_id, *path.rpartition("/")[::2], delivered_at, content)
        for file_id, (path, content) in enumerate(files.items(), start=1)
    ]
    return spark.createDataFrame(rows, to_ddl(TABLES["delivery_files"]))


def make_input_table(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(
        [tuple(map(row.get, TABLES[name])) for row in rows], to_ddl(TABLES[name])
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the input tables as Parquet, filling missing columns with nulls.

    Tables not in ``rows_by_table`` are written empty, except ``delivery_files``, which is skipped.
    """
    for name in TABLES.keys() - {"delivery_files"} | rows_by_table.keys():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def with_wrong_compression(content: bytes, method: int) -> bytes:
    """Corrupt a workbook by overwriting the compression method of every ZIP central directory entry."""
    head, *entries = content.split(b"PK\x01\x02")
    return b"PK\x01\x02".join(
        [head, *[entry[:6] + bytes([method]) + entry[7:] for entry in entries]]
    )
