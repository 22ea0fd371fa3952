"""Read cell values from an ``.xlsx`` workbook. Formulas, layout and all other content are ignored."""

import functools
import io
import math
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Built-in date format IDs and worksheet size limits (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_MAX_ROW = 1_048_576
_MAX_COLUMN = 16_384
# Excel serial dates for 1904-01-01, 1970-01-01 and 10000-01-01.
_SERIAL_1904 = 1462
_SERIAL_1970 = 25_569
_SERIAL_END = 2_958_466

_BLOCK_BYTES = 1 << 16
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-7][0-9A-Fa-f])_")

# (text, number, date as days since the Unix epoch). Exactly one field is set.
Cell = tuple[str | None, float | None, int | None]


def _extract_text(item: Element) -> str:
    """Return the text of a shared or inline string, concatenating any rich text runs."""
    namespace = item.tag[: -len("si")]
    text = item.findtext(namespace + "t") or "".join(
        run.findtext(namespace + "t", "") for run in item.findall(namespace + "r")
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """Workbook reader. Any method may raise any exception on a truncated, corrupt, encrypted or non-XLSX file."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        rels = self._links(workbook_path)
        root = self._tree(workbook_path)
        parts = dict(rels.values())
        rel_ids = [
            value
            for sheet in root.iterfind(".//{*}sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        ]
        self._sheets = [rels[rel_id][1] for rel_id in rel_ids]
        self.n_sheets = len(self._sheets)
        if not self.n_sheets:
            raise ValueError("the archive holds no sheets")
        shared_strings = (
            self._children(parts["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts
            else []
        )
        self._strings = [_extract_text(item) for item in shared_strings]
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self._first_serial = _SERIAL_1904 if uses_1904_epoch else 0

    def rows(self, sheet_no: int) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield (row number, cells by column) for each non-empty row. Sheets, rows and columns are 1-based."""
        row_no = 0
        parse_column = functools.cache(_column_number)
        for row in self._children(self._sheets[sheet_no - 1], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            for element in row:
                column_no = (
                    parse_column(element.get("r", "").rstrip(string.digits))
                    or column_no + 1
                )
                if not (0 < row_no <= _MAX_ROW and 0 < column_no <= _MAX_COLUMN):
                    raise ValueError(
                        f"row {row_no}, column {column_no} lies outside the sheet"
                    )
                if cell := self._cell(element):
                    cells[column_no] = cell
            if cells:
                yield row_no, cells

    def _cell(self, element: Element) -> Cell | None:
        namespace = element.tag[: -len("c")]
        cell_type = element.get("t", "n")
        value = element.findtext(namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, element.findall(namespace + "is")))
        elif value and cell_type == "s":
            value = self._strings[int(value)]
        elif value and cell_type == "b":
            value = "TRUE" if value in ("1", "true") else "FALSE"
        elif value and cell_type == "n":
            serial = float(value) + self._first_serial
            if element.get("s", "0") in self._date_styles and 0 <= serial < _SERIAL_END:
                return None, None, math.floor(serial) - _SERIAL_1970
            return None, float(value), None
        return (value, None, None) if value else None

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._tree(part)
        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date[custom_format.get("numFmtId")] = (
                "d" in format_code or "y" in format_code
            )
        cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_formats
            if is_date.get(style.get("numFmtId"))
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target archive member."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", name + ".rels")
        rels = self._tree(rels_path) if rels_path in self._archive.namelist() else []
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in rels
        }

    def _tree(self, member: str) -> Element:
        return ElementTree.fromstring(self._archive.read(member))

    def _children(self, member: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path``, removing them from the tree once yielded."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(member) as stream:
            while block := stream.read(_BLOCK_BYTES):
                parser.feed(block)
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")
