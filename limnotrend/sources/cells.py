"""Parsers for workbook cells, which are structs with one of ``text``, ``number`` and ``date`` set.

Each parser returns null for cell types that it does not support.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnotrend.functions.measurements import cell_value
from limnotrend.functions.text import (
    parse_decimal_comma,
    parse_iso_date,
    format_plain_decimal,
    trimmed_or_null,
)

Reader = Callable[[Column], Column]


def name(cell: Column) -> Column:
    """Return the trimmed value of a text cell."""
    return trimmed_or_null(cell["text"])


def number(cell: Column) -> Column:
    """Return the value of a numeric cell."""
    return cell["number"]


def long_number(cell: Column) -> Column:
    """Cast a numeric cell with no fractional part to a 64-bit integer."""
    value = cell["number"]
    return F.when(value == F.rint(value), value.try_cast("long"))


def whole_number(cell: Column) -> Column:
    """Cast a numeric cell with no fractional part to a 32-bit integer."""
    return long_number(cell).try_cast("int")


def decimal(cell: Column) -> Column:
    """Return the value of a numeric cell, or parse text with a decimal comma."""
    return F.coalesce(cell["number"], parse_decimal_comma(F.trim(cell["text"])))


def date(cell: Column) -> Column:
    """Return the value of a date cell, or parse ``yyyy-mm-dd`` text."""
    return F.coalesce(cell["date"], parse_iso_date(F.trim(cell["text"])))


def boolean(cell: Column) -> Column:
    """Parse the text ``TRUE`` or ``FALSE`` as a boolean."""
    text = F.trim(cell["text"])
    return F.when(text.isin("TRUE", "FALSE"), text == "TRUE")


def measure(cell: Column, keep_doubtful: bool = False) -> Column:
    """Return the value of a numeric cell unchanged, or parse a laboratory result stored as text."""
    return F.coalesce(cell["number"], cell_value(cell["text"], keep_doubtful))


def as_text(cell: Column) -> Column:
    """Format any cell as a string, with numbers in plain decimal notation and dates as ``yyyy-mm-dd``."""
    return F.coalesce(
        cell["text"], format_plain_decimal(cell["number"]), cell["date"].cast("string")
    )


def canonical_text(cell: Column) -> Column:
    """Normalise a cell so that a number or date gives the same string whether stored natively or as text."""
    return F.coalesce(
        format_plain_decimal(decimal(cell)), date(cell).cast("string"), name(cell)
    )
