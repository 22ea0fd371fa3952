"""Parse and format string columns. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKERS = ("", "NA")

# Expected format of each data type in the source files.
WHOLE_NUMBER = r"[-+]?[0-9]+"
DECIMAL_POINT_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
DECIMAL_COMMA_NUMBER = r"-?[0-9]+(?:,[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Number format with enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def missing_to_null(text: Column) -> Column:
    """Replace empty strings and ``NA`` with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def trimmed_or_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as ``2019``."""
    return _full_match_or_null(text, WHOLE_NUMBER).try_cast("int")


def parse_decimal_point(text: Column) -> Column:
    """Parse a number in decimal-point notation, such as ``1.5``."""
    return _full_match_or_null(text, DECIMAL_POINT_NUMBER).cast("double")


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number in decimal-comma notation, such as ``1,5``."""
    return F.translate(_full_match_or_null(text, DECIMAL_COMMA_NUMBER), ",", ".").cast(
        "double"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-mm-dd`` format."""
    return _full_match_or_null(text, ISO_DATE).try_cast("date")


def format_plain_decimal(number: Column) -> Column:
    """Format a number at full precision, without Spark's scientific notation (``1.0E-4``) or a trailing ``.0``."""
    can_cast = F.abs(number).between(0.001, 9_999_999) & (number != F.rint(number))
    formatted = F.call_function(
        "format_number", number + 0.0, F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(can_cast, number.cast("string")).otherwise(formatted)
