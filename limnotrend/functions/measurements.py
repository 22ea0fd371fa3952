"""Parse laboratory results from source spreadsheet cells.

``1,5`` and ``1.5`` are plain results, ``<0,5`` is a result below that detection limit, and ``[1,2]`` is
a result flagged as doubtful by the laboratory.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnotrend.functions.expressions import quote_column_name

MEASURED = "measured"
BELOW_LIMIT = "below_limit"
DOUBTFUL = "doubtful"
UNREADABLE = "unreadable"
STATES = (MEASURED, BELOW_LIMIT, DOUBTFUL, UNREADABLE)

# File name prefixes of the regional monitoring programmes.
REGIONAL_PROGRAMMES = ("RMÖ", "SRK")

_NUMBER = r"(-?[0-9]+(?:[.,][0-9]+)?)"
_BRACKETED_NUMBER = rf"\A[\[\] ]*{_NUMBER}[\[\] ]*\z"


def _as_double(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).cast("double")


def _extract_number(cell: Column, pattern: str = _NUMBER) -> Column:
    return _as_double(F.get(F.regexp_extract_all(cell, F.lit(pattern)), 0))


def _starts_with(cell: Column, prefix: str) -> Column:
    return F.ltrim(cell).startswith(prefix)


def _starts_with_digit(cell: Column) -> Column:
    return (cell >= "0") & (cell < chr(ord("9") + 1))


def has_value(cell: Column) -> Column:
    """Check whether ``cell_value`` would return a number, without parsing it."""
    return _starts_with_digit(cell) | (cell.rlike("[0-9]") & ~_starts_with(cell, "["))


def cell_state(cell: Column) -> Column:
    """Classify a cell as one of ``STATES``, or return null for a null cell."""
    return (
        F.when(_starts_with(cell, "["), DOUBTFUL)
        .when(~cell.rlike("[0-9]"), UNREADABLE)
        .when(_starts_with(cell, "<"), BELOW_LIMIT)
        .when(cell.isNotNull(), MEASURED)
    )


def cell_value(cell: Column, keep_doubtful: bool = False) -> Column:
    """Parse the first number in a cell, halving it if it is a detection limit.

    Doubtful results become null unless ``keep_doubtful`` is set and the brackets contain a plain number.
    """
    doubtful_value = _extract_number(cell, _BRACKETED_NUMBER) if keep_doubtful else None
    multiplier = F.when(_starts_with(cell, "<"), 0.5).otherwise(1.0)
    # Fast paths come first: nearly every cell is null or starts with a digit.
    return (
        F.when(cell.isNull(), None)
        .when(_starts_with_digit(cell), _as_double(F.regexp_extract(cell, _NUMBER, 1)))
        .when(_starts_with(cell, "["), doubtful_value)
        .otherwise(_extract_number(cell) * multiplier)
    )


def cell_values(measure_cols: Sequence[str], keep_doubtful: bool = False) -> Column:
    """Apply ``cell_value`` to multiple columns and return the results as an array.

    A single array transform is about twice as fast as one expression per column, because the
    generated code for twenty columns is too large for the JVM to compile.
    """
    cells = F.expr(f"array({', '.join(map(quote_column_name, measure_cols))})")
    return F.transform(cells, lambda cell: cell_value(cell, keep_doubtful))


def detection_limit(cell: Column) -> Column:
    """Extract the detection limit from a below-limit result, or return null for any other cell."""
    return F.when(_starts_with(cell, "<"), _extract_number(cell))


def file_prefix(file_name: Column) -> Column:
    """Extract the programme prefix before the first underscore in a file name, or null if there is no underscore."""
    return F.when(file_name.contains("_"), F.substring_index(file_name, "_", 1))


def regional_flag(
    file_name: Column, programmes: Sequence[str] = REGIONAL_PROGRAMMES
) -> Column:
    """Return 1 if the file belongs to a regional programme, otherwise 0."""
    return F.when(file_prefix(file_name).isin(*programmes), 1).otherwise(0)
