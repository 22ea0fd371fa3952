"""Reader for river-mouth load workbooks, whose columns are mapped by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.sources import cells
from limnotrend.sources.files import FILE_COLUMNS
from limnotrend.sources.outputs import REASON
from limnotrend.sources.schemas import TABLES
from limnotrend.sources.workbooks import data_rows, read_sheets

WRONG_COLUMNS = "wrong_columns"

_COLUMNS = TABLES["river_loads"]


def _parse_cell(cell: Column, kind: str) -> Column:
    if kind == "string":
        return cells.name(cell)
    if kind == "int":
        return F.when(cells.number(cell).between(0, 9999), cells.whole_number(cell))
    return cells.number(cell)


def read_load_sheets(files_df: DataFrame) -> DataFrame:
    """Parse the first sheet of each workbook using the ``river_loads`` schema.

    Header names vary, so only their count can be validated. A file whose header row does not fill exactly
    the expected columns would be misread, so it yields a single row with a rejection reason.
    """
    has_expected_columns = F.sort_array(F.map_keys("header")) == F.sequence(
        F.lit(1), F.lit(len(_COLUMNS))
    )
    chunks_df = read_sheets(files_df, [1]).withColumns(
        {
            REASON: F.coalesce(REASON, F.when(~has_expected_columns, WRONG_COLUMNS)),
            "rows": F.when(has_expected_columns, F.col("rows")),
        }
    )
    parsed_cols = [
        _parse_cell(F.col("cells")[column_no], kind).alias(name)
        for column_no, (name, kind) in enumerate(_COLUMNS.items(), start=1)
    ]
    deduplicated_df = chunks_df.filter(
        F.col(REASON).isNull() | (F.col("chunk_no") == 1)
    )
    return data_rows(deduplicated_df).select(
        *FILE_COLUMNS, "row_no", *parsed_cols, REASON
    )
