"""Read many workbooks in a single Spark job.

A task parses each file into chunks of raw cells, each including its sheet's header row. Column lookup,
type conversion and cleaning then use native Spark expressions, with no shuffle by file.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from limnotrend.cluster import repartition_small_scan
from limnotrend.kernels.xlsx import Workbook
from limnotrend.sources.cells import Reader, as_text
from limnotrend.sources.files import FILE_COLUMNS
from limnotrend.sources.outputs import REASON

UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"

CHUNK_ROWS = 500
# Workbooks with more chunks than this are read twice (to validate, then to emit) instead of buffered in memory.
_MAX_BUFFERED_CHUNKS = 100

_CELLS_TYPE = pa.map_(
    pa.int32(),
    pa.struct([("text", pa.string()), ("number", pa.float64()), ("date", pa.date32())]),
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("delivered_at", pa.timestamp("us", "UTC")),
        ("sheet_no", pa.int32()),
        ("chunk_no", pa.int32()),
        (REASON, pa.string()),
        ("header", _CELLS_TYPE),
        ("rows", pa.list_(pa.struct([("row_no", pa.int32()), ("cells", _CELLS_TYPE)]))),
    ]
)


def _iter_chunks(content: bytes, sheets: Sequence[int] | None) -> Iterator[dict]:
    workbook = Workbook(content)
    for sheet_no in sheets or range(1, workbook.n_sheets + 1):
        if not 1 <= sheet_no <= workbook.n_sheets:
            yield {
                "sheet_no": sheet_no,
                "chunk_no": 1,
                REASON: MISSING_SHEET,
                "rows": [],
            }
            continue
        rows = workbook.rows(sheet_no)
        first_chunk = list(islice(rows, CHUNK_ROWS))
        header = first_chunk[0][1] if first_chunk and first_chunk[0][0] == 1 else {}
        for chunk_no, chunk_rows in enumerate(
            chain([first_chunk], batched(rows, CHUNK_ROWS)), start=1
        ):
            yield {
                "sheet_no": sheet_no,
                "chunk_no": chunk_no,
                "header": header,
                "rows": chunk_rows,
            }


def _read_chunks_or_reject(
    content: bytes, sheets: Sequence[int] | None
) -> Iterable[dict]:
    """Return a file's chunks, or a single rejection chunk if any of them cannot be read."""
    try:
        chunks = _iter_chunks(content, sheets)
        buffered_chunks = list(islice(chunks, _MAX_BUFFERED_CHUNKS))
        return (
            _iter_chunks(content, sheets) if sum(1 for _ in chunks) else buffered_chunks
        )
    except MemoryError:
        raise
    except Exception:
        # Each decompressor and parser raises its own exception types, and one corrupt file must not fail the job.
        return [{"chunk_no": 1, REASON: UNREADABLE, "rows": []}]


def _unpack_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        for chunk in _read_chunks_or_reject(file.pop("file_bytes"), file.pop("sheets")):
            buffer.append(file | chunk)
            n_rows += len(chunk["rows"]) + 1
            if n_rows >= CHUNK_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                buffer, n_rows = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def is_workbook() -> Column:
    """Return a predicate that matches files with an ``.xlsx`` extension."""
    return F.col("file_name").endswith(".xlsx")


def read_sheets(
    files_df: DataFrame, sheets: Sequence[int] | Column | None = None
) -> DataFrame:
    """Parse the workbooks in ``files_df`` into chunks. ``sheets`` lists 1-based sheet numbers and defaults to all.

    Each readable sheet yields one or more chunks, with its ``header`` and an array of ``rows``
    (``row_no``, ``cells``). Header and cells map a column number to a struct in which one of ``text``,
    ``number`` and ``date`` is set. An unreadable file or missing sheet yields one chunk with a ``reason``.
    """
    sheet_numbers = F.lit(
        sheets if sheets is None or isinstance(sheets, Column) else list(sheets)
    )
    workbooks_df = repartition_small_scan(files_df.where(is_workbook()))
    input_df = workbooks_df.select(
        *FILE_COLUMNS,
        "delivered_at",
        "file_bytes",
        sheet_numbers.cast("array<int>").alias("sheets")
    )
    return input_df.mapInArrow(_unpack_workbooks, from_arrow_schema(_CHUNK_SCHEMA))


def data_rows(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into rows with ``row_no`` and ``cells``, skipping the header. A rejected chunk yields one row."""
    rows_df = chunks_df.select("*", F.inline_outer("rows")).drop("rows")
    return rows_df.where((F.col("row_no") > 1) | F.col(REASON).isNotNull())


def find_columns_by_title(
    titles: Sequence[str], case_insensitive: Sequence[str] = ()
) -> Column:
    """Return, for each title, the numbers of all columns in a chunk with that header."""
    lowercase_titles = [title.lower() for title in case_insensitive]

    def find_columns(title: Column) -> Column:
        def matches_title(_: Column, cell: Column) -> Column:
            return (cell["text"] == title) | (
                F.lower(title).isin(lowercase_titles)
                & (F.lower(cell["text"]) == F.lower(title))
            )

        return F.sort_array(F.map_keys(F.map_filter("header", matches_title)))

    return F.transform(F.lit(list(titles)).cast("array<string>"), find_columns)


def non_blank_cells(columns: Column) -> Column:
    """Return a row's cells in the given columns, excluding those that are empty or contain only spaces."""
    cells = F.transform(columns, lambda column_no: F.col("cells")[column_no])
    return F.filter(
        cells, lambda cell: cell.isNotNull() & ~F.trim(cell["text"]).eqNullSafe("")
    )


def first_non_blank_cell(columns: Column) -> Column:
    """Return a row's cell for one header, taking the first non-blank cell if the header is duplicated."""
    return F.when(F.size(columns) > 1, F.get(non_blank_cells(columns), 0)).otherwise(
        F.col("cells")[F.get(columns, 0)]
    )


def read_columns(
    chunks_df: DataFrame,
    readers: Mapping[str, Reader],
    titles: Mapping[str, str],
    case_insensitive: Sequence[str] = (),
) -> DataFrame:
    """Return ``data_rows`` with one column per reader, parsed from the cell under that column's title."""
    positions = find_columns_by_title(
        [titles[name] for name in readers], [titles[name] for name in case_insensitive]
    )
    rows_df = data_rows(chunks_df.withColumn("_columns", positions)).withColumn(
        "_chosen", F.transform("_columns", first_non_blank_cell)
    )
    return rows_df.withColumns(
        {
            name: reader(F.col("_chosen")[i])
            for i, (name, reader) in enumerate(readers.items())
        }
    )


def scan_cells(
    files_df: DataFrame,
    sheet: int | None = None,
    skip_columns: Sequence[int] = (),
    text_columns: Sequence[int] = (),
) -> DataFrame:
    """Return one row per non-empty cell, and one row of kind "unreadable" per invalid workbook."""
    chunks_df = read_sheets(files_df, None if sheet is None else [sheet])
    rows_df = chunks_df.select("file_id", "sheet_no", REASON, F.inline_outer("rows"))
    cells_df = rows_df.select("*", F.explode_outer("cells").alias("column_no", "cell"))
    cell = F.col("cell")
    column_no = F.col("column_no")
    is_unreadable = F.col(REASON) == UNREADABLE
    is_text = cell["text"].isNotNull() | column_no.isin(list(text_columns))
    kind = (
        F.when(is_unreadable, UNREADABLE)
        .when(is_text, "text")
        .when(cell["date"].isNull(), "number")
        .otherwise("date")
    )
    return cells_df.where(
        is_unreadable | (column_no.isNotNull() & ~column_no.isin(list(skip_columns)))
    ).select(
        "file_id",
        "sheet_no",
        "row_no",
        "column_no",
        kind.alias("kind"),
        F.when(is_text, as_text(cell)).alias("text_value"),
        F.when(~is_text, cell["number"]).alias("number_value"),
        F.when(~is_text, cell["date"]).alias("date_value"),
    )
