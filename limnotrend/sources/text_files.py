"""Decode and parse delivered text files with Spark's built-in string functions.

Spark's CSV source is unsuitable here: it assumes the same column order for all files, does not number
records, and silently turns undecodable bytes into replacement characters.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnotrend.cluster import repartition_small_scan
from limnotrend.functions.measurements import cell_value
from limnotrend.functions.text import (
    parse_decimal_point,
    parse_iso_date,
    parse_whole_number,
    trimmed_or_null,
    missing_to_null,
)
from limnotrend.sources import headers
from limnotrend.sources.files import FILE_COLUMNS
from limnotrend.sources.outputs import REASON

UNDECODABLE = "undecodable"
WRONG_FIELD_COUNT = "wrong_field_count"

# Windows-1252 differs from ISO-8859-1 only in these bytes, five of which it leaves undefined.
_WINDOWS_1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
# Matches raw bytes that form complete 16-bit code units with no unpaired surrogates.
_VALID_UTF16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_PARSERS = {
    "int": parse_whole_number,
    "double": parse_decimal_point,
    "string": lambda text: text,
}
_LINES_PER_TASK = 10_000


def decode_text(content: Column, encoding: str) -> Column:
    """Decode file content and strip the byte-order mark. Return null if the bytes are invalid in the encoding."""
    latin1 = F.decode(content, "ISO-8859-1")
    match encoding.upper():
        case "UTF-8":
            text = F.try_validate_utf8(content.cast("string"))
        case "UTF-16LE":
            text = F.decode(F.when(latin1.rlike(_VALID_UTF16LE), content), "UTF-16LE")
        case "ISO-8859-1":
            text = latin1
        case "WINDOWS-1252":
            defined = "".join(
                byte for byte, character in _WINDOWS_1252.items() if character
            )
            undefined = "".join(
                byte for byte, character in _WINDOWS_1252.items() if not character
            )
            text = F.when(
                ~latin1.rlike(f"[{undefined}]"),
                F.translate(latin1, defined, "".join(_WINDOWS_1252.values())),
            )
        case _:
            raise ValueError(f"Unsupported encoding: {encoding}")
    return F.ltrim(text, F.lit("\ufeff"))


@dataclass(frozen=True)
class CsvFormat:
    """Format of a delivered CSV file: its encoding, and the header and type of each column to read."""

    encoding: str
    headers: Mapping[str, str]
    types: Mapping[str, str]
    trim: bool = False


def _field_pattern(csv_format: CsvFormat) -> str:
    padding = " *+" if csv_format.trim else ""
    return f'(?:{padding}"{_IN_QUOTES}"?)?{_UNQUOTED}'


def _split_records(text: Column, csv_format: CsvFormat) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    field = _field_pattern(csv_format)
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"({field}(?:,{field})*+)(?:\r?\n|\z)")), ""
    )


def _split_fields(record: Column, csv_format: CsvFormat) -> Column:
    """Split a CSV record into fields and unquote them."""
    maybe_trim = F.trim if csv_format.trim else lambda text: text

    def unquote(text: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(text, f'(?s)"({_IN_QUOTES})"?(.*)', group)
            for group in (1, 2)
        )
        content = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return F.when(text.startswith('"'), maybe_trim(content)).otherwise(text)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_field_pattern(csv_format)})")
    )
    return F.transform(fields, lambda text: unquote(maybe_trim(text)))


def read_csv_records(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse CSV files into typed rows, numbered by ``record_no`` within each file. Columns are resolved by header.

    A record whose field count differs from the header's, or a file that cannot be decoded, yields a row
    with a rejection reason instead of values. Malformed records are preserved in ``rejected_text``.
    A single task splits each file into records, which are repartitioned so large files are parsed in parallel.
    """
    records = _split_records(
        decode_text(F.col("file_bytes"), csv_format.encoding), csv_format
    )
    positions = F.transform(
        F.lit(list(csv_format.headers.values())),
        lambda title: F.array_position("_header", title),
    )
    records_df = (
        files_df.select(*FILE_COLUMNS, records.alias("_records"))
        .withColumn("_header", _split_fields(F.get("_records", 0), csv_format))
        .select(
            *FILE_COLUMNS,
            "_records",
            F.col("_records").isNull().alias("_undecodable"),
            F.size("_header").alias("_width"),
            positions.cast("array<int>").alias("_positions"),
        )
        .select("*", F.posexplode_outer("_records").alias("record_no", "_record"))
        .drop("_records")
        .filter("record_no > 0 OR _undecodable")
        .repartition("file_id", F.expr(f"record_no DIV {_LINES_PER_TASK}"))
        .withColumn("_fields", _split_fields(F.col("_record"), csv_format))
    )
    field_count_matches = F.size("_fields") == F.col("_width")
    selected_fields = F.transform(
        "_positions", lambda position: missing_to_null(F.get("_fields", position - 1))
    )
    reason = F.when(F.col("_undecodable"), UNDECODABLE).when(
        ~field_count_matches, WRONG_FIELD_COUNT
    )
    return records_df.withColumns(
        {REASON: reason, "_wanted": F.when(field_count_matches, selected_fields)}
    ).select(
        *FILE_COLUMNS,
        "record_no",
        *[
            _PARSERS[csv_format.types[name]](F.col("_wanted")[i]).alias(name)
            for i, name in enumerate(csv_format.headers)
        ],
        REASON,
        F.when(F.col(REASON).isNotNull(), F.col("_record")).alias("rejected_text"),
    )


def repair_split_records(files_df: DataFrame, encoding: str = "UTF-16LE") -> DataFrame:
    """Parse tab-separated files, repairing records split across two lines by a line break inside a field.

    A line is malformed if its field count differs from the header's. Consecutive malformed lines are
    concatenated in pairs. Returns ``line_no``, ``repaired``, ``header`` and ``fields``, plus a rejection
    reason for undecodable files and records that are still malformed.
    """
    lines = F.split(
        F.regexp_replace(decode_text(F.col("file_bytes"), encoding), r"\r?\n\z", ""),
        r"\r?\n",
    )
    line_no = F.col("line_no")
    is_malformed = F.col("_broken")
    lines_df = (
        repartition_small_scan(files_df)
        .select(*FILE_COLUMNS, lines.alias("_lines"))
        .withColumn(
            "header", F.split(F.regexp_replace(F.col("_lines")[0], r"\t\z", ""), "\t")
        )
        .select(
            *FILE_COLUMNS,
            "header",
            F.posexplode_outer("_lines").alias("line_no", "_line"),
        )
        .filter(~line_no.eqNullSafe(0))
        .withColumns(
            {
                "line_no": line_no + 1,
                "_broken": F.size(F.split("_line", "\t")) != F.size("header"),
            }
        )
    )
    # Only a file's malformed lines must share a partition. Valid lines are partitioned by line number range.
    line_bucket = F.when(~is_malformed, F.floor(line_no / _LINES_PER_TASK))
    window = Window.partitionBy("file_id", "_stretch").orderBy(line_no)
    is_run_start = ~F.lag(line_no).over(window).eqNullSafe(line_no - 1)
    continuation = F.when(
        is_malformed & (F.lead(line_no).over(window) == line_no + 1),
        F.lead("_line").over(window),
    )
    records_df = (
        lines_df.withColumn("_stretch", line_bucket)
        .withColumns(
            {"_run_start": F.when(is_run_start, line_no), "_continuation": continuation}
        )
        .withColumn("_run_start", F.max("_run_start").over(window))
        .filter("_broken IS NOT TRUE OR (line_no - _run_start) % 2 = 0")
        .withColumn(
            "fields",
            F.split(F.concat("_line", F.coalesce("_continuation", F.lit(""))), "\t"),
        )
    )
    reason = F.when(line_no.isNull(), UNDECODABLE).when(
        F.size("fields") != F.size("header"), WRONG_FIELD_COUNT
    )
    is_repaired = F.col("_continuation").isNotNull()
    return records_df.select(
        *FILE_COLUMNS,
        line_no,
        is_repaired.alias("repaired"),
        "header",
        "fields",
        reason.alias(REASON),
    )


def text_export_measurements(
    records_df: DataFrame, first_measure: int, keep_doubtful: bool = False
) -> DataFrame:
    """Unpivot repaired records to one row per non-null measure. A rejected record yields a single row."""

    def get_field(column: str) -> Column:
        return F.get(
            "fields", F.array_position("header", headers.SAMPLE[column]).cast("int") - 1
        )

    is_rejected = F.col(REASON).isNotNull()
    values = F.transform(
        F.slice(F.when(~is_rejected, F.col("fields")), first_measure, F.size("header")),
        lambda cell, index: F.struct(
            (index + first_measure).alias("column_no"),
            F.col("header")[index + first_measure - 1].alias("measure"),
            cell_value(cell, keep_doubtful).alias("value"),
        ),
    )
    samples_df = records_df.withColumns(
        {
            "station": trimmed_or_null(get_field("station")),
            "sample_date": parse_iso_date(get_field("sample_date")),
            "rejected_text": F.when(is_rejected, F.array_join("fields", "\t")),
        }
    )
    sample_columns = ["repaired", "station", "sample_date"]
    return (
        samples_df.select(
            *FILE_COLUMNS,
            "line_no",
            *sample_columns,
            REASON,
            "rejected_text",
            F.inline_outer(values),
        )
        .filter(F.col("value").isNotNull() | is_rejected)
        .select(
            *FILE_COLUMNS,
            "line_no",
            "column_no",
            *sample_columns,
            "measure",
            "value",
            REASON,
            "rejected_text",
        )
    )
