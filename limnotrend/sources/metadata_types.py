"""Type inference for the metadata columns of monitoring sheets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.functions.text import missing_to_null
from limnotrend.operators.joins import with_group_aggregates
from limnotrend.sources import cells
from limnotrend.sources.monitoring_sheets import (
    ROW_ADDRESS,
    map_values_by_title,
    group_columns_by_title,
)
from limnotrend.sources.outputs import REASON
from limnotrend.sources.workbooks import read_columns

# A column is inferred as the first of these types that parses all its values, falling back to string.
_TYPE_READERS = {"boolean": cells.boolean, "double": cells.decimal, "date": cells.date}


def _metadata_cells(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks to one row per metadata ``cell`` below the header; a chunk's empty column yields one null cell."""

    def build_column_struct(column_no: Column) -> Column:
        data_cells = F.transform(
            "rows", lambda row: F.when(row["row_no"] > 1, row["cells"][column_no])
        )
        return F.struct(
            column_no.alias("column_no"),
            F.col("header")[column_no]["text"].alias("header"),
            F.array_compact(data_cells).alias("cells"),
        )

    metadata_cols = F.inline(
        F.transform(F.expr("sequence(1, first_measure - 1)"), build_column_struct)
    )
    valid_df = chunks_df.filter(F.col(REASON).isNull())
    return valid_df.select("file_id", "folder", "sheet_no", metadata_cols).withColumn(
        "cell", F.explode_outer("cells")
    )


def _has_value(cell: Column) -> Column:
    return cell.isNotNull() & (
        cell["text"].isNull() | missing_to_null(F.trim(cell["text"])).isNotNull()
    )


def _narrowest_type(cell: Column) -> Column:
    is_missing = ~_has_value(cell)
    candidate_types = [
        F.when(F.bool_and(is_missing | parse(cell).isNotNull()), dtype)
        for dtype, parse in _TYPE_READERS.items()
    ]
    return F.coalesce(*candidate_types, F.lit("string")).alias("guessed_type")


def guess_metadata_types(chunks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each sheet's metadata columns, returned with their ``header`` and ``n_values``."""
    by_column = _metadata_cells(chunks_df).groupBy(
        "file_id", "folder", "sheet_no", "column_no", "header"
    )
    return by_column.agg(
        F.count_if(_has_value(F.col("cell"))).alias("n_values"),
        _narrowest_type(F.col("cell")),
    )


def common_metadata_types(chunks_df: DataFrame, n_columns: int) -> dict[str, str]:
    """Map the ``n_columns`` lowercased metadata headers found in the most files to their narrowest inferred types."""
    by_header = (
        _metadata_cells(chunks_df)
        .dropna(subset=["header"])
        .groupBy(F.lower("header").alias("title"))
    )
    types_df = by_header.agg(
        _narrowest_type(F.col("cell")), F.count_distinct("file_id").alias("n_files")
    )
    return dict(
        types_df.orderBy(F.desc("n_files"), "title").drop("n_files").take(n_columns)
    )


def typed_metadata(
    chunks_df: DataFrame, headers: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Parse the metadata of each sheet row into typed columns.

    ``headers`` maps column names to lowercase headers, and ``types`` maps those headers to types.
    Values under any other metadata header are kept as strings in the ``other_metadata`` map.
    """
    parsers = {
        **_TYPE_READERS,
        "string": lambda cell: missing_to_null(F.trim(cells.as_text(cell))),
    }
    metadata_groups = group_columns_by_title(
        F.map_filter("header", lambda column_no, _: column_no < F.col("first_measure"))
    )
    with_unmapped_df = chunks_df.withColumn(
        "_others",
        F.filter(metadata_groups, lambda group: ~F.lower(group["title"]).isin(*types)),
    )
    parsed_df = read_columns(
        with_unmapped_df,
        {name: parsers[types[header]] for name, header in headers.items()},
        headers,
        list(headers),
    )
    other_metadata = F.map_filter(
        map_values_by_title(F.col("_others"), parsers["string"]),
        lambda _, text: text.isNotNull(),
    )
    return parsed_df.select(
        *ROW_ADDRESS,
        *headers,
        F.when(F.size(other_metadata) > 0, other_metadata).alias("other_metadata"),
        REASON
    )


def flag_type_conflicts(types_df: DataFrame) -> DataFrame:
    """Add a ``clash`` flag for columns whose inferred type differs between a folder's files, ignoring empty columns."""
    observed_type = F.when(F.col("n_values") > 0, F.col("guessed_type"))
    has_conflict = F.coalesce(
        F.min(observed_type) != F.max(observed_type), F.lit(False)
    ).alias("clash")
    return with_group_aggregates(
        types_df, ["folder", "sheet_no", "header"], has_conflict
    )
