"""Copy the input tables, injecting nulls, edge cases and duplicates. All altered values are synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from limnotrend.sources.schemas import (
    INDICES,
    LAKE_FISH_MEASURES,
    LAKE_MEASURES,
    LOADS,
    RIVER_FISH_MEASURES,
    TABLES,
    TAXA,
)

NAN, INFINITY = float("nan"), float("inf")

UNIQUE_COLUMNS = {"line_no", "rule_no", "file_id", "variable_name"}
NON_NULL_COLUMNS = {
    "sample_id",
    "source_file",
    "delivered_at",
    "list_name",
    "rule_set",
    "old_value",
    *UNIQUE_COLUMNS,
}
EDGE_CASE_NUMBERS = [
    "-0",
    "1e3",
    "1,5,7",
    ".5",
    "5.",
    "x-4,5y",
    "< 0,25",
    "[ 3 ]",
    "[2] x",
    " [<1]",
]
EDGE_CASE_CELLS = [*EDGE_CASE_NUMBERS, "", " ", "-", "<", "٣", "NaN"]
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys([*LAKE_MEASURES, *INDICES, *TAXA], EDGE_CASE_CELLS),
    **dict.fromkeys(
        [*LAKE_FISH_MEASURES, *RIVER_FISH_MEASURES, *LOADS, "mean_flow"],
        [NAN, INFINITY, -0.0, -1.5],
    ),
    **dict.fromkeys(["north", "east", "lon", "lat", "area_km2"], [NAN, 0.0, -0.0]),
    **dict.fromkeys(
        ["min_depth", "max_depth", "max_depth_m"], [NAN, -1.0, 2.0, INFINITY]
    ),
    **dict.fromkeys(["sample_year", "survey_year", "load_year"], [0, -5, 1900, 2100]),
    **dict.fromkeys(
        ["station", "station_id", "water_body_id", "basin"],
        ["", 'a "b", c\nd ', "😀", "￮"],
    ),
    "sample_month": [-1, 0, 13, 2**31 - 1],
}
MUTATION_RATE = 0.004
DUPLICATE_RATE = 0.004


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name not in ("codebook", "delivery_files"):
            table = _inject_dirty_data(table, rng)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _inject_dirty_data(table: pa.Table, rng: random.Random) -> pa.Table:
    rows = table.to_pylist()
    for column in table.column_names:
        if column not in NON_NULL_COLUMNS:
            for row in rng.sample(rows, max(3, int(len(rows) * MUTATION_RATE))):
                row[column] = rng.choice(
                    [None, None, *EDGE_CASES_BY_COLUMN.get(column, [])]
                )
    duplicates = (
        rng.choices(rows, k=max(3, int(len(rows) * DUPLICATE_RATE)))
        + [rng.choice(rows)] * 25
    )
    for unique_id, row in enumerate(duplicates, start=10**6):
        rows.append(row | {column: unique_id for column in UNIQUE_COLUMNS & row.keys()})
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)
