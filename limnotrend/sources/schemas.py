"""Schemas of the input tables."""

from collections.abc import Mapping

from limnotrend.functions.expressions import quote_column_name

# Series are keyed by station name and coordinates: lake names are not unique, and a site may have two ids or none.
SITE = ["station", "north", "east"]
VISIT = [*SITE, "sample_date"]
SITE_SERIES = [*SITE, "variable"]
IDENTITY = ["site_id", "station_id", "water_body_id"]

RIVER_MEASURES = [
    "no2_no3_n",
    "nh4_n",
    "kjeldahl_n",
    "tot_n_tnb",
    "tot_n_ps",
    "tot_p",
    "po4_p",
    "toc",
    "alk_acid",
    "si",
    "so4",
    "ph",
    "abs_420",
]
LAKE_MEASURES = [
    *RIVER_MEASURES,
    "tot_n",
    "alk",
    "secchi_scope",
    "secchi_no_scope",
    "secchi",
    "oxygen",
    "chlorophyll",
]
INDICES = ["biovolume"]
TAXA = [
    "cyanobacteria",
    "bacillariophyta",
    "charophyta",
    "chlorophyta",
    "chrysophyceae",
    "cryptophyta",
    "dinophyceae",
    "euglenophyceae",
    "haptophyta",
    "raphidophyceae",
    "synurophyceae",
    "xanthophyceae",
    "other_taxa",
]
LOADS = ["tot_n_ton", "po4_p_ton", "tot_p_ton", "toc_ton", "inorganic_n_ton"]
LAKE_FISH_MEASURES = [
    "npue_total",
    "npue_perch",
    "npue_pike",
    "npue_roach",
    "npue_char",
    "lake_species",
]
RIVER_FISH_MEASURES = [
    "salmon_density",
    "trout_density",
    "total_density",
    "river_species",
]

DEPTHS = ["min_depth", "max_depth"]
TAXA_DEPTHS = ["min_depth_m", "max_depth_m"]
LAKE_SHEETS = ["lake_chemistry", "plankton_indices", "plankton_taxa"]


def _sheet_schema(
    depth_columns: list[str], measure_columns: list[str]
) -> dict[str, str]:
    return {
        "sample_id": "bigint",
        "source_file": "string",
        "delivered_at": "timestamp",
        "site_id": "bigint",
        "station_id": "string",
        "station": "string",
        "north": "double",
        "east": "double",
        "water_body_id": "string",
        "sample_date": "date",
        "sample_year": "int",
        "sample_month": "int",
        **dict.fromkeys(depth_columns, "double"),
        "remark": "string",
        **dict.fromkeys(measure_columns, "string"),
    }


def _catch_schema(measure_columns: list[str]) -> dict[str, str]:
    return {
        "line_no": "bigint",
        **dict.fromkeys(["station", "station_id", "water_body_id"], "string"),
        "survey_year": "int",
        **dict.fromkeys(["north", "east", "lat", "lon", *measure_columns], "double"),
    }


TABLES = {
    "lake_chemistry": _sheet_schema(DEPTHS, LAKE_MEASURES),
    "plankton_indices": _sheet_schema(DEPTHS, INDICES),
    "plankton_taxa": _sheet_schema(TAXA_DEPTHS, TAXA),
    "river_chemistry": _sheet_schema(DEPTHS, RIVER_MEASURES),
    "river_loads": {
        **dict.fromkeys(["sea_area", "basin", "station"], "string"),
        "load_year": "int",
        **dict.fromkeys(["area_km2", "mean_flow", *LOADS], "double"),
    },
    "lake_fish": _catch_schema(LAKE_FISH_MEASURES),
    "river_fish": _catch_schema(RIVER_FISH_MEASURES),
    "station_lists": {
        "line_no": "bigint",
        **dict.fromkeys(
            ["list_name", "station_id", "station", "water_body_id"], "string"
        ),
        "lon": "double",
        "lat": "double",
        "region_name": "string",
    },
    "corrections": {
        "rule_no": "bigint",
        "rule_set": "string",
        "old_value": "string",
        "new_value": "string",
    },
    "codebook": {"variable_name": "string", "variable_id": "string"},
    "variable_metadata": dict.fromkeys(
        ["variable_id", "topic", "unit_name", "explanation"], "string"
    ),
    "delivery_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "delivered_at": "timestamp",
        "file_bytes": "binary",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quote_column_name(name)} {dtype}" for name, dtype in schema.items()
    )
