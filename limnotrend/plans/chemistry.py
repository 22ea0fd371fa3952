"""Lake and river chemistry variables, harmonised across five decades of laboratory methods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.functions.dates import null_before
from limnotrend.operators.columns import with_missing_columns
from limnotrend.sources.schemas import LAKE_MEASURES

SURFACE_VARIABLES = [
    "inorganic_n",
    "tot_n",
    "tot_p",
    "po4_p",
    "toc",
    "alkalinity",
    "secchi",
    "si",
    "so4",
    "ph",
    "abs_420",
]
LAKE_VARIABLES = [*SURFACE_VARIABLES, "oxygen"]
RIVER_VARIABLES = [name for name in SURFACE_VARIABLES if name != "secchi"]

# The first year and month in which total nitrogen by combustion (TNb) is considered reliable.
TNB_VALID_FROM = (2009, 10)
MICROGRAMS_PER_MILLIGRAM = 1000.0


def harmonise_methods(
    samples: DataFrame, silicon_factor: float = MICROGRAMS_PER_MILLIGRAM
) -> DataFrame:
    """Derive chemistry variables from the cleaned measures, using the best method available for each sample."""
    nitrate = F.col("no2_no3_n")
    valid_tnb = null_before(
        F.col("tot_n_tnb"), F.col("sample_year"), F.col("sample_month"), TNB_VALID_FROM
    )
    return with_missing_columns(
        samples, dict.fromkeys(LAKE_MEASURES, "double")
    ).withColumns(
        {
            "inorganic_n": nitrate + F.col("nh4_n"),
            "tot_n": F.coalesce(
                valid_tnb, F.col("kjeldahl_n") + nitrate, "tot_n_ps", "tot_n"
            ),
            "alkalinity": F.coalesce("alk_acid", "alk"),
            "secchi": F.coalesce("secchi_scope", "secchi_no_scope", "secchi"),
            "si": F.col("si") * silicon_factor,
        }
    )
