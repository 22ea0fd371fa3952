"""Data lineage from the source samples to the published series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from limnotrend.cluster import run_concurrently, materialise
from limnotrend.operators.copies import COPIES, repeat_rows
from limnotrend.operators.joins import append_labelled
from limnotrend.operators.periods import assign_periods
from limnotrend.plans import lake_chemistry, river_chemistry
from limnotrend.plans.chemistry import LAKE_VARIABLES, RIVER_VARIABLES
from limnotrend.plans.lake_sheets import get_samples
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import SITE, SITE_SERIES

__all__ = ["observation_periods"]

_SAMPLE = ["sample_id", *SITE, "year"]


def _with_periods(run: Run, samples: DataFrame, variables: Sequence[str]) -> DataFrame:
    wide = samples.select(*_SAMPLE, *variables)
    return assign_periods(
        wide, SITE, "year", run.method.max_step, run.method.min_period_years, variables
    )


def _lake_observations(run: Run) -> DataFrame:
    samples = lake_chemistry.seasonal_samples(get_samples(run), run.method).select(
        *_SAMPLE, *LAKE_VARIABLES, COPIES
    )
    return _with_periods(
        run, repeat_rows(materialise(samples, "lake-observations")), LAKE_VARIABLES
    )


def _river_observations(run: Run) -> DataFrame:
    return _with_periods(
        run, river_chemistry.get_observations(run, stored=True), RIVER_VARIABLES
    )


def observation_periods(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    drop_short: bool = False,
    method: Method = PUBLISHED,
) -> DataFrame:
    """Assign each lake and river chemistry observation to its continuous sampling period.

    ``period`` numbers all periods in a series, and ``n_year_period`` is the number of years in the period.
    ``kept_period`` numbers only the periods long enough to publish and is null for the rest; set
    ``drop_short`` to filter those rows out. For lakes, December is assigned to the following year.
    """
    run = Run(spark, input_dir, output_dir, method)
    lakes, rivers = run_concurrently(
        spark, [lambda: _lake_observations(run), lambda: _river_observations(run)]
    )
    observations = append_labelled(
        "theme", {"lake_chemistry": lakes, "river_chemistry": rivers}
    )
    filtered = (
        observations.dropna(subset=["kept_period"]) if drop_short else observations
    )
    return filtered.selectExpr(
        "theme",
        "sample_id",
        *SITE_SERIES,
        "year",
        "value",
        "period",
        "n_years AS n_year_period",
        "kept_period"
    )
