"""The six themes of a release and their publication settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnotrend.operators.rules import rewrite_column
from limnotrend.plans import (
    fish,
    lake_chemistry,
    lake_sheets,
    loads,
    phytoplankton,
    river_chemistry,
)
from limnotrend.plans.chemistry import LAKE_VARIABLES, RIVER_VARIABLES
from limnotrend.plans.registers import station_list
from limnotrend.plans.run import Run
from limnotrend.sources.schemas import IDENTITY, LOADS, SITE, SITE_SERIES

Step = Callable[[Run], DataFrame]


@dataclass(frozen=True)
class Theme:
    """Configuration for computing a theme's results and its published station ids.

    ``ids`` returns ``water_id`` and its join keys; a site with two ids is published twice.
    ``series_ids`` overrides this lookup for the series table.
    """

    name: str
    inputs: Sequence[str]
    variables: Sequence[str]
    tests: Step
    trends: Step
    ids: Step
    series_ids: Step | None = None
    # The raw rows, for a theme whose series table repeats them and can therefore be skewed by station.
    raw_rows: Step | None = None
    # The key columns that identify a smoothed trend curve.
    curve: tuple[str, ...] = tuple(SITE_SERIES)
    category: str = "Station"
    # Columns that precede the ids in the status table.
    status_labels: tuple[str, ...] = ()
    # The default regional flag, published when the theme's data has none.
    regional: int | None = 0
    # Whether the series table keeps variables that are missing from the codebook.
    keeps_unlisted: bool = False
    # A variable published without a trend or test result, like the theme's unlisted variables.
    untested_variable: str | None = None
    # The rule set that lists stations whose results are withheld.
    withheld_by: str | None = None

    def tests_of(self, run: Run) -> DataFrame:
        """Return the theme's trend tests, reusing the table written by its own job if it is up to date."""
        return run.step(f"{self.name}_tests", lambda: self.tests(run), self.inputs)

    def trends_of(self, run: Run) -> DataFrame:
        """Return the theme's annual values and smoothed trends, reusing the stored table if it is up to date."""
        return run.step(f"{self.name}_trends", lambda: self.trends(run), self.inputs)


def _water_ids(identities_df: DataFrame, keys: list[str]) -> DataFrame:
    return identities_df.select(*keys, F.col("station_id").alias("water_id"))


def _lake_identities(run: Run) -> DataFrame:
    columns = [*SITE, *IDENTITY, "regional"]
    return run.table(
        "lake_identities",
        lambda: lake_sheets.get_samples(run).select(columns).distinct(),
    )


def _lake_ids(run: Run) -> DataFrame:
    return _water_ids(_lake_identities(run).drop("regional").distinct(), SITE)


def _lake_programme_ids(run: Run) -> DataFrame:
    return _water_ids(_lake_identities(run), [*SITE, "regional"])


def _fish_theme(fishery: fish.Fishery, withheld_by: str | None = None) -> Theme:
    def get_ids(run: Run) -> DataFrame:
        raw_ids_df = (
            run.input(fishery.name)
            .select(*SITE, "station_id", "water_body_id")
            .distinct()
        )
        corrected_df = rewrite_column(
            raw_ids_df, run.input("corrections"), "station_id", f"{fishery.name}_id"
        )
        return _water_ids(corrected_df.distinct(), SITE)

    return Theme(
        fishery.name,
        inputs=[fishery.name],
        variables=fishery.measures,
        tests=lambda run: fish.run_tests(run.input(fishery.name), fishery, run.method),
        trends=lambda run: fish.fit_trends(
            run.input(fishery.name), fishery, run.method
        ),
        ids=get_ids,
        keeps_unlisted=True,
        untested_variable=fishery.species_count,
        withheld_by=withheld_by,
    )


LAKE_CHEMISTRY = Theme(
    "lake_chemistry",
    inputs=lake_sheets.INPUTS,
    variables=LAKE_VARIABLES,
    tests=lambda run: lake_chemistry.run_tests(lake_chemistry.series_of(run)),
    trends=lambda run: lake_chemistry.fit_trends(lake_chemistry.series_of(run)),
    ids=_lake_ids,
    series_ids=_lake_programme_ids,
)
LAKE_PHYTOPLANKTON = Theme(
    "lake_phytoplankton",
    inputs=lake_sheets.INPUTS,
    variables=phytoplankton.VARIABLES,
    tests=lambda run: phytoplankton.run_tests(phytoplankton.series_of(run)),
    trends=lambda run: phytoplankton.fit_trends(phytoplankton.series_of(run)),
    ids=_lake_ids,
    series_ids=_lake_programme_ids,
    curve=(*SITE_SERIES, "regional"),
    keeps_unlisted=True,
)
RIVER_CHEMISTRY = Theme(
    "river_chemistry",
    inputs=river_chemistry.INPUTS,
    variables=RIVER_VARIABLES,
    tests=lambda run: river_chemistry.analyse(run, river_chemistry.run_tests),
    trends=lambda run: river_chemistry.analyse(run, river_chemistry.fit_trends),
    ids=lambda run: _water_ids(river_chemistry.get_identities(run), SITE),
)
LAKE_FISH = _fish_theme(fish.LAKE_FISH, withheld_by="hide_lake")
RIVER_FISH = _fish_theme(fish.RIVER_FISH)
RIVER_MOUTH_LOAD = Theme(
    "river_mouth_load",
    inputs=loads.INPUTS,
    variables=[*LOADS, loads.FLOW_VARIABLE],
    tests=lambda run: loads.run_tests(loads.get_monitored_years(run)),
    trends=loads.get_trends,
    ids=lambda run: _water_ids(
        station_list(run.input("station_lists"), "mouth"), ["station"]
    ),
    raw_rows=loads.get_monitored_years,
    curve=tuple(loads.MOUTH_SERIES),
    category="Flodmynning",
    status_labels=("station",),
    regional=None,
)

SAMPLE_THEMES = (LAKE_CHEMISTRY, LAKE_PHYTOPLANKTON, RIVER_CHEMISTRY)
FISH_THEMES = (LAKE_FISH, RIVER_FISH)
THEMES = (*SAMPLE_THEMES, *FISH_THEMES, RIVER_MOUTH_LOAD)

# The themes in each merged delivery. The river-mouth status table has an extra column, so it is published separately.
STATUS_DELIVERIES = {
    "lake": (LAKE_CHEMISTRY, LAKE_PHYTOPLANKTON, LAKE_FISH),
    "river": (RIVER_CHEMISTRY, RIVER_FISH),
}
SERIES_DELIVERIES = {
    **STATUS_DELIVERIES,
    "river": (RIVER_CHEMISTRY, RIVER_FISH, RIVER_MOUTH_LOAD),
}
