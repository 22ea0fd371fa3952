"""User-configurable analysis settings."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from limnotrend.functions.dates import MAX_STEP
from limnotrend.operators.periods import (
    ACTIVE_FROM,
    MIN_PERIOD_YEARS,
    keep_active_series,
    keep_long_periods,
)
from limnotrend.plans.chemistry import MICROGRAMS_PER_MILLIGRAM


def _setting(default: float, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Method:
    """Analysis settings. Defaults match the published release; stored results are reused only if settings match."""

    keep_doubtful: bool = _setting(
        False, "use results that the laboratory put in brackets"
    )
    max_step: int = _setting(
        MAX_STEP, "the longest step in years that does not start a new period"
    )
    min_period_years: int = _setting(
        MIN_PERIOD_YEARS, "how many sampled years a period needs to count"
    )
    active_from: int = _setting(
        ACTIVE_FROM, "the year that fish and plankton series must reach"
    )
    silicon_factor: float = _setting(
        MICROGRAMS_PER_MILLIGRAM, "what silicon in mg/l is multiplied by"
    )

    def __post_init__(self) -> None:
        if self.max_step < 1 or self.min_period_years < 1 or self.silicon_factor <= 0:
            raise ValueError(
                f"The step, the period length and the silicon factor must be positive: {self}"
            )

    def long_periods(self, series: DataFrame) -> DataFrame:
        """Drop periods with fewer than ``min_period_years`` sampled years from each series."""
        return keep_long_periods(
            series, max_step=self.max_step, min_length=self.min_period_years
        )

    def long_and_active(self, series: DataFrame) -> DataFrame:
        """Drop short periods, then keep only the series that still extend to ``active_from`` or later."""
        return keep_active_series(
            self.long_periods(series), active_from=self.active_from
        )


PUBLISHED = Method()
