"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from limnotrend.plans import (
    audits,
    exports,
    fish,
    from_files,
    ingest,
    laboratory,
    lake_chemistry,
    lake_sheets,
    load_studies,
    loads,
    phytoplankton,
    provenance,
    registers,
    release,
    river_chemistry,
)
from limnotrend.streaming import refresh, samples, workbooks

MODULES = (
    ingest,
    lake_sheets,
    lake_chemistry,
    phytoplankton,
    river_chemistry,
    fish,
    loads,
    load_studies,
    registers,
    exports,
    release,
    from_files,
    audits,
    provenance,
    laboratory,
    workbooks,
    samples,
    refresh,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported in each module's ``__all__``, keyed by name."""
    return {
        name: getattr(module, name) for module in MODULES for name in module.__all__
    }
