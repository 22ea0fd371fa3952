"""Column expressions for months, seasons and continuous sampling periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnotrend.functions.expressions import let

# Maximum difference between successive sampled years in a period; allows two consecutive missing years.
MAX_STEP = 3


def has_valid_year_month(year: Column, month: Column) -> Column:
    """Check that the year is non-null and the month is between 1 and 12. Never returns null."""
    return year.isNotNull() & month.isNotNull() & month.between(1, 12)


def season(month: Column) -> Column:
    """Map a month to its season: 1 for winter (December to February), 2 for spring, 3 for summer, 4 for autumn."""
    return (F.floor(month % 12 / 3) + 1).cast("int")


def season_year(year: Column, month: Column) -> Column:
    """Return the year of a sample's season, assigning December to the following year's winter."""
    return F.try_add(year, (month == 12).cast("int"))


def null_before(
    value: Column, year: Column, month: Column, start: tuple[int, int]
) -> Column:
    """Replace the value with null if it is dated before ``start`` (year, month) or its date is unknown."""
    start_year, start_month = start
    return F.when(
        year.cast("long") * 12 + month >= start_year * 12 + start_month, value
    )


def split_periods(steps: Column, max_step: int = MAX_STEP) -> Column:
    """Deduplicate and sort an array of time steps, then split it where adjacent steps differ by over ``max_step``."""

    def split_at_gaps(sorted_steps: Column) -> Column:
        count = F.size(sorted_steps)
        boundaries = F.filter(
            F.sequence(F.lit(0), count),
            lambda i: F.coalesce(
                F.get(sorted_steps, i).cast("long") - F.get(sorted_steps, i - 1)
                > max_step,
                F.lit(True),
            ),
        )
        return let(boundaries, lambda offsets: _slice_at_offsets(sorted_steps, offsets))

    return let(F.sort_array(F.array_distinct(steps)), split_at_gaps)


def _slice_at_offsets(items: Column, offsets: Column) -> Column:
    ends = F.slice(offsets, 2, F.size(offsets))
    return F.transform(
        ends, lambda end, i: F.slice(items, offsets[i] + 1, end - offsets[i])
    )
