"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_column_name(name: str) -> str:
    """Quote a column name so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Without this binding, an expression referenced inside an array lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
