"""Row filters, cost bins and measure unpivoting used by the checks and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL; empty or malformed text is not selected."""
    return df.filter(_c(col).isNull())


def negative_or_null(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | (c < F.lit(0))


def negative_or_null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero is valid."""
    return df.filter(negative_or_null(col))


def filter_members(df: DataFrame, col: str, members: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose value is one of ``members`` (compared exactly).

    ``None`` means "all": no filter is added and NULL values stay.  An empty
    list selects nothing.
    """
    if members is None:
        return df
    values = list(members)
    if not values:
        return df.limit(0)
    return df.filter(_c(col).isin(values))


def cross_filter(df: DataFrame, selection: DataFrame, on: str | list[str]) -> DataFrame:
    """Restrict rows to the keys picked in another report (a left semi join).

    The selection is the handful of marks a user clicked, so it is small; Spark
    broadcasts it when its size allows and shuffles otherwise.
    """
    return df.join(selection, on, "left_semi")


def bin_measure(col: Column | str, size: int = 284723, origin: int = 0) -> Column:
    """Lower edge of the fixed-width bin holding the value, in exact integer arithmetic.

    ``-1`` falls in ``-size``, ``0`` and ``size - 1`` in ``0``; NULL stays NULL.
    """
    c = _c(col).cast("long")
    return (c - F.pmod(c - F.lit(origin), F.lit(size).cast("long"))).cast("long")


def measures_to_rows(df: DataFrame, measures: list[str], name: str = "measure",
                     value: str = "value") -> DataFrame:
    """Turn the chosen measure columns of each row into ``(measure, value)`` rows."""
    return df.unpivot([], measures, name, value)
