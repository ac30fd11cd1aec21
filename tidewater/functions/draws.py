"""Seeded, repeatable random draws as pure column expressions.

A draw hashes the seed, a per-column tag and the row's key with ``xxhash64``,
so the same seed gives the same value for the same row whatever the
partitioning or the order of evaluation, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash(seed: int, tag: str, keys: list[Column]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)


def uniform_int(seed: int, tag: str, keys: list[Column], low: int | Column,
                high: int | Column) -> Column:
    """An integer drawn uniformly from the inclusive range [low, high]."""
    lo = low if isinstance(low, Column) else F.lit(int(low))
    hi = high if isinstance(high, Column) else F.lit(int(high))
    span = hi - lo + F.lit(1)
    return (lo + F.pmod(_hash(seed, tag, keys), span.cast("long"))).cast("long")


def pick(seed: int, tag: str, keys: list[Column], choices: list[str] | Column,
         count: int | Column | None = None) -> Column:
    """One element of a list, drawn uniformly."""
    arr = choices if isinstance(choices, Column) else F.array(*[F.lit(v) for v in choices])
    n = count if count is not None else F.size(arr)
    n = n if isinstance(n, Column) else F.lit(int(n))
    return F.element_at(arr, (uniform_int(seed, tag, keys, 1, n)).cast("int"))
