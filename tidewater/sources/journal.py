"""A record of what jobs have finished, so that nothing half-written is ever taken for whole.

Entries are appended, each by a write of its own that either happens or does
not.  Two things are built on that:

* :func:`replace` writes a new copy of a table beside the old one and names it
  in the table's journal last.  A write that fails leaves the old copy in use,
  and whoever still reads the old copy goes on reading it.
* A job of several steps notes each one when it is done (:meth:`Journal.add`)
  and, started again, goes on after the last of them.

Copies that are no longer in use stay where they are until a team removes them,
by age or with the list that :func:`outdated` gives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SCHEMA = "number long, name string, value string"
VERSION = "version"


@dataclass(frozen=True)
class Journal:
    """Named values in the order they were added, kept in the folder ``path``."""

    path: str

    def _written(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing was ever added
            return None

    def entries(self, spark: SparkSession) -> DataFrame:
        written = self._written(spark)
        return spark.createDataFrame([], SCHEMA) if written is None else written

    def history(self, spark: SparkSession) -> list[tuple[str, str]]:
        """All names and values, oldest first."""
        entries = self._written(spark)
        return [] if entries is None else [(r["name"], r["value"]) for r in entries.sort("number", "value").collect()]

    def last(self, spark: SparkSession, name: str) -> str | None:
        """The value added last under ``name``."""
        entries = self._written(spark)
        if entries is None:
            return None
        order = F.struct("number", "value")
        return entries.where(F.col("name") == name).agg(F.max(order)["value"]).first()[0]

    def add(self, spark: SparkSession, name: str, value: str = "") -> None:
        number = self.entries(spark).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        spark.createDataFrame([(number, name, value)], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _journal(path: str) -> Journal:
    return Journal(f"{path}/journal")


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder and make it the current copy under ``path``; returns the folder."""
    name = uuid.uuid4().hex[:12]
    write(f"{path}/copies/{name}")
    _journal(path).add(spark, VERSION, name)
    return f"{path}/copies/{name}"


def latest(spark: SparkSession, path: str) -> str | None:
    """The folder of the copy in use, or None if no copy was ever completed."""
    name = _journal(path).last(spark, VERSION)
    return None if name is None else f"{path}/copies/{name}"


def current(spark: SparkSession, path: str) -> str:
    """The folder of the copy in use."""
    folder = latest(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete copy was ever written under {path}")
    return folder


def outdated(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete copies that newer ones have replaced, oldest first."""
    names = _journal(path).entries(spark).where(F.col("name") == VERSION).sort("number", "value").collect()
    return [f"{path}/copies/{row.value}" for row in names[:-1]]
