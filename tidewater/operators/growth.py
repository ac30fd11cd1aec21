"""How many different values the wide table's columns hold, followed from load to load.

Each load leaves one small sketch per column of the values in the wide rows it
brought.  The number of values after a load is that of the sketches up to it
taken together, so a further load only has its own new rows counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.wide_aggregates import ID, SIDE_COLUMNS, side_rows
from tidewater.sources.stored import LOAD_COLUMN
from tidewater.sources.tables import BookingTables

SKETCHES = "load_id long, column_name string, sketch binary"
# 4,096 registers a sketch: a standard error of 1.6%, in at most 4 kB a column and load.
LG_REGISTERS = 12


def value_sketches(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One sketch per load and column of the column's non-NULL values; ``rows`` carry their load in ``load_id``."""
    sketches = rows.groupBy(LOAD_COLUMN).agg(*[
        F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), LG_REGISTERS).alias(c) for c in columns])
    return sketches.unpivot([LOAD_COLUMN], columns, "column_name", "sketch")


def history_sketches(tables: BookingTables) -> DataFrame:
    """The sketches of all loads at once; the facts carry each row's load in ``load_id``.

    A value is in the wide table from the load on that completes its first wide
    row: the latest of its own row's load and the first loads that brought the
    same reservation id to the two other facts.  No wide row is built for that.
    """
    sides = side_rows(tables)
    ids = reduce(DataFrame.unionByName, [
        rows.select(ID, *[F.when(F.lit(side == s), F.col(LOAD_COLUMN)).alias(f"_{s}") for s in sides])
        for side, rows in sides.items()])
    firsts = [f"_{s}" for s in sides]
    complete = (ids.where(F.col(ID).isNotNull()).groupBy(ID).agg(*[F.min(c).alias(c) for c in firsts])
                .dropna(subset=firsts).select(ID, F.greatest(*firsts).alias("_complete")))
    # Loads that brought no wide row are listed too, with nothing to add.
    facts = [tables.reservations, tables.activities, tables.reviews]
    loads = reduce(DataFrame.unionByName, [fact.select(LOAD_COLUMN).distinct() for fact in facts]).distinct()
    out = loads.select(LOAD_COLUMN, F.explode(F.array(*map(F.lit, schemas.WIDE_COLUMNS))).alias("column_name"),
                       F.lit(None).cast("binary").alias("sketch"))
    for side, rows in sides.items():
        seen = rows.join(complete, ID).withColumn(LOAD_COLUMN, F.greatest(LOAD_COLUMN, "_complete"))
        out = out.unionByName(value_sketches(seen, SIDE_COLUMNS[side]))
    return out


def load_sketches(wide_rows: DataFrame, load_id: int) -> DataFrame:
    """The sketches of one further load, from the wide rows that it brought (perhaps none)."""
    listed = wide_rows.sparkSession.createDataFrame(
        [(load_id, c, None) for c in schemas.WIDE_COLUMNS], SKETCHES)
    return listed.unionByName(value_sketches(wide_rows.withColumn(LOAD_COLUMN, F.lit(load_id).cast("long")),
                                             schemas.WIDE_COLUMNS))


def distinct_by_load(sketches: DataFrame) -> DataFrame:
    """Estimated distinct values per column after each load, from the stored sketches alone."""
    so_far = Window.partitionBy("column_name").orderBy(LOAD_COLUMN).rowsBetween(Window.unboundedPreceding, 0)
    of_load = sketches.groupBy(LOAD_COLUMN, "column_name").agg(F.hll_union_agg("sketch").alias("sketch"))
    return of_load.select(LOAD_COLUMN, "column_name", F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(so_far)).cast("double").alias("n_distinct_approx"))
