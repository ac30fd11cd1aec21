"""Aggregates over the wide table computed without building its rows.

A wide row is one reservation row × one activity row × one review row of the
same ``id_reservasi``, so for a reservation id with ``r``, ``a`` and ``v``
matching rows the wide table holds ``r × a × v`` rows.  Any count or sum over
wide rows therefore factorizes:

* each fact side is aggregated per ``(id_reservasi, its own group keys)``
  into a row count ``n`` and, per measure, a sum and a non-NULL count;
* the three per-id partial aggregates are joined on ``id_reservasi``;
* a measure taken from one side is weighted by the other sides' row counts
  (``sum_x · n_a · n_v``) and summed per group.

The result equals aggregating the wide table, NULL handling included, but
nothing is multiplied out: a hot reservation id with thousands of activities
and reviews costs a few aggregated rows instead of their product, and every
side is combined map-side before it is shuffled.  Filters on lookup columns
apply to their side before aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import enrich
from tidewater.sources.tables import BookingTables

RES, ACT, REV = "res", "act", "rev"
SIDES = (RES, ACT, REV)
ID = "id_reservasi"


@dataclass(frozen=True)
class Key:
    """A group key computed from one side's columns."""

    side: str
    name: str
    expr: Column


@dataclass(frozen=True)
class Measure:
    """A value summed and counted over wide rows, computed from one side's columns."""

    side: str
    name: str
    expr: Column


def side_rows(tables: BookingTables) -> dict[str, DataFrame]:
    """Each fact joined with its lookups: the columns one side contributes to a wide row."""
    return {
        RES: enrich.enriched_reservations(tables),
        ACT: enrich.enriched_activities(tables),
        REV: tables.reviews,
    }


def aggregate_wide(tables: BookingTables, keys: list[Key], measures: list[Measure],
                   where: dict[str, Column] | None = None) -> DataFrame:
    """Group wide rows by ``keys``; return ``rows`` and ``<m>_sum``/``<m>_count`` per measure.

    ``where`` filters a side's rows before aggregation (a wide row counts only
    if all three of its parts pass).  ``<m>_sum`` is NULL when the group has no
    non-NULL value of the measure.
    """
    rows = side_rows(tables)
    where = where or {}
    partial = {}
    for side in SIDES:
        df = rows[side].filter(F.col(ID).isNotNull())
        if side in where:
            df = df.filter(where[side])
        side_keys = [k.expr.alias(k.name) for k in keys if k.side == side]
        aggs = [F.count(F.lit(1)).alias(f"_n_{side}")]
        for m in measures:
            if m.side == side:
                aggs += [F.sum(m.expr).cast("long").alias(f"_{m.name}_sum"),
                         F.count(m.expr).alias(f"_{m.name}_count")]
        partial[side] = df.groupBy(F.col(ID), *side_keys).agg(*aggs)
    joined = partial[RES].join(partial[ACT], ID, "inner").join(partial[REV], ID, "inner")

    def others(side: str) -> Column:
        w = F.lit(1).cast("long")
        for s in SIDES:
            if s != side:
                w = w * F.col(f"_n_{s}")
        return w

    out = [F.sum(F.col(f"_n_{RES}") * F.col(f"_n_{ACT}") * F.col(f"_n_{REV}")).alias("rows")]
    for m in measures:
        out += [F.sum(F.col(f"_{m.name}_sum") * others(m.side)).alias(f"{m.name}_sum"),
                F.sum(F.col(f"_{m.name}_count") * others(m.side)).alias(f"{m.name}_count")]
    grouped = joined.groupBy(*[k.name for k in keys]).agg(*out)
    fixed = [F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")]
    for m in measures:
        fixed += [F.col(f"{m.name}_sum").cast("long").alias(f"{m.name}_sum"),
                  F.coalesce(F.col(f"{m.name}_count"), F.lit(0)).cast("long").alias(f"{m.name}_count")]
    return grouped.select(*[k.name for k in keys], *fixed)


def mean(name: str) -> Column:
    """Mean of a measure over wide rows, NULL when it has no non-NULL value."""
    return F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_count"))


def indicator(cond: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


# Which side of a wide row each of the 21 columns comes from.
SIDE_COLUMNS = {
    RES: ["id_reservasi", "id_pembayaran", "id_wisatawan", "nama", "nomor_telepon",
          "tanggal_reservasi", "jumlah_orang", "total_biaya", "kategori", "deskripsi_wisatawan",
          "jenis_pembayaran", "deskripsi_pembayaran"],
    ACT: ["id_aktivitas", "tanggal_wisata", "nama_aktivitas", "deskripsi", "durasi"],
    REV: ["tanggal_ulasan", "rating", "komentar", "preferensi"],
}


def participating_rows(tables: BookingTables) -> dict[str, DataFrame]:
    """Each side's rows that take part in at least one wide row.

    A row takes part when it survives its lookup joins and its id has a
    surviving row on both other sides.  The distinct values of a wide column
    are exactly the distinct values among its side's participating rows, so
    distinct counts need no multiplied rows.
    """
    rows = side_rows(tables)
    present = None
    for side in SIDES:
        flags = [F.lit(side == s).alias(f"_has_{s}") for s in SIDES]
        ids = rows[side].select(ID, *flags).filter(F.col(ID).isNotNull())
        present = ids if present is None else present.unionByName(ids)
    complete = (present.groupBy(ID).agg(*[F.max(f"_has_{s}").alias(f"_has_{s}") for s in SIDES])
                .filter(F.col(f"_has_{RES}") & F.col(f"_has_{ACT}") & F.col(f"_has_{REV}"))
                .select(ID))
    return {side: rows[side].join(complete, ID, "left_semi") for side in SIDES}
