"""Joins that build the 21-column wide booking table.

All five joins are inner equi-joins on one shared column: NULL or unmatched
keys drop the row and repeated keys multiply rows.  The three lookup joins
are left to Spark's size-checked broadcast (``autoBroadcastJoinThreshold``
plus adaptive execution): the lookups are a handful of rows, so they are
shipped to every task and the fact side is never shuffled for them, while a
lookup that outgrew the threshold would fall back to a shuffle join.  The two
fact joins share the key ``id_reservasi``, so one hash partitioning of the
facts serves both; they come first, so the lookups' long descriptions are never
shuffled.  A reservation id with very many rows is split over tasks at
the price of one more shuffle, which adaptive execution only pays when told to.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.dates import parse_day_first
from tidewater.operators.columns import rename_conflicts
from tidewater.sources.tables import BookingTables

SKEW_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def with_traveller_profile(reservations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the traveller segment's ``kategori`` and ``deskripsi`` to each reservation.

    Output order: ``id_wisatawan``, the other reservation columns, ``kategori``,
    ``deskripsi``.
    """
    return reservations.join(profiles, "id_wisatawan", "inner")


def with_payment_type(reservations: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``jenis_pembayaran`` and ``deskripsi_pembayaran`` to reservations with segments.

    The segment description is renamed ``deskripsi_wisatawan`` first so the two
    descriptions do not clash.
    """
    left = rename_conflicts(reservations, {"deskripsi": "deskripsi_wisatawan"})
    right = rename_conflicts(payments, {"deskripsi": "deskripsi_pembayaran"})
    return left.join(right, "id_pembayaran", "inner")


def with_activity_details(activities: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``nama_aktivitas``, ``deskripsi`` and ``durasi`` to each activity row."""
    return activities.join(catalogue, "id_aktivitas", "inner")


def join_activities(reservations: DataFrame, activities: DataFrame) -> DataFrame:
    """Enriched reservations joined with enriched activities on ``id_reservasi``."""
    return reservations.join(activities, "id_reservasi", "inner")


def join_reviews(trips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Trips joined with reviews on ``id_reservasi``; unreviewed reservations disappear."""
    return trips.join(reviews, "id_reservasi", "inner")


def enriched_reservations(tables: BookingTables) -> DataFrame:
    return with_payment_type(with_traveller_profile(tables.reservations, tables.profiles),
                             tables.payments)


def enriched_activities(tables: BookingTables) -> DataFrame:
    return with_activity_details(tables.activities, tables.catalogue)


def split_hot_keys(spark: SparkSession) -> None:
    """Let joins split a hot key even where that costs a shuffle, unless the session has chosen."""
    if SKEW_CONF not in dict(spark.conf.getAll):
        spark.conf.set(SKEW_CONF, "true")


def wide_table(tables: BookingTables) -> DataFrame:
    """The wide booking table: one row per matching reservation × activity × review.

    A reservation row with ``a`` matching activity rows and ``b`` review rows
    gives ``a × b`` rows; values are copied unchanged and dates stay text.
    """
    return _joined(tables).select(schemas.WIDE_COLUMNS)


def _joined(tables: BookingTables) -> DataFrame:
    split_hot_keys(tables.reservations.sparkSession)
    visits = join_reviews(join_activities(tables.reservations, tables.activities), tables.reviews)
    described = with_payment_type(with_traveller_profile(visits, tables.profiles), tables.payments)
    return with_activity_details(described, tables.catalogue)


def wide_table_by_load(tables: BookingTables) -> DataFrame:
    """The wide table with the load that brought each row: the latest of its three facts' ``load_id``."""
    loads = {"reservations": "_reserved", "activities": "_taken", "reviews": "_reviewed"}
    facts = {name: getattr(tables, name).withColumnRenamed("load_id", load) for name, load in loads.items()}
    return _joined(replace(tables, **facts)).select(*schemas.WIDE_COLUMNS, F.greatest(*loads.values()).alias("load_id"))


def added_wide_rows(old: BookingTables, new: BookingTables) -> DataFrame:
    """The wide rows that new fact rows bring: each has at least one of them, the others are old or new.

    Every such row belongs to one of three joins: a new reservation with any
    activities and reviews, an old one with new activities and any reviews, or
    old ones of both with new reviews.  Each join only reads old rows that share
    a reservation id with its new ones, so a small load costs little however
    much is stored, and repeated rows count as often as they are stored.
    """
    def meeting(table: str, fresh: str, both: bool) -> DataFrame:
        rows = getattr(old, table).unionByName(getattr(new, table)) if both else getattr(old, table)
        return rows.join(getattr(new, fresh).select("id_reservasi").distinct(), "id_reservasi", "left_semi")

    def rows(**facts: DataFrame) -> DataFrame:
        return wide_table(replace(old, **facts))

    return (rows(reservations=new.reservations, activities=meeting("activities", "reservations", True),
                 reviews=meeting("reviews", "reservations", True))
            .unionByName(rows(reservations=meeting("reservations", "activities", False), activities=new.activities,
                              reviews=meeting("reviews", "activities", True)))
            .unionByName(rows(reservations=meeting("reservations", "reviews", False),
                              activities=meeting("activities", "reviews", False), reviews=new.reviews)))


def typed_extract(wide: DataFrame) -> DataFrame:
    """The wide table with its three day-first text dates parsed into dates.

    Anything that is not exactly ``dd/MM/yy`` naming a real day becomes NULL.
    """
    return wide.withColumns({c: parse_day_first(c) for c in schemas.DATE_COLUMNS})
