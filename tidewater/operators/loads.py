"""Insert-only loading rules for the fact tables, as set-based Spark plans.

Rows are never updated.  A row is quarantined when a text value is wider than
its stored column; otherwise it is inserted unless it equals (all columns,
NULL equal to NULL) a stored row or a row this load already inserts.  For the
keyed reservation table a row whose id is already stored, or inserted earlier
in file order, with other values is quarantined too.

Exact copies are first collapsed into *versions* ``(row, n, first)`` with a
grouped aggregate, so a hot group of copies shrinks map-side before any
shuffle.  For keyed tables one window per id picks the reference version (the
stored row, else the first incoming version in file order) and classifies every
version against it.  The plans never collect rows to the driver and never pair
rows within a group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions.text import first_too_long

ORDER = "_ord"
COPIES = "_n"
OUTCOME = "outcome"
REASON = "reason"
COPIES_PER_PORTION = 10_000  # repeated quarantined rows written from one array
INSERTED, SKIPPED, QUARANTINED = "inserted", "skipped", "quarantined"


@dataclass(frozen=True)
class FactSpec:
    """How one fact table is loaded."""

    name: str
    raw_schema: T.StructType
    widths: dict[str, int]
    key: str | None = None  # primary key column of the stored table, if any

    @property
    def schema(self) -> T.StructType:
        return schemas.lower_schema(self.raw_schema)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


RESERVATIONS = FactSpec(schemas.RESERVATIONS_TABLE, schemas.RESERVATIONS_RAW,
                        schemas.RESERVATION_WIDTHS, key="id_reservasi")
ACTIVITIES = FactSpec(schemas.ACTIVITIES_TABLE, schemas.ACTIVITIES_RAW, schemas.ACTIVITY_WIDTHS)
REVIEWS = FactSpec(schemas.REVIEWS_TABLE, schemas.REVIEWS_RAW, schemas.REVIEW_WIDTHS)
FACTS = [RESERVATIONS, ACTIVITIES, REVIEWS]


@dataclass(frozen=True)
class Judgement:
    """The outcome of one load, before anything is written.

    ``versions`` holds one row per distinct incoming row version (plus the
    too-wide rows) with ``outcome``, ``reason``, the number of copies ``_n``
    and how many of them are inserted.
    """

    versions: DataFrame
    spec: FactSpec

    def inserted(self) -> DataFrame:
        return (self.versions.filter(F.col(OUTCOME) == INSERTED)
                .select(*self.spec.columns))

    def quarantined(self) -> DataFrame:
        """Quarantined rows with their reason, one row per incoming copy.

        Copies are written out in portions that are dealt over all tasks, so a
        row repeated without bound never fills one array or one task.
        """
        portion = F.lit(COPIES_PER_PORTION)
        whole = F.floor((F.col(COPIES) - 1) / portion)
        portions = (self.versions.filter(F.col(OUTCOME) == QUARANTINED)
                    .withColumn("_portion", F.explode(F.sequence(F.lit(0).cast("long"), whole)))
                    .withColumn("_left", F.least(F.col(COPIES) - F.col("_portion") * portion, portion)))
        return (portions.repartition(F.xxhash64("_portion", *self.spec.columns))
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_left").cast("int"))))
                .select(*self.spec.columns, REASON))

    def counts(self) -> DataFrame:
        """One row: read, inserted, skipped and quarantined row counts."""
        v = self.versions
        ins = F.when(F.col(OUTCOME) == INSERTED, 1).otherwise(0)
        quar = F.when(F.col(OUTCOME) == QUARANTINED, F.col(COPIES)).otherwise(0)
        total = F.coalesce(F.sum(COPIES), F.lit(0)).cast("long")
        inserted = F.coalesce(F.sum(ins), F.lit(0)).cast("long")
        quarantined = F.coalesce(F.sum(quar), F.lit(0)).cast("long")
        return v.agg(
            F.lit(self.spec.name).alias("table_name"),
            total.alias("read_rows"),
            inserted.alias("inserted_rows"),
            (total - inserted - quarantined).alias("skipped_rows"),
            quarantined.alias("quarantined_rows"),
        )


def _versions(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse exact copies: one row per version with its copy count and first position."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES), F.min(ORDER).alias(ORDER))


def judge_unkeyed(incoming: DataFrame, stored: DataFrame, spec: FactSpec) -> Judgement:
    """Insert each distinct narrow row not already stored; quarantine wide rows.

    Incoming and stored rows are grouped together by every column in one
    aggregate, which both collapses copies and finds the rows already stored
    (grouping treats NULL as equal to NULL), so the load costs one shuffle.
    """
    cols = spec.columns
    flagged = incoming.withColumn("_too_long", first_too_long(spec.widths))
    wide = (_versions(flagged.filter(F.col("_too_long").isNotNull()), cols + ["_too_long"])
            .select(*cols, COPIES, F.lit(QUARANTINED).alias(OUTCOME),
                    F.concat(F.lit("too_long:"), F.col("_too_long")).alias(REASON)))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    narrow = (flagged.filter(F.col("_too_long").isNull())
              .select(*cols, one.alias("_inc"), zero.alias("_st")))
    seen = stored.select(*cols, zero.alias("_inc"), one.alias("_st"))
    grouped = (narrow.unionByName(seen).groupBy(*cols)
               .agg(F.sum("_inc").alias(COPIES), F.max("_st").alias("_stored"))
               .filter(F.col(COPIES) > 0))
    judged = grouped.select(
        *cols, COPIES,
        F.when(F.col("_stored") == 1, F.lit(SKIPPED)).otherwise(F.lit(INSERTED)).alias(OUTCOME),
        F.lit(None).cast("string").alias(REASON))
    return Judgement(judged.unionByName(wide), spec)


def judge_keyed(incoming: DataFrame, stored: DataFrame, spec: FactSpec) -> Judgement:
    """Apply the primary-key rules in file order (``_ord``) against the stored rows.

    One aggregate collapses the incoming rows into versions (with their
    too-wide flag).  These meet the stored rows of the same id in one window,
    which finds each id's reference version, so the file is scanned once and its
    versions are shuffled by id once.  Rows that are too wide or have no id take
    no part and are dealt over all tasks.
    """
    cols, key = spec.columns, spec.key
    versions = _versions(incoming.withColumn("_too_long", first_too_long(spec.widths)), cols + ["_too_long"])
    order = versions.schema[ORDER].dataType
    one, zero = F.lit(1), F.lit(0)
    read = versions.select(*cols, COPIES, "_too_long", F.struct(one.alias("src"), F.col(ORDER).alias("pos")).alias("_rank"))
    held = stored.select(*cols, zero.cast("long").alias(COPIES), F.lit(None).cast("string").alias("_too_long"),
                         F.struct(zero.alias("src"), F.lit(None).cast(order).alias("pos")).alias("_rank"))
    together = read.unionByName(held)

    # Reference version per id: the stored row if any, else the first incoming version.
    apart = F.when(F.col("_too_long").isNotNull() | F.col(key).isNull(), F.xxhash64(*cols))
    ref = F.min_by(F.struct(*cols, "_rank"), "_rank").over(Window.partitionBy(key, apart))
    judged = together.withColumn("ref", ref).filter(F.col("_rank.src") == 1)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"ref.{c}"))
    reason = (F.when(F.col("_too_long").isNotNull(), F.concat(F.lit("too_long:"), F.col("_too_long")))
              .when(F.col(key).isNull(), F.lit("null_key"))
              .when(~same, F.when(F.col("ref._rank.src") == 0, F.lit("key_conflict:stored"))
                    .otherwise(F.lit("key_conflict:incoming"))))
    outcome = (F.when(F.col(REASON).isNotNull(), F.lit(QUARANTINED))
               .when(F.col("ref._rank.src") == 1, F.lit(INSERTED)).otherwise(F.lit(SKIPPED)))
    return Judgement(judged.withColumn(REASON, reason).select(*cols, COPIES, outcome.alias(OUTCOME), REASON), spec)


def judge(incoming: DataFrame, stored: DataFrame, spec: FactSpec) -> Judgement:
    """Judge ``incoming`` rows (lower-case columns plus ``_ord``) against ``stored``."""
    if spec.key is None:
        return judge_unkeyed(incoming, stored, spec)
    return judge_keyed(incoming, stored, spec)


def insert_missing(incoming: DataFrame, existing: DataFrame, keys: list[str] | None = None,
                   null_safe: bool = True) -> DataFrame:
    """Rows of ``incoming`` to insert because no stored row has the same key.

    It never updates.  ``keys`` defaults to every column; identical incoming
    keys are inserted once.  With ``null_safe`` a NULL key equals a NULL key;
    without it, rows with a NULL key never match anything and are always
    inserted, as with SQL ``=``.
    """
    keys = keys or incoming.columns
    stored_keys = existing.select(*keys).alias("s")
    if null_safe:
        cond = None
        for k in keys:
            c = F.col(f"n.{k}").eqNullSafe(F.col(f"s.{k}"))
            cond = c if cond is None else cond & c
        return incoming.dropDuplicates(keys).alias("n").join(stored_keys, cond, "left_anti")
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    with_null = incoming.filter(any_null)
    plain = incoming.filter(~any_null).dropDuplicates(keys).join(
        existing.select(*keys).filter(~any_null), keys, "left_anti")
    return plain.unionByName(with_null)


def restrict_to_batch(existing: DataFrame, batch: DataFrame, key: str = "id_reservasi") -> DataFrame:
    """Stored rows sharing a ``key`` value (NULL equal to NULL) with the batch.

    A stored row can only equal, or conflict with, an incoming row that has
    the same reservation id, so judging a batch needs no other stored rows.
    The restriction is a semi join on the key, which reads a table bucketed by
    the key without shuffling it.  The batch's ids are made distinct first, so
    a hot id arrives once.  Stored rows with a NULL key are kept separately: a
    NULL filter reads one bucket.
    """
    known = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    nulls = existing.filter(F.col(key).isNull())
    return existing.join(known, key, "left_semi").unionByName(nulls)
