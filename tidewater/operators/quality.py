"""Data-quality checks and row-level diagnostics.

Checks report and never fail a job: each returns ``(rule, violations,
passed)`` rows computed with ``count_if`` in a single aggregate, so any
number of rules costs one scan.  Diagnostics that need per-reservation
counts aggregate by ``id_reservasi`` first (map-side partial aggregation),
never by joining the fact tables with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import is_bad_day_first
from tidewater.functions.text import any_too_long, longer_than
from tidewater.operators.filters import negative_or_null
from tidewater.sources.tables import BookingTables

IDS_PER_PART = 500_000  # reservation ids that one task gathers in memory


def rule_report(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the rows meeting each violation predicate, in one pass.

    Output: one ``(rule, violations, passed)`` row per rule, in the given order.
    An empty input gives 0 violations and ``passed`` true for every rule.
    """
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name)
                      for name, pred in rules.items()])
    return report_rows(counts, list(rules))


def report_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn one row of per-rule counts into ``(rule, violations, passed)`` rows."""
    rows = counts.unpivot([], rules, "rule", "violations")
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    return rows.select("rule", violations.alias("violations"),
                       (violations == F.lit(0)).alias("passed"))


def check_not_null(df: DataFrame, col: str, rule: str = "null_phone") -> DataFrame:
    """Rows whose column is NULL; empty and malformed values are not violations."""
    return rule_report(df, {rule: F.col(col).isNull()})


def check_non_negative(df: DataFrame, col: str, rule: str = "bad_cost") -> DataFrame:
    """Rows whose value is negative or NULL; zero is valid."""
    return rule_report(df, {rule: negative_or_null(col)})


def wide_checks(wide: DataFrame) -> DataFrame:
    """The masking job's two checks over the wide table, sharing one scan."""
    return rule_report(wide, {
        "null_phone": F.col("nomor_telepon").isNull(),
        "bad_cost": negative_or_null("total_biaya"),
    })


def check_column_limits(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Values longer than their column's width, one rule per column named after it."""
    return rule_report(df, {name: longer_than(name, width) for name, width in limits.items()})


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or carried by more than one row, with their row counts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter((F.col("n") > 1) | any_null))


def verify_export(expected: DataFrame, read_back: DataFrame) -> DataFrame:
    """Compare a table with its exported copy as multisets, NULL equal to NULL.

    One aggregate over both sides tagged +1 / -1, grouped by every column:
    ``missing`` counts expected rows absent from the copy, ``extra`` copy rows
    absent from the expected table, ``written`` the expected row count.
    """
    cols = expected.columns
    tagged = (expected.select(*cols, F.lit(1).alias("_side"))
              .unionByName(read_back.select(*cols, F.lit(-1).alias("_side"))))
    per_row = tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") > 0, 1).otherwise(0)).alias("_left"),
        F.sum("_side").alias("_diff"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_left"), F.lit(0)).cast("long").alias("written"),
        F.coalesce(F.sum(F.greatest(F.col("_diff"), F.lit(0))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(-F.col("_diff"), F.lit(0))), F.lit(0)).cast("long").alias("extra"),
    )


def date_parse_failures(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, NULL dates and non-NULL dates that are not strict ``dd/MM/yy``."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(col).isNull()).alias("null_dates"),
            F.count_if(is_bad_day_first(col)).alias("bad_dates"),
        )
        for name, (df, col) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_order_violations(extract: DataFrame) -> DataFrame:
    """Typed wide rows whose trip precedes the booking or whose review precedes the trip."""
    trip_before = F.coalesce(F.col("tanggal_wisata") < F.col("tanggal_reservasi"), F.lit(False))
    review_before = F.coalesce(F.col("tanggal_ulasan") < F.col("tanggal_wisata"), F.lit(False))
    return (extract
            .select("id_reservasi", "tanggal_reservasi", "tanggal_wisata", "tanggal_ulasan",
                    trip_before.alias("trip_before_booking"),
                    review_before.alias("review_before_trip"))
            .filter(F.col("trip_before_booking") | F.col("review_before_trip")))


def orphan_rows(facts: dict[str, DataFrame], reservations: DataFrame) -> DataFrame:
    """Fact rows whose ``id_reservasi`` is NULL or names no reservation, counted per id.

    Nearly every id is a group of its own, so counting before the shuffle would
    only fill the memory of each scanning task.  All ids are dealt by their hash
    over parts of about ``IDS_PER_PART`` rows instead, where one aggregate finds
    and counts the orphans of every fact; a part's memory does not grow with the
    tables.  NULL ids can match nothing and are counted apart.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    known = reservations.select("id_reservasi", one.alias("_known"), *[zero.alias(name) for name in facts])
    stacked, rows = known, reservations.count()
    for name, df in facts.items():
        rows += df.count()
        stacked = stacked.unionByName(df.select(
            "id_reservasi", zero.alias("_known"), *[(one if other == name else zero).alias(other) for other in facts]))
    sums = [F.max("_known").alias("_known"), *[F.sum(name).alias(name) for name in facts]]
    named = (stacked.filter(F.col("id_reservasi").isNotNull())
             .repartition(1 + rows // IDS_PER_PART, "id_reservasi")
             .groupBy("id_reservasi").agg(*sums).filter(F.col("_known") == 0))
    nameless = (stacked.filter(F.col("id_reservasi").isNull() & (F.col("_known") == 0))
                .groupBy("id_reservasi").agg(*sums))
    return (named.unionByName(nameless)
            .unpivot("id_reservasi", list(facts), "table_name", "n").filter(F.col("n") > 0)
            .select("table_name", "id_reservasi", "n"))


def unknown_codes(checks: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Codes used by a fact column with no row in its lookup, with their row counts.

    ``checks`` holds ``(column, fact rows, lookup rows)``; both carry the column.
    NULL codes never join, so they form one group of their own.
    """
    parts = [
        fact.select(col).join(lookup.select(col), col, "left_anti")
        .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(col).alias("column_name"), F.col(col).alias("code"), "n")
        for col, fact, lookup in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _flag_known(df: DataFrame, lookup: DataFrame, key: str, flag: str) -> DataFrame:
    keys = lookup.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rows_per_reservation(tables: BookingTables) -> DataFrame:
    """Per ``id_reservasi``: all and join-matching rows of each fact table.

    ``res_in``/``act_in``/``rev_in`` count every row; ``res``, ``act`` and
    ``rev`` count the rows that survive their lookup joins (reservations need
    a known segment and payment, activities a known activity).  The wide table
    holds ``res × act × rev`` rows for the id.  Built with one union and one
    aggregate, so the three facts are never joined with each other.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    res = _flag_known(_flag_known(tables.reservations.select("id_reservasi", "id_wisatawan",
                                                             "id_pembayaran"),
                                  tables.profiles, "id_wisatawan", "_w"),
                      tables.payments, "id_pembayaran", "_p")
    act = _flag_known(tables.activities.select("id_reservasi", "id_aktivitas"),
                      tables.catalogue, "id_aktivitas", "_a")

    def shape(df: DataFrame, table: str, matched: Column) -> DataFrame:
        hit = F.when(matched, one).otherwise(zero)
        cols = {n: zero for n in ("res_in", "res", "act_in", "act", "rev_in", "rev")}
        cols[f"{table}_in"] = one
        cols[table] = hit
        return df.select("id_reservasi", *[v.alias(k) for k, v in cols.items()])

    stacked = (shape(res, "res", F.col("_w") & F.col("_p"))
               .unionByName(shape(act, "act", F.col("_a")))
               .unionByName(shape(tables.reviews, "rev", F.lit(True))))
    return stacked.groupBy("id_reservasi").agg(*[
        F.sum(c).alias(c) for c in ("res_in", "res", "act_in", "act", "rev_in", "rev")
    ])


def join_loss_report(tables: BookingTables, names: tuple[str, str, str]) -> DataFrame:
    """Rows of each fact that reach the wide table and rows the inner joins drop."""
    per_id = rows_per_reservation(tables)
    known = F.col("id_reservasi").isNotNull()
    kept_res = known & (F.col("act") > 0) & (F.col("rev") > 0)
    kept_act = known & (F.col("res") > 0) & (F.col("rev") > 0)
    kept_rev = known & (F.col("res") > 0) & (F.col("act") > 0)
    totals = per_id.agg(
        F.sum("res_in").alias("res_in"), F.sum(F.when(kept_res, F.col("res"))).alias("res_kept"),
        F.sum("act_in").alias("act_in"), F.sum(F.when(kept_act, F.col("act"))).alias("act_kept"),
        F.sum("rev_in").alias("rev_in"), F.sum(F.when(kept_rev, F.col("rev"))).alias("rev_kept"),
        F.sum(F.when(known, F.col("res") * F.col("act") * F.col("rev"))).alias("wide_rows"),
    )
    parts = []
    for name, key in zip(names, ("res", "act", "rev")):
        rows_in = F.coalesce(F.col(f"{key}_in"), F.lit(0)).cast("long")
        kept = F.coalesce(F.col(f"{key}_kept"), F.lit(0)).cast("long")
        parts.append(totals.select(
            F.lit(name).alias("table_name"), rows_in.alias("rows_in"), kept.alias("rows_kept"),
            (rows_in - kept).alias("rows_dropped"),
            F.coalesce(F.col("wide_rows"), F.lit(0)).cast("long").alias("wide_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_cost_reservations(tables: BookingTables) -> DataFrame:
    """Reservations spread over two or more wide rows, with the factors that multiply them."""
    per_id = rows_per_reservation(tables).filter(F.col("id_reservasi").isNotNull())
    wide_rows = F.col("res") * F.col("act") * F.col("rev")
    return (per_id.select("id_reservasi", wide_rows.cast("long").alias("wide_rows"),
                          F.col("res").cast("long").alias("reservation_rows"),
                          F.col("act").cast("long").alias("activity_rows"),
                          F.col("rev").cast("long").alias("review_rows"))
            .filter(F.col("wide_rows") >= 2))


def reservation_conflicts(reservations: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct row versions (NULL equal to NULL)."""
    versions = reservations.groupBy(*reservations.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("id_reservasi")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("rows"))
            .filter(F.col("versions") >= 2))


def quality_summary(reservations: DataFrame, profiles: DataFrame, payments: DataFrame,
                    widths: dict[str, int]) -> DataFrame:
    """Every reservation rule in one pass over the incoming file.

    Row-level rules are summed per id first, so the key rule (NULL id or an id
    on more than one row) comes from the same aggregate and the file is read
    once.
    """
    flagged = _flag_known(_flag_known(reservations, profiles, "id_wisatawan", "_w"),
                          payments, "id_pembayaran", "_p")
    per_id = flagged.groupBy("id_reservasi").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("nomor_telepon").isNull()).alias("null_phone"),
        F.count_if(negative_or_null("total_biaya")).alias("bad_cost"),
        F.count_if(any_too_long(widths)).alias("too_long"),
        F.count_if(~(F.col("_w") & F.col("_p"))).alias("unknown_code"),
    )
    key_bad = F.col("id_reservasi").isNull() | (F.col("n") > 1)
    counts = per_id.agg(
        F.sum("null_phone").alias("null_phone"),
        F.sum("bad_cost").alias("bad_cost"),
        F.sum(F.when(key_bad, F.col("n")).otherwise(0)).alias("key_violation"),
        F.sum("too_long").alias("too_long"),
        F.sum("unknown_code").alias("unknown_code"),
    )
    return report_rows(counts, ["null_phone", "bad_cost", "key_violation", "too_long",
                                "unknown_code"])
