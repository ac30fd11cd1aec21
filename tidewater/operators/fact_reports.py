"""The dashboard's reports computed from the fact tables by factorized aggregation.

Each report equals the same report over the wide table (see
``tidewater.operators.reports``) but never materializes wide rows; see
``tidewater.operators.wide_aggregates`` for why that matters at scale.
Dashboard filters become per-side filters applied before aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start, parse_day_first
from tidewater.operators import reports
from tidewater.operators.filters import bin_measure, negative_or_null
from tidewater.operators.quality import report_rows
from tidewater.operators.wide_aggregates import (
    ACT, RES, REV, SIDE_COLUMNS, SIDES, Key, Measure, aggregate_wide, indicator, mean,
    participating_rows,
)
from tidewater.sources.tables import BookingTables



def activity_key() -> Key:
    return Key(ACT, "nama_aktivitas", F.col("nama_aktivitas"))


def payment_key() -> Key:
    return Key(RES, "jenis_pembayaran", F.col("jenis_pembayaran"))


def preference_key() -> Key:
    return Key(REV, "preferensi", F.col("preferensi"))


def booking_month_key() -> Key:
    """First day of the booking month; NULL when the date is not strict dd/MM/yy."""
    return Key(RES, "month", month_start(parse_day_first("tanggal_reservasi")))


def rating_measure() -> Measure:
    return Measure(REV, "rating", F.col("rating"))


def cost_measure() -> Measure:
    return Measure(RES, "total_biaya", F.col("total_biaya"))


def filters_to_where(activities: list[str] | None = None,
                     payments: list[str] | None = None) -> dict[str, Column]:
    """Member filters on activity and payment names as per-side row filters."""
    return _where([activities], [payments])


def rating_by_activity(tables: BookingTables, where: dict[str, Column] | None = None) -> DataFrame:
    """Per activity: wide rows ``n``, rating sum and mean rating."""
    agg = aggregate_wide(tables, [activity_key()], [rating_measure()], where)
    return agg.select("nama_aktivitas", F.col("rows").alias("n"),
                      F.col("rating_sum").alias("rating_sum"), mean("rating").alias("avg_rating"))


def rating_avg_by_activity(tables: BookingTables) -> DataFrame:
    avgs = rating_by_activity(tables).select("nama_aktivitas", "avg_rating")
    return reports.with_position(avgs, F.col("avg_rating").desc_nulls_last(),
                                 F.col("nama_aktivitas").asc_nulls_last())


def rating_sum_by_activity(tables: BookingTables) -> DataFrame:
    sums = rating_by_activity(tables).select("nama_aktivitas", "rating_sum")
    return reports.with_position(
        sums, reports.list_rank("nama_aktivitas", reports.ACTIVITY_REPORT_ORDER).asc_nulls_last(),
        F.col("nama_aktivitas").asc_nulls_last())


def activity_ratings(tables: BookingTables, payments: list[str] | None) -> DataFrame:
    """Mean rating and wide-row count per activity, restricted to the given payment types."""
    return (rating_by_activity(tables, filters_to_where(payments=payments))
            .select("nama_aktivitas", "avg_rating", "n"))


def monthly_avg_cost(tables: BookingTables, activities: list[str] | None = None,
                     payments: list[str] | None = None) -> DataFrame:
    agg = aggregate_wide(tables, [booking_month_key(), activity_key()], [cost_measure()],
                         filters_to_where(activities, payments))
    return agg.select("month", "nama_aktivitas", mean("total_biaya").alias("avg_cost"))


def monthly_avg_cost_by_segment(tables: BookingTables) -> DataFrame:
    """Mean cost per booking month and traveller segment (``kategori``)."""
    segment = Key(RES, "kategori", F.col("kategori"))
    agg = aggregate_wide(tables, [booking_month_key(), segment], [cost_measure()])
    return agg.select("month", "kategori", mean("total_biaya").alias("avg_cost"))


def headline_totals(tables: BookingTables) -> DataFrame:
    measures = [Measure(RES, "jumlah_orang", F.col("jumlah_orang")), rating_measure(), cost_measure()]
    sums = aggregate_wide(tables, [], measures).select(
        *[F.col(f"{m.name}_sum").alias(m.name) for m in measures])
    return sums.unpivot([], [m.name for m in measures], "measure", "value")


def payment_counts(tables: BookingTables, activities: list[str] | None = None,
                   payments: list[str] | None = None) -> DataFrame:
    agg = aggregate_wide(tables, [payment_key()], [], filters_to_where(activities, payments))
    return agg.select("jenis_pembayaran", F.col("rows").alias("n"))


def payment_share(tables: BookingTables, activities: list[str] | None = None,
                  payments: list[str] | None = None) -> DataFrame:
    return reports.share_of_counts(payment_counts(tables, activities, payments), "jenis_pembayaran")


def preference_counts(tables: BookingTables) -> DataFrame:
    agg = aggregate_wide(tables, [preference_key()], [Measure(REV, "pref", F.col("preferensi"))])
    return agg.select("preferensi", F.col("pref_count").alias("n"))


def preference_rank(tables: BookingTables) -> DataFrame:
    return reports.rank_counts(preference_counts(tables))


def cost_bin_counts(tables: BookingTables, size: int = reports.COST_BIN_SIZE) -> DataFrame:
    key = Key(RES, "cost_bin", bin_measure("total_biaya", size))
    return aggregate_wide(tables, [key], []).select("cost_bin", F.col("rows").alias("n"))


def wide_checks(tables: BookingTables) -> DataFrame:
    """NULL-phone and bad-cost counts over wide rows, one pass per side."""
    measures = [Measure(RES, "null_phone", indicator(F.col("nomor_telepon").isNull())),
                Measure(RES, "bad_cost", indicator(negative_or_null("total_biaya")))]
    agg = aggregate_wide(tables, [], measures)
    return report_rows(agg.select(*[F.col(f"{m.name}_sum").alias(m.name) for m in measures]),
                       [m.name for m in measures])


def null_phone_check(tables: BookingTables) -> DataFrame:
    return wide_checks(tables).filter(F.col("rule") == "null_phone")


def bad_cost_check(tables: BookingTables) -> DataFrame:
    return wide_checks(tables).filter(F.col("rule") == "bad_cost")


def column_cardinality(tables: BookingTables, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-NULL values of each of the 21 wide columns, from participating rows.

    Exact counts de-duplicate ``(column, value)`` pairs of each side's
    participating rows; approximate counts merge one HyperLogLog sketch per
    column.  Either way no wide row is built.
    """
    parts = participating_rows(tables)
    if exact:
        return reports.exact_distinct_counts(
            [(parts[side], SIDE_COLUMNS[side]) for side in SIDES])
    out = None
    for side in SIDES:
        part = reports.column_cardinality(parts[side].select(*SIDE_COLUMNS[side]), exact=False,
                                          lg_config_k=lg_config_k)
        out = part if out is None else out.unionByName(part)
    return out


def _where(activity_lists: list[list[str] | None],
           payment_lists: list[list[str] | None]) -> dict[str, Column]:
    """AND together member filters on activity names and on payment names."""
    where: dict[str, Column] = {}
    for side, col, lists in ((ACT, "nama_aktivitas", activity_lists),
                             (RES, "jenis_pembayaran", payment_lists)):
        for members in lists:
            if members is None:
                continue
            cond = F.col(col).isin(list(members)) if members else F.lit(False)
            where[side] = cond if side not in where else where[side] & cond
    return where


def dashboard_totals(tables: BookingTables) -> DataFrame:
    """What every dashboard report needs, summed per payment type, activity, preference and booking month.

    One pass over each fact serves all six reports under every state of the
    filters.  The number of groups follows the names and months in use, not the data.
    """
    people = Measure(RES, "jumlah_orang", F.col("jumlah_orang"))
    return aggregate_wide(tables, [booking_month_key(), payment_key(), activity_key(), preference_key()],
                          [people, rating_measure(), cost_measure()])


def report_suite(tables: BookingTables, filters: reports.ReportFilters = reports.ReportFilters()
                 ) -> dict[str, DataFrame]:
    """All six dashboard reports under one filter state, from the facts."""
    return reports_from_totals(dashboard_totals(tables), filters)


def reports_from_totals(totals: DataFrame, filters: reports.ReportFilters = reports.ReportFilters()
                        ) -> dict[str, DataFrame]:
    """All six dashboard reports under one filter state, from ``dashboard_totals``.

    Same scopes as ``reports.report_suite``: the activity drop-down filters
    every report, the payment drop-down only the payment report, an activity
    picked in the rating-sum report every other report, and a payment picked
    in the payment report every other report.
    """
    f = filters

    def picked(activity_lists: list[list[str] | None], payment_lists: list[list[str] | None]) -> DataFrame:
        rows = totals
        for condition in _where(activity_lists, payment_lists).values():
            rows = rows.where(condition)
        return rows

    def summed(rows: DataFrame, keys: list[str], *names: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names])

    everything = picked([f.activities, f.selected_activities], [f.selected_payments])
    payments = picked([f.activities, f.selected_activities], [f.payments])
    monthly = summed(everything, ["month", "nama_aktivitas"], "total_biaya_sum", "total_biaya_count")
    ratings = summed(everything, ["nama_aktivitas"], "rating_sum", "rating_count")
    rating_sums = summed(picked([f.activities], [f.selected_payments]), ["nama_aktivitas"], "rating_sum")
    headline = everything.agg(*[F.sum(f"{m}_sum").alias(m) for m in reports.HEADLINE_MEASURES])
    named = F.when(F.col("preferensi").isNotNull(), F.col("rows")).otherwise(0)
    return {
        "payment_share": reports.share_of_counts(
            payments.groupBy("jenis_pembayaran").agg(F.sum("rows").alias("n")), "jenis_pembayaran"),
        "monthly_avg_cost": monthly.select("month", "nama_aktivitas", mean("total_biaya").alias("avg_cost")),
        "rating_sum_by_activity": reports.with_position(
            rating_sums, reports.list_rank("nama_aktivitas", reports.ACTIVITY_REPORT_ORDER).asc_nulls_last(),
            F.col("nama_aktivitas").asc_nulls_last()),
        "rating_avg_by_activity": reports.with_position(
            ratings.select("nama_aktivitas", mean("rating").alias("avg_rating")),
            F.col("avg_rating").desc_nulls_last(), F.col("nama_aktivitas").asc_nulls_last()),
        "headline_totals": headline.unpivot([], reports.HEADLINE_MEASURES, "measure", "value"),
        "preference_rank": reports.rank_counts(everything.groupBy("preferensi").agg(F.sum(named).alias("n"))),
    }
