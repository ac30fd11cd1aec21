"""Dashboard reports over the wide table of a data folder.

Reports are aggregated from the fact tables without building wide rows
(``tidewater.operators.fact_reports``): each fact is pre-aggregated per
reservation id, the partial aggregates are joined on the id, and the lookups
are broadcast.  Catalyst prunes every scan to the few columns a report needs
and pushes the dashboard filters to the sides they concern.  The SQL
constants state each report's result over the raw tables for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import fact_reports, growth, reports
from tidewater.operators.enrich import typed_extract, wide_table
from tidewater.plans.wide_sql import WITH_EXTRACT, WITH_WIDE
from tidewater.session import job_dir, new_run_dir
from tidewater.sources.stored import overwrite_table
from tidewater.sources.tables import BookingTables, load_booking_tables, read_lookups, read_table


def facts(spark: SparkSession, base_dir: str):
    return load_booking_tables(spark, base_dir)


def wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_table(load_booking_tables(spark, base_dir))


def extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_extract(wide(spark, base_dir))


# ---------------------------------------------------------------- plain reports

RATING_AVG_BY_ACTIVITY_SQL = WITH_WIDE + """
SELECT nama_aktivitas, avg(rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, nama_aktivitas) AS INTEGER) AS position
FROM wide GROUP BY nama_aktivitas"""


def rating_avg_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which activity do guests rate highest: mean rating per activity, best first."""
    return fact_reports.rating_avg_by_activity(facts(spark, base_dir))


RATING_SUM_BY_ACTIVITY_SQL = WITH_WIDE + """
SELECT nama_aktivitas, CAST(sum(rating) AS BIGINT) AS rating_sum,
       CAST(row_number() OVER (ORDER BY CASE nama_aktivitas WHEN 'Tur Mangrove' THEN 1
            WHEN 'Snorkeling' THEN 2 WHEN 'BBQ' THEN 3 WHEN 'Camping' THEN 4
            WHEN 'Bersepeda' THEN 5 END NULLS LAST, nama_aktivitas) AS INTEGER) AS position
FROM wide GROUP BY nama_aktivitas"""


def rating_sum_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of ratings per activity in the report's fixed activity order."""
    return fact_reports.rating_sum_by_activity(facts(spark, base_dir))


MONTHLY_AVG_COST_SQL = WITH_EXTRACT + """
SELECT CAST(date_trunc('month', tanggal_reservasi) AS DATE) AS month, nama_aktivitas,
       avg(total_biaya) AS avg_cost
FROM extract GROUP BY ALL"""


def monthly_avg_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average booking cost per booking month and activity."""
    return fact_reports.monthly_avg_cost(facts(spark, base_dir))


MONTHLY_AVG_COST_BY_SEGMENT_SQL = WITH_EXTRACT + """
SELECT CAST(date_trunc('month', tanggal_reservasi) AS DATE) AS month, kategori,
       avg(total_biaya) AS avg_cost
FROM extract GROUP BY ALL"""


def monthly_avg_cost_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average booking cost per booking month and traveller segment."""
    return fact_reports.monthly_avg_cost_by_segment(facts(spark, base_dir))


HEADLINE_TOTALS_SQL = WITH_WIDE + """
SELECT 'jumlah_orang' AS measure, CAST(sum(jumlah_orang) AS BIGINT) AS value FROM wide
UNION ALL SELECT 'rating', CAST(sum(rating) AS BIGINT) FROM wide
UNION ALL SELECT 'total_biaya', CAST(sum(total_biaya) AS BIGINT) FROM wide"""


def headline_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of party size, rating and cost, one row per measure."""
    return fact_reports.headline_totals(facts(spark, base_dir))


PAYMENT_COUNTS_SQL = WITH_WIDE + """
SELECT jenis_pembayaran, count(id_reservasi) AS n FROM wide GROUP BY jenis_pembayaran"""


def payment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings (wide rows) per payment type."""
    return fact_reports.payment_counts(facts(spark, base_dir))


PREFERENCE_COUNTS_SQL = WITH_WIDE + """
SELECT preferensi, count(preferensi) AS n FROM wide GROUP BY preferensi"""


def preference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each activity is named as a guest's preference."""
    return fact_reports.preference_counts(facts(spark, base_dir))


PAYMENT_SHARE_SQL = WITH_WIDE + """
SELECT jenis_pembayaran, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY jenis_pembayaran) AS INTEGER) AS position
FROM wide GROUP BY jenis_pembayaran"""


def payment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment type's share of all bookings, ordered by payment name."""
    return fact_reports.payment_share(facts(spark, base_dir))


PREFERENCE_RANK_SQL = WITH_WIDE + """
SELECT preferensi, count(preferensi) AS n,
       CAST(rank() OVER (ORDER BY count(preferensi) DESC) AS INTEGER) AS rank
FROM wide GROUP BY preferensi"""


def preference_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competition rank of preferred activities by how often they are named."""
    return fact_reports.preference_rank(facts(spark, base_dir))


COST_BIN_COUNTS_SQL = WITH_WIDE + """
SELECT CAST(floor(total_biaya / 284723) * 284723 AS BIGINT) AS cost_bin, count(*) AS n
FROM wide GROUP BY ALL"""


def cost_bin_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per fixed-width cost bin of 284,723."""
    return fact_reports.cost_bin_counts(facts(spark, base_dir))


# ------------------------------------------------------- reports under filters

SELECTED_ACTIVITIES = ["Snorkeling", "BBQ"]
SELECTED_PAYMENTS = ["Tunai", "E-Wallet"]

PAYMENT_SHARE_FOR_ACTIVITIES_SQL = WITH_WIDE + """
SELECT jenis_pembayaran, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY jenis_pembayaran) AS INTEGER) AS position
FROM wide
WHERE nama_aktivitas IN ('Snorkeling', 'BBQ') AND jenis_pembayaran IN ('Tunai', 'E-Wallet')
GROUP BY jenis_pembayaran"""


def payment_share_for_activities(spark: SparkSession, base_dir: str,
                                 activities: list[str] | None = None,
                                 payments: list[str] | None = None) -> DataFrame:
    """Payment share under the dashboard's activity and payment drop-downs."""
    return fact_reports.payment_share(
        facts(spark, base_dir),
        SELECTED_ACTIVITIES if activities is None else activities,
        SELECTED_PAYMENTS if payments is None else payments)


ACTIVITY_RATINGS_FOR_PAYMENT_SQL = WITH_WIDE + """
SELECT nama_aktivitas, avg(rating) AS avg_rating, count(*) AS n
FROM wide WHERE jenis_pembayaran = 'Transfer Bank' GROUP BY nama_aktivitas"""


def activity_ratings_for_payment(spark: SparkSession, base_dir: str,
                                 payment: str = "Transfer Bank") -> DataFrame:
    """Mean rating and row count per activity for the payment picked in the payment report."""
    return fact_reports.activity_ratings(facts(spark, base_dir), [payment])


MONTHLY_COST_FOR_SELECTION_SQL = WITH_EXTRACT + """
SELECT CAST(date_trunc('month', tanggal_reservasi) AS DATE) AS month, nama_aktivitas,
       avg(total_biaya) AS avg_cost
FROM extract WHERE nama_aktivitas = 'Camping' AND jenis_pembayaran = 'E-Wallet'
GROUP BY ALL"""


def monthly_cost_for_selection(spark: SparkSession, base_dir: str,
                               activity: str = "Camping", payment: str = "E-Wallet") -> DataFrame:
    """Monthly cost report for the activity and payment picked in the other reports."""
    return fact_reports.monthly_avg_cost(facts(spark, base_dir), [activity], [payment])


# ------------------------------------------------------------ wide-table views

PREVIEW_ROWS = 10


def preview_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten wide rows for a quick look, in no set order (the limit is the feature)."""
    return reports.preview(wide(spark, base_dir), PREVIEW_ROWS)


COLUMN_CARDINALITY_EXACT_SQL = WITH_WIDE + """
SELECT column_name, n_distinct FROM (
  UNPIVOT (SELECT """ + ", ".join(
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS {c}" for c in [
        "id_reservasi", "id_pembayaran", "id_wisatawan", "nama", "nomor_telepon",
        "tanggal_reservasi", "jumlah_orang", "total_biaya", "kategori", "deskripsi_wisatawan",
        "jenis_pembayaran", "deskripsi_pembayaran", "id_aktivitas", "tanggal_wisata",
        "nama_aktivitas", "deskripsi", "durasi", "tanggal_ulasan", "rating", "komentar",
        "preferensi"]) + """ FROM wide)
  ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)"""


def column_cardinality_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL values in each of the 21 wide columns."""
    return fact_reports.column_cardinality(facts(spark, base_dir), exact=True)


def column_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per wide column (about 0.8% standard error)."""
    return fact_reports.column_cardinality(facts(spark, base_dir), exact=False)


# The dashboard as it opens: one state of its drop-down lists and selections.
DASHBOARD_FILTERS = reports.ReportFilters(
    activities=["Snorkeling", "Camping", "BBQ"], payments=["Tunai", "E-Wallet"],
    selected_activities=["Camping", "BBQ"], selected_payments=["E-Wallet"])
# Which columns of each report hold its item, month, value and rank.
DASHBOARD_COLUMNS = {
    "payment_share": ("jenis_pembayaran", None, "share", None),
    "monthly_avg_cost": ("nama_aktivitas", "month", "avg_cost", None),
    "rating_sum_by_activity": ("nama_aktivitas", None, "rating_sum", None),
    "rating_avg_by_activity": ("nama_aktivitas", None, "avg_rating", None),
    "headline_totals": ("measure", None, "value", None),
    "preference_rank": ("preferensi", None, "n", "rank"),
}


def dashboard_reports(spark: SparkSession, base_dir: str,
                      filters: reports.ReportFilters = DASHBOARD_FILTERS) -> DataFrame:
    """All six dashboard reports under one filter state, as one table of items and values.

    The totals behind them are stored first, so that each fact is read once for all six.
    """
    totals = overwrite_table(fact_reports.dashboard_totals(load_booking_tables(spark, base_dir)),
                             job_dir(spark, "dashboard_totals", base_dir))
    out = None
    for name, report in fact_reports.reports_from_totals(totals, filters).items():
        item, month, value, rank = DASHBOARD_COLUMNS[name]
        rows = report.select(
            F.lit(name).alias("report"), F.col(item).alias("item"),
            (F.col(month) if month else F.lit(None)).cast("date").alias("month"),
            F.col(value).cast("double").alias("value"),
            (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"))
        out = rows if out is None else out.unionByName(rows)
    return out


def column_cardinality_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per wide column after each load, from sketches that the loads leave.

    The sketches stay in the run's folder; a further load adds its own with
    ``growth.load_sketches``, appended beside them.
    """
    folder = new_run_dir(spark, "column_cardinality_by_load")
    history = BookingTables(*[read_table(spark, base_dir, f"{name}_loads") for name in schemas.FACT_RAW_SCHEMAS],
                            *read_lookups(spark, base_dir))
    growth.history_sketches(history).write.parquet(f"{folder}/history")
    return growth.distinct_by_load(spark.read.schema(growth.SKETCHES).parquet(f"{folder}/history"))
