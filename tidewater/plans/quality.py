"""Data-quality checks and diagnostics over the incoming files and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tidewater import schemas
from tidewater.operators import fact_reports, quality
from tidewater.operators.enrich import typed_extract, wide_table
from tidewater.operators.filters import negative_or_null_rows, null_rows
from tidewater.plans.wide_sql import WITH_EXTRACT, WITH_WIDE, day_first_sql
from tidewater.session import new_run_dir
from tidewater.sources.files import backup_table
from tidewater.sources.tables import load_booking_tables, lower_columns, read_table


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_table(load_booking_tables(spark, base_dir))


NULL_PHONE_CHECK_SQL = WITH_WIDE + """
SELECT 'null_phone' AS rule, count(*) FILTER (WHERE nomor_telepon IS NULL) AS violations,
       count(*) FILTER (WHERE nomor_telepon IS NULL) = 0 AS passed FROM wide"""


def null_phone_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows with a missing phone; reports and never fails the job."""
    return fact_reports.null_phone_check(load_booking_tables(spark, base_dir))


BAD_COST_CHECK_SQL = WITH_WIDE + """
SELECT 'bad_cost' AS rule,
       count(*) FILTER (WHERE total_biaya < 0 OR total_biaya IS NULL) AS violations,
       count(*) FILTER (WHERE total_biaya < 0 OR total_biaya IS NULL) = 0 AS passed FROM wide"""


def bad_cost_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows whose cost is negative or missing; zero is valid."""
    return fact_reports.bad_cost_check(load_booking_tables(spark, base_dir))


def _set_aside(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    return backup_table(rows, path)


NULL_PHONE_ROWS_SQL = WITH_WIDE + "SELECT * FROM wide WHERE nomor_telepon IS NULL"


def null_phone_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows with no phone, written to a CSV for follow-up and read back."""
    return _set_aside(spark, null_rows(_wide(spark, base_dir), "nomor_telepon"),
                      "null_phone_rows")


BAD_COST_ROWS_SQL = WITH_WIDE + "SELECT * FROM wide WHERE total_biaya < 0 OR total_biaya IS NULL"


def bad_cost_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows with a negative or missing cost, written to a CSV and read back."""
    return _set_aside(spark, negative_or_null_rows(_wide(spark, base_dir), "total_biaya"),
                      "bad_cost_rows")


def _reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_booking_tables(spark, base_dir).reservations


COLUMN_LIMIT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS rule, count(*) FILTER (WHERE length({c}) > {w}) AS violations, "
    f"count(*) FILTER (WHERE length({c}) > {w}) = 0 AS passed FROM reservasi_wisata"
    for c, w in schemas.RESERVATION_WIDTHS.items())


def column_limit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming reservation values too long for the stored table's text columns."""
    return quality.check_column_limits(_reservations(spark, base_dir), schemas.RESERVATION_WIDTHS)


_TOO_LONG = " OR ".join(f"length({c}) > {w}" for c, w in schemas.RESERVATION_WIDTHS.items())
QUALITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT r.*, count(*) OVER (PARTITION BY ID_Reservasi) AS n_id,
         p.id_wisatawan IS NOT NULL AND j.id_pembayaran IS NOT NULL AS known
  FROM reservasi_wisata r
  LEFT JOIN master_profil_wisatawan p ON r.ID_Wisatawan = p.id_wisatawan
  LEFT JOIN master_jenis_pembayaran j ON r.ID_Pembayaran = j.id_pembayaran),
c AS (
  SELECT count(*) FILTER (WHERE Nomor_Telepon IS NULL) AS null_phone,
         count(*) FILTER (WHERE Total_Biaya < 0 OR Total_Biaya IS NULL) AS bad_cost,
         count(*) FILTER (WHERE ID_Reservasi IS NULL OR n_id > 1) AS key_violation,
         count(*) FILTER (WHERE {_TOO_LONG}) AS too_long,
         count(*) FILTER (WHERE NOT known) AS unknown_code
  FROM r)
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 1 AS o, 'null_phone' AS rule, null_phone AS violations FROM c
  UNION ALL SELECT 2, 'bad_cost', bad_cost FROM c
  UNION ALL SELECT 3, 'key_violation', key_violation FROM c
  UNION ALL SELECT 4, 'too_long', too_long FROM c
  UNION ALL SELECT 5, 'unknown_code', unknown_code FROM c)"""


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reservation rule in one pass over the incoming file, one row per rule."""
    t = load_booking_tables(spark, base_dir)
    return quality.quality_summary(t.reservations, t.profiles, t.payments,
                                   schemas.RESERVATION_WIDTHS)


def _bad(col: str) -> str:
    return f"{col} IS NOT NULL AND ({day_first_sql(col)}) IS NULL"


DATE_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_dates,"
    f" count(*) FILTER (WHERE {_bad(c)}) AS bad_dates FROM {t}"
    for t, c in [("reservasi_wisata", "Tanggal_Reservasi"), ("aktivitas_wisata", "Tanggal_Wisata"),
                 ("ulasan_preferensi", "Tanggal_Ulasan")])


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact table: rows, missing dates and dates that are not strict dd/MM/yy."""
    t = load_booking_tables(spark, base_dir)
    return quality.date_parse_failures({
        schemas.RESERVATIONS_TABLE: (t.reservations, "tanggal_reservasi"),
        schemas.ACTIVITIES_TABLE: (t.activities, "tanggal_wisata"),
        schemas.REVIEWS_TABLE: (t.reviews, "tanggal_ulasan"),
    })


DATE_ORDER_VIOLATIONS_SQL = WITH_EXTRACT + """
SELECT id_reservasi, tanggal_reservasi, tanggal_wisata, tanggal_ulasan,
       coalesce(tanggal_wisata < tanggal_reservasi, false) AS trip_before_booking,
       coalesce(tanggal_ulasan < tanggal_wisata, false) AS review_before_trip
FROM extract
WHERE coalesce(tanggal_wisata < tanggal_reservasi, false)
   OR coalesce(tanggal_ulasan < tanggal_wisata, false)"""


def date_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows whose trip precedes the booking or whose review precedes the trip."""
    return quality.date_order_violations(typed_extract(_wide(spark, base_dir)))


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT ID_Reservasi AS id_reservasi, count(*) AS n FROM reservasi_wisata
GROUP BY ID_Reservasi HAVING count(*) > 1 OR ID_Reservasi IS NULL"""


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation ids that are NULL or carried by more than one incoming row."""
    return quality.check_primary_key(_reservations(spark, base_dir), ["id_reservasi"])


RESERVATION_CONFLICTS_SQL = """
SELECT ID_Reservasi AS id_reservasi, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT ID_Reservasi, count(*) AS n FROM reservasi_wisata GROUP BY ALL)
GROUP BY ID_Reservasi HAVING count(*) >= 2"""
RESERVATION_CONFLICTS_SQL = RESERVATION_CONFLICTS_SQL.replace(
    "SELECT ID_Reservasi, count(*) AS n FROM reservasi_wisata GROUP BY ALL",
    "SELECT ID_Reservasi, count(*) AS n FROM reservasi_wisata GROUP BY ID_Reservasi, "
    "ID_Wisatawan, ID_Pembayaran, Nama, Nomor_Telepon, Tanggal_Reservasi, Jumlah_Orang, "
    "Total_Biaya")


def reservation_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation ids carried in two or more different row versions."""
    return quality.reservation_conflicts(_reservations(spark, base_dir))


DEDUPE_RESERVATIONS_SQL = """
SELECT DISTINCT ID_Reservasi AS id_reservasi, ID_Wisatawan AS id_wisatawan,
       ID_Pembayaran AS id_pembayaran, Nama AS nama, Nomor_Telepon AS nomor_telepon,
       Tanggal_Reservasi AS tanggal_reservasi, Jumlah_Orang AS jumlah_orang,
       Total_Biaya AS total_biaya
FROM reservasi_wisata"""


def dedupe_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incoming reservations with exact repeats removed (NULL equal to NULL)."""
    return _reservations(spark, base_dir).distinct()


ORPHAN_FACT_ROWS_SQL = """
SELECT 'aktivitas_wisata' AS table_name, ID_Reservasi AS id_reservasi, count(*) AS n
FROM aktivitas_wisata a
WHERE NOT EXISTS (SELECT 1 FROM reservasi_wisata r WHERE r.ID_Reservasi = a.ID_Reservasi)
GROUP BY ID_Reservasi
UNION ALL
SELECT 'ulasan_preferensi', ID_Reservasi, count(*)
FROM ulasan_preferensi u
WHERE NOT EXISTS (SELECT 1 FROM reservasi_wisata r WHERE r.ID_Reservasi = u.ID_Reservasi)
GROUP BY ID_Reservasi"""


def orphan_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity and review rows that point to no incoming reservation."""
    t = load_booking_tables(spark, base_dir)
    return quality.orphan_rows({schemas.ACTIVITIES_TABLE: t.activities,
                                schemas.REVIEWS_TABLE: t.reviews}, t.reservations)


UNKNOWN_CODES_SQL = """
SELECT 'id_wisatawan' AS column_name, ID_Wisatawan AS code, count(*) AS n FROM reservasi_wisata r
WHERE NOT EXISTS (SELECT 1 FROM master_profil_wisatawan p WHERE p.id_wisatawan = r.ID_Wisatawan)
GROUP BY ID_Wisatawan
UNION ALL
SELECT 'id_pembayaran', ID_Pembayaran, count(*) FROM reservasi_wisata r
WHERE NOT EXISTS (SELECT 1 FROM master_jenis_pembayaran p WHERE p.id_pembayaran = r.ID_Pembayaran)
GROUP BY ID_Pembayaran
UNION ALL
SELECT 'id_aktivitas', ID_Aktivitas, count(*) FROM aktivitas_wisata a
WHERE NOT EXISTS (SELECT 1 FROM master_aktivitas_wisata m WHERE m.id_aktivitas = a.ID_Aktivitas)
GROUP BY ID_Aktivitas"""


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup codes used in the fact files that have no lookup row, with row counts."""
    t = load_booking_tables(spark, base_dir)
    return quality.unknown_codes([
        ("id_wisatawan", t.reservations, t.profiles),
        ("id_pembayaran", t.reservations, t.payments),
        ("id_aktivitas", t.activities, t.catalogue),
    ])


_PER_ID_SQL = """
WITH res AS (
  SELECT r.ID_Reservasi AS id, count(*) AS n FROM reservasi_wisata r
  JOIN master_profil_wisatawan p ON r.ID_Wisatawan = p.id_wisatawan
  JOIN master_jenis_pembayaran j ON r.ID_Pembayaran = j.id_pembayaran GROUP BY 1),
act AS (
  SELECT a.ID_Reservasi AS id, count(*) AS n FROM aktivitas_wisata a
  JOIN master_aktivitas_wisata m ON a.ID_Aktivitas = m.id_aktivitas GROUP BY 1),
rev AS (SELECT ID_Reservasi AS id, count(*) AS n FROM ulasan_preferensi GROUP BY 1)"""

JOIN_LOSS_REPORT_SQL = _PER_ID_SQL + """,
kept AS (
  SELECT res.id, res.n AS r, act.n AS a, rev.n AS v FROM res
  JOIN act ON act.id = res.id JOIN rev ON rev.id = res.id),
w AS (SELECT CAST(coalesce(sum(r * a * v), 0) AS BIGINT) AS wide_rows,
             CAST(coalesce(sum(r), 0) AS BIGINT) AS r, CAST(coalesce(sum(a), 0) AS BIGINT) AS a,
             CAST(coalesce(sum(v), 0) AS BIGINT) AS v FROM kept)
SELECT 'reservasi_wisata' AS table_name, (SELECT count(*) FROM reservasi_wisata) AS rows_in,
       r AS rows_kept, (SELECT count(*) FROM reservasi_wisata) - r AS rows_dropped, wide_rows FROM w
UNION ALL
SELECT 'aktivitas_wisata', (SELECT count(*) FROM aktivitas_wisata), a,
       (SELECT count(*) FROM aktivitas_wisata) - a, wide_rows FROM w
UNION ALL
SELECT 'ulasan_preferensi', (SELECT count(*) FROM ulasan_preferensi), v,
       (SELECT count(*) FROM ulasan_preferensi) - v, wide_rows FROM w"""


def join_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact table, rows that reach the wide table and rows the inner joins drop."""
    return quality.join_loss_report(
        load_booking_tables(spark, base_dir),
        (schemas.RESERVATIONS_TABLE, schemas.ACTIVITIES_TABLE, schemas.REVIEWS_TABLE))


REPEATED_COST_RESERVATIONS_SQL = WITH_WIDE.replace("WITH ", _PER_ID_SQL + ",\n", 1) + """,
per AS (SELECT id_reservasi, count(*) AS wide_rows FROM wide GROUP BY 1 HAVING count(*) >= 2)
SELECT per.id_reservasi, per.wide_rows, res.n AS reservation_rows, act.n AS activity_rows,
       rev.n AS review_rows
FROM per JOIN res ON res.id = per.id_reservasi JOIN act ON act.id = per.id_reservasi
JOIN rev ON rev.id = per.id_reservasi"""


def repeated_cost_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations whose cost repeats over several wide rows, with the multiplying counts."""
    return quality.repeated_cost_reservations(load_booking_tables(spark, base_dir))



_DETAIL_WIDTHS = {schemas.ACTIVITIES_TABLE: schemas.ACTIVITY_WIDTHS, schemas.REVIEWS_TABLE: schemas.REVIEW_WIDTHS}
ACTIVITY_REVIEW_LIMIT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS rule, count(*) FILTER (WHERE length({c}) > {w}) AS violations, "
    f"count(*) FILTER (WHERE length({c}) > {w}) = 0 AS passed FROM {table}"
    for table, widths in _DETAIL_WIDTHS.items() for c, w in widths.items())


def activity_review_limit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming activity and review values too long for the stored tables' text columns."""
    out = None
    for table, widths in _DETAIL_WIDTHS.items():
        rows = lower_columns(read_table(spark, base_dir, table, schemas.FACT_RAW_SCHEMAS[table]))
        checked = quality.check_column_limits(rows, widths).select(
            F.lit(table).alias("table_name"), "rule", "violations", "passed")
        out = checked if out is None else out.unionByName(checked)
    return out
