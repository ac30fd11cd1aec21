"""Streaming jobs run over a data folder's fact files until every row is consumed.

Each job starts its queries with an ``availableNow`` trigger, waits for them
to drain the input and returns the final stored result.  In production the
same functions run continuously (``available_now=False``) over a folder that
keeps receiving files.  Checkpoints, stored tables and results go to a fresh
folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators import loads
from tidewater.plans.loads import seed_targets
from tidewater.plans.quality import DATE_PARSE_FAILURES_SQL, UNKNOWN_CODES_SQL
from tidewater.plans.reports import (
    MONTHLY_AVG_COST_SQL,
    PAYMENT_SHARE_SQL,
)
from tidewater.plans.wide_sql import WITH_WIDE
from tidewater.session import new_run_dir
from tidewater.sources import stored
from tidewater.sources.tables import read_lookups, table_path
from tidewater.streaming import aggregates, csv_files
from tidewater.streaming.loads import STREAM_LOAD_PREFIX, ingest_stream
from tidewater.streaming.sources import fact_stream, run_to_end, single_file_glob, use_disk_backed_state
from tidewater.streaming.wide import append_to_table, masked_stream, wide_stream


def _stream(spark: SparkSession, base_dir: str, spec: loads.FactSpec) -> DataFrame:
    return fact_stream(spark, single_file_glob(table_path(base_dir, spec.name)), spec)


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    use_disk_backed_state(spark)
    profiles, catalogue, payments = read_lookups(spark, base_dir)
    return wide_stream(_stream(spark, base_dir, loads.RESERVATIONS),
                       _stream(spark, base_dir, loads.ACTIVITIES),
                       _stream(spark, base_dir, loads.REVIEWS), profiles, catalogue, payments)


def maintain_wide_table(spark: SparkSession, base_dir: str, run: str) -> str:
    """Run the wide-table stream into ``<run>/data_final``; returns the table path."""
    path = f"{run}/data_final"
    run_to_end(append_to_table(_wide(spark, base_dir), path, f"{run}/checkpoints/data_final"))
    return path


STREAM_WIDE_TABLE_SQL = WITH_WIDE + "SELECT * FROM wide"


def stream_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide table maintained from the three fact streams; returns the stored rows."""
    run = new_run_dir(spark, "stream_wide_table")
    return spark.read.schema(schemas.WIDE).parquet(maintain_wide_table(spark, base_dir, run))


STREAM_MASKED_PUBLISH_SQL = WITH_WIDE + """
SELECT * REPLACE (CASE WHEN length(nomor_telepon) > 6 THEN substr(nomor_telepon, 1, 2) || '****'
  || substr(nomor_telepon, length(nomor_telepon) - 3, 4) ELSE nomor_telepon END AS nomor_telepon)
FROM wide"""


def stream_masked_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked wide rows appended to the masked table as they arrive, exactly once."""
    run = new_run_dir(spark, "stream_masked_publish")
    path = f"{run}/data_final_masked"
    run_to_end(append_to_table(masked_stream(_wide(spark, base_dir)), path,
                               f"{run}/checkpoints/data_final_masked"))
    return spark.read.schema(schemas.WIDE).parquet(path)


def _report(spark: SparkSession, base_dir: str, label: str, columns: list[str], build,
            finish=None) -> DataFrame:
    """Join the streams into the few wide columns a report needs, then keep the report current.

    Projecting before the sink lets Catalyst prune the stream-stream join
    state to those columns (plus the join key), so every buffered row is a
    fraction of a wide row.  The aggregate then runs as a second stream over
    the joined rows, since Spark allows no aggregation after a stream-stream
    join in update or complete mode.
    """
    use_disk_backed_state(spark)
    run = new_run_dir(spark, label)
    joined = f"{run}/joined"
    run_to_end(append_to_table(_wide(spark, base_dir).select(*columns), joined,
                               f"{run}/checkpoints/joined"))
    schema = T.StructType([schemas.WIDE[c] for c in columns])
    rows = spark.readStream.schema(schema).parquet(joined)
    result = f"{run}/result"
    run_to_end(aggregates.keep_result(build(rows), result, f"{run}/checkpoints/result", finish))
    return spark.read.parquet(result)


STREAM_RATING_BY_ACTIVITY_SQL = WITH_WIDE + """
SELECT nama_aktivitas, count(*) AS n, CAST(sum(rating) AS BIGINT) AS rating_sum,
       avg(rating) AS avg_rating
FROM wide GROUP BY nama_aktivitas"""


def stream_rating_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-activity row count, rating sum and mean rating kept current over the streams."""
    return _report(spark, base_dir, "stream_rating_by_activity", ["nama_aktivitas", "rating"],
                   aggregates.rating_by_activity)


STREAM_PAYMENT_SHARE_SQL = PAYMENT_SHARE_SQL


def stream_payment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment type's share of bookings kept current over the streams."""
    return _report(spark, base_dir, "stream_payment_share", ["jenis_pembayaran"],
                   aggregates.payment_counts, aggregates.payment_share_result)


STREAM_MONTHLY_AVG_COST_SQL = MONTHLY_AVG_COST_SQL


def stream_monthly_avg_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly average cost per activity kept current; late bookings count in their month."""
    return _report(spark, base_dir, "stream_monthly_avg_cost",
                   ["tanggal_reservasi", "nama_aktivitas", "total_biaya"], aggregates.monthly_avg_cost)


STREAM_QUALITY_COUNTS_SQL = """
SELECT 'null_phone' AS rule, count(*) FILTER (WHERE Nomor_Telepon IS NULL) AS violations,
       count(*) FILTER (WHERE Nomor_Telepon IS NULL) = 0 AS passed FROM reservasi_wisata
UNION ALL
SELECT 'bad_cost', count(*) FILTER (WHERE Total_Biaya < 0 OR Total_Biaya IS NULL),
       count(*) FILTER (WHERE Total_Biaya < 0 OR Total_Biaya IS NULL) = 0 FROM reservasi_wisata"""


def stream_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of missing phones and bad costs over the reservation stream."""
    run = new_run_dir(spark, "stream_quality_counts")
    counts = aggregates.quality_counts(_stream(spark, base_dir, loads.RESERVATIONS))
    result = f"{run}/result"
    run_to_end(aggregates.keep_result(counts, result, f"{run}/checkpoints/result",
                                      aggregates.quality_result))
    return spark.read.parquet(result)


STREAM_DATE_PARSE_FAILURES_SQL = DATE_PARSE_FAILURES_SQL


def stream_date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-table counts of missing and malformed day-first dates as files arrive."""
    run = new_run_dir(spark, "stream_date_parse_failures")
    dates = None
    for spec, col in ((loads.RESERVATIONS, "tanggal_reservasi"), (loads.ACTIVITIES, "tanggal_wisata"),
                      (loads.REVIEWS, "tanggal_ulasan")):
        part = _stream(spark, base_dir, spec).select(
            F.lit(spec.name).alias("table_name"), F.col(col).alias("date"))
        dates = part if dates is None else dates.unionByName(part)
    result = f"{run}/result"
    run_to_end(aggregates.keep_result(aggregates.date_failures(dates), result,
                                      f"{run}/checkpoints/result"))
    return spark.read.parquet(result).select("table_name", "rows", "null_dates", "bad_dates")


STREAM_UNKNOWN_CODES_SQL = UNKNOWN_CODES_SQL


def stream_unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of lookup codes in arriving fact rows that have no lookup row.

    Each arriving row meets the static lookup in a stream-static anti join (the
    lookup is broadcast when its size allows), so only unknown codes reach the
    aggregate, whose state is one row per column and unknown code.
    """
    run = new_run_dir(spark, "stream_unknown_codes")
    profiles, catalogue, payments = read_lookups(spark, base_dir)
    reservations = _stream(spark, base_dir, loads.RESERVATIONS)
    activities = _stream(spark, base_dir, loads.ACTIVITIES)
    unknown = None
    for col, facts, lookup in (("id_wisatawan", reservations, profiles),
                               ("id_pembayaran", reservations, payments),
                               ("id_aktivitas", activities, catalogue)):
        part = (facts.select(col).join(lookup.select(col), col, "left_anti")
                .select(F.lit(col).alias("column_name"), F.col(col).alias("code")))
        unknown = part if unknown is None else unknown.unionByName(part)
    counts = unknown.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))
    result = f"{run}/result"
    run_to_end(aggregates.keep_result(counts, result, f"{run}/checkpoints/result"))
    return spark.read.parquet(result).select("column_name", "code", "n")


def _ingest(spark: SparkSession, base_dir: str, spec: loads.FactSpec) -> DataFrame:
    run = new_run_dir(spark, f"stream_ingest_{spec.name}")
    seed_targets(spark, base_dir, f"{run}/target", [spec])
    target = f"{run}/target/{spec.name}"
    run_to_end(ingest_stream(_stream(spark, base_dir, spec), spec, target,
                             f"{run}/quarantine/{spec.name}", f"{run}/checkpoints/{spec.name}"))
    return stored.StoredTable(target, spec.schema).read_loads(spark, STREAM_LOAD_PREFIX)


def stream_ingest_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations loaded continuously under the batch load's rules."""
    return _ingest(spark, base_dir, loads.RESERVATIONS)


def stream_ingest_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities loaded continuously, inserting only unseen rows."""
    return _ingest(spark, base_dir, loads.ACTIVITIES)


def stream_ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews loaded continuously, inserting only unseen rows."""
    return _ingest(spark, base_dir, loads.REVIEWS)


def stream_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows from CSV files as they arrive; wrong files and lines are set aside with their reason."""
    run = new_run_dir(spark, "stream_csv_files")
    files = spark.readStream.schema("file_id long, table_name string, content string").parquet(
        single_file_glob(table_path(base_dir, "csv_files")))
    run_to_end(csv_files.store_lines(files, f"{run}/lines", f"{run}/checkpoints/lines"))
    return csv_files.accepted_rows(spark.read.schema(csv_files.LINES).parquet(f"{run}/lines"))
