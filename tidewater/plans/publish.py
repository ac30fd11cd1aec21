"""Jobs that store, export, mask and back up the booking tables.

Each job writes a new copy that replaces the last one once it is complete, or
appends only rows not already stored, and returns what it wrote, read back.  The
masking job builds the wide table once, stores it as Parquet and then reads
that copy for every later step, instead of recomputing the joins per output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators import enrich
from tidewater.operators.privacy import mask_phones as mask_phone_column
from tidewater.operators.loads import restrict_to_batch
from tidewater.operators.quality import verify_export, wide_checks
from tidewater.plans.wide_sql import WITH_EXTRACT, WITH_WIDE
from tidewater.session import job_dir, new_run_dir
from tidewater.sources import stored
from tidewater.sources.files import backup_table, read_backup
from tidewater.sources.journal import replace
from tidewater.sources.tables import BookingTables, load_booking_tables

MASKED_LOAD_PREFIX = "masked"


# ------------------------------------------------------------ stored tables

def publish_wide_table(tables: BookingTables, path: str) -> DataFrame:
    """Build the wide table and replace the stored copy at ``path``; returns the stored rows."""
    return stored.overwrite_table(enrich.wide_table(tables), path)


BUILD_WIDE_TABLE_SQL = WITH_WIDE + "SELECT * FROM wide"


def build_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the 21-column wide booking table and store it, replacing the old one."""
    path = job_dir(spark, "data_final", base_dir)
    return publish_wide_table(load_booking_tables(spark, base_dir), path)


JOIN_TRAVELLER_PROFILE_SQL = """
SELECT r.ID_Wisatawan AS id_wisatawan, r.ID_Reservasi AS id_reservasi,
       r.ID_Pembayaran AS id_pembayaran, r.Nama AS nama, r.Nomor_Telepon AS nomor_telepon,
       r.Tanggal_Reservasi AS tanggal_reservasi, r.Jumlah_Orang AS jumlah_orang,
       r.Total_Biaya AS total_biaya, p.kategori, p.deskripsi
FROM reservasi_wisata r JOIN master_profil_wisatawan p ON r.ID_Wisatawan = p.id_wisatawan"""


def join_traveller_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations with their traveller segment, stored as an intermediate table."""
    t = load_booking_tables(spark, base_dir)
    return stored.overwrite_table(enrich.with_traveller_profile(t.reservations, t.profiles),
                                  job_dir(spark, "reservasi_wisata_semi", base_dir))


JOIN_PAYMENT_TYPE_SQL = """
SELECT r.ID_Pembayaran AS id_pembayaran, r.ID_Wisatawan AS id_wisatawan,
       r.ID_Reservasi AS id_reservasi, r.Nama AS nama, r.Nomor_Telepon AS nomor_telepon,
       r.Tanggal_Reservasi AS tanggal_reservasi, r.Jumlah_Orang AS jumlah_orang,
       r.Total_Biaya AS total_biaya, p.kategori, p.deskripsi AS deskripsi_wisatawan,
       j.jenis_pembayaran, j.deskripsi AS deskripsi_pembayaran
FROM reservasi_wisata r
JOIN master_profil_wisatawan p ON r.ID_Wisatawan = p.id_wisatawan
JOIN master_jenis_pembayaran j ON r.ID_Pembayaran = j.id_pembayaran"""


def join_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations with segment and payment type, stored as an intermediate table."""
    t = load_booking_tables(spark, base_dir)
    return stored.overwrite_table(enrich.enriched_reservations(t), job_dir(spark, "reservasi_wisata_final", base_dir))


JOIN_ACTIVITY_CATALOGUE_SQL = """
SELECT a.ID_Aktivitas AS id_aktivitas, a.ID_Reservasi AS id_reservasi,
       a.Tanggal_Wisata AS tanggal_wisata, m.nama_aktivitas, m.deskripsi, m.durasi
FROM aktivitas_wisata a JOIN master_aktivitas_wisata m ON a.ID_Aktivitas = m.id_aktivitas"""


def join_activity_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities with name, description and duration, stored as an intermediate table."""
    t = load_booking_tables(spark, base_dir)
    return stored.overwrite_table(enrich.enriched_activities(t), job_dir(spark, "aktivitas_wisata_final", base_dir))


TYPED_EXTRACT_SQL = WITH_EXTRACT + "SELECT * FROM extract"


EXTRACT_PARTITION = "booking_month"


def publish_typed_extract(wide: DataFrame, path: str) -> DataFrame:
    """Store the typed extract partitioned by booking month, replacing the last copy.

    Month folders let readers of the extract prune whole months (a NULL date
    lands in Spark's default partition).  Returns the stored rows with the
    wide table's 21 columns in order.
    """
    extract = enrich.typed_extract(wide)
    # Each month's rows meet first, large months in several parts, so the files do not grow with the tasks.
    monthly = extract.withColumn(EXTRACT_PARTITION, F.trunc("tanggal_reservasi", "month")).hint("rebalance", EXTRACT_PARTITION)
    folder = replace(wide.sparkSession, path, lambda to: monthly.write.partitionBy(EXTRACT_PARTITION).parquet(to))
    stored_schema = T.StructType([*extract.schema.fields, T.StructField(EXTRACT_PARTITION, T.DateType())])
    return wide.sparkSession.read.schema(stored_schema).parquet(folder).select(*extract.columns)


def typed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting copy with parsed dates, stored as Parquet and replacing the last one."""
    wide = enrich.wide_table(load_booking_tables(spark, base_dir))
    return publish_typed_extract(wide, job_dir(spark, "typed_extract", base_dir))


# ----------------------------------------------------------- lookup tables

@dataclass(frozen=True)
class LookupSpec:
    table: str
    code: str
    label: str
    has_duration: bool


LOOKUPS = [
    LookupSpec(schemas.PROFILES_TABLE, "id_wisatawan", "kategori", False),
    LookupSpec(schemas.CATALOGUE_TABLE, "id_aktivitas", "nama_aktivitas", True),
    LookupSpec(schemas.PAYMENTS_TABLE, "id_pembayaran", "jenis_pembayaran", False),
]


def publish_lookups(lookups: dict[str, DataFrame], table_dir: str, csv_dir: str) -> DataFrame:
    """Store each lookup whole (Parquet) and as a comma CSV, replacing earlier copies.

    Returns every lookup row as ``(table_name, code, label, deskripsi, durasi)``,
    read back from the stored tables.
    """
    out = None
    for spec in LOOKUPS:
        df = lookups[spec.table]
        backup_table(df, f"{csv_dir}/{spec.table}")
        back = stored.overwrite_table(df, f"{table_dir}/{spec.table}")
        rows = back.select(
            F.lit(spec.table).alias("table_name"), F.col(spec.code).alias("code"),
            F.col(spec.label).alias("label"), "deskripsi",
            (F.col("durasi") if spec.has_duration else F.lit(None).cast("string")).alias("durasi"))
        out = rows if out is None else out.unionByName(rows)
    return out


PUBLISH_LOOKUP_TABLES_SQL = """
SELECT 'master_profil_wisatawan' AS table_name, id_wisatawan AS code, kategori AS label,
       deskripsi, CAST(NULL AS VARCHAR) AS durasi FROM master_profil_wisatawan
UNION ALL SELECT 'master_aktivitas_wisata', id_aktivitas, nama_aktivitas, deskripsi, durasi
FROM master_aktivitas_wisata
UNION ALL SELECT 'master_jenis_pembayaran', id_pembayaran, jenis_pembayaran, deskripsi, NULL
FROM master_jenis_pembayaran"""


def publish_lookup_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the three lookups as stored tables and CSV files for the joins and reports."""
    t = load_booking_tables(spark, base_dir)
    run = job_dir(spark, "lookups", base_dir)
    return publish_lookups({schemas.PROFILES_TABLE: t.profiles,
                            schemas.CATALOGUE_TABLE: t.catalogue,
                            schemas.PAYMENTS_TABLE: t.payments},
                           f"{run}/tables", f"{run}/csv")


# ------------------------------------------------------ exports and backups

def export_and_verify(wide: DataFrame, path: str) -> DataFrame:
    """Write the wide table as a header CSV folder, read it back and compare.

    Returns one row ``(written, missing, extra)``; missing and extra count rows
    lost or altered by the round trip, as multisets with NULL equal to NULL.
    """
    return verify_export(wide, backup_table(wide, path))


EXPORT_WIDE_CSV_SQL = WITH_WIDE + """
SELECT count(*) AS written, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra FROM wide"""


def export_wide_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the stored wide table as CSV and confirm the read-back lost and altered nothing.

    The wide table is stored once as Parquet and both the export and the
    comparison read that copy, so the fact joins run once.
    """
    run = job_dir(spark, "export_wide_csv", base_dir)
    wide = publish_wide_table(load_booking_tables(spark, base_dir), f"{run}/data_final")
    return export_and_verify(wide, f"{run}/data_final_csv")


BACKUP_WIDE_TABLE_SQL = WITH_WIDE + "SELECT * FROM wide"


def backup_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot the unmasked wide table to a CSV backup and return the backup's rows."""
    wide = enrich.wide_table(load_booking_tables(spark, base_dir))
    return backup_table(wide, job_dir(spark, "data_final_backup", base_dir))


# ------------------------------------------------------------------ masking

def _mask_sql(col: str) -> str:
    return (f"CASE WHEN length({col}) > 6 THEN substr({col}, 1, 2) || '****' || "
            f"substr({col}, length({col}) - 3, 4) ELSE {col} END")


MASK_PHONES_SQL = f"""
SELECT ID_Reservasi AS id_reservasi, ID_Wisatawan AS id_wisatawan, ID_Pembayaran AS id_pembayaran,
       Nama AS nama, {_mask_sql('Nomor_Telepon')} AS nomor_telepon,
       Tanggal_Reservasi AS tanggal_reservasi, Jumlah_Orang AS jumlah_orang,
       Total_Biaya AS total_biaya
FROM reservasi_wisata"""


def mask_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming reservations with phones masked to first 2, ``****``, last 4 characters."""
    return mask_phone_column(load_booking_tables(spark, base_dir).reservations)


MASKED_WIDE_SELECT_SQL = f"""
SELECT * REPLACE ({_mask_sql('nomor_telepon')} AS nomor_telepon) FROM wide"""
MASKED_WIDE_TABLE_SQL = WITH_WIDE + MASKED_WIDE_SELECT_SQL


def masked_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide table with every phone masked and all else unchanged."""
    return mask_phone_column(enrich.wide_table(load_booking_tables(spark, base_dir)))


def mask_csv(spark: SparkSession, export_path: str, masked_path: str) -> DataFrame:
    """Read the last wide CSV export with the phone kept as text, mask it, write the masked CSV.

    The export is read with the wide table's declared types, so ``nomor_telepon``
    stays text and keeps its leading zero.  Returns the masked file's rows.
    """
    return backup_table(mask_phone_column(read_backup(spark, export_path, schemas.WIDE)), masked_path)


MASK_CSV_EXPORT_SQL = MASKED_WIDE_TABLE_SQL


def mask_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the wide table, then mask its CSV copy into a masked CSV for loading."""
    wide = enrich.wide_table(load_booking_tables(spark, base_dir))
    run = job_dir(spark, "mask_csv", base_dir)
    backup_table(wide, f"{run}/data_final_csv")
    return mask_csv(spark, f"{run}/data_final_csv", f"{run}/data_final_masked_csv")


def append_new_rows(rows: DataFrame, table_path: str, load_id: str,
                    key: str = "id_reservasi") -> DataFrame:
    """Append ``rows`` minus the stored rows, as multisets, to a stored table.

    The table is created empty if missing.  A row stored ``k`` times is appended
    only as often as it occurs more than ``k`` times in ``rows`` (NULL equal to
    NULL).  The load writes into its own partition, so repeating the same load
    id replaces its earlier attempt.  When the rows carry ``key`` the table is
    bucketed by it and only stored rows sharing a key with ``rows`` take part
    in the difference, so the stored table is never shuffled whole.  A table
    without other rows takes all of them as they are.  Returns the appended rows.
    """
    spark = rows.sparkSession
    if key not in rows.columns:
        stored.ensure_table(spark, table_path, rows.schema)
        existing = stored.read_table(spark, table_path, rows.schema, exclude_load=load_id)
        stored.write_load(rows.exceptAll(existing), table_path, load_id)
        return stored.read_load(spark, table_path, rows.schema, load_id)
    table = stored.StoredTable(table_path, rows.schema, bucket_key=key)
    table.ensure(spark)
    existing = table.read(spark, exclude_load=load_id)
    if existing.isEmpty():
        table.write_load(rows, load_id)
        return table.read_load(spark, load_id)
    existing = restrict_to_batch(existing, rows, key=key)
    new_path = f"{table_path}_pending/{stored.LOAD_COLUMN}={load_id}"
    rows.exceptAll(existing).write.mode("overwrite").parquet(new_path)
    table.write_load(spark.read.parquet(new_path), load_id)
    return table.read_load(spark, load_id)


APPEND_MASKED_ROWS_SQL = MASKED_WIDE_TABLE_SQL


def append_masked_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append masked wide rows not already stored to the masked table, creating it if missing."""
    masked = masked_wide_table(spark, base_dir)
    table = new_run_dir(spark, "data_final_masked")
    return append_new_rows(masked, table, f"{MASKED_LOAD_PREFIX}-1")


@dataclass(frozen=True)
class MaskedPublishPaths:
    wide_table: str
    masked_csv: str
    masked_table: str
    backup: str


def publish_masked_job(tables: BookingTables, paths: MaskedPublishPaths, load_id: str) -> DataFrame:
    """The whole masking job; returns the check report over the unmasked wide table.

    Steps: create the masked table if missing; store the wide table once, in the
    same buckets; write the masked CSV; append masked rows not already stored; back up the unmasked
    wide table as CSV; count NULL phones and bad costs.  Checks report only.
    """
    spark = tables.reservations.sparkSession
    masked_table = stored.StoredTable(paths.masked_table, schemas.WIDE)
    masked_table.ensure(spark)
    wide = stored.overwrite_buckets(enrich.wide_table(tables), paths.wide_table, masked_table.bucket_count(spark))
    masked = mask_phone_column(wide)
    # The three outputs only read the stored wide table, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        steps = [pool.submit(backup_table, masked, paths.masked_csv),
                 pool.submit(append_new_rows, masked, paths.masked_table, load_id),
                 pool.submit(backup_table, wide, paths.backup, "gzip")]
        for step in steps:
            step.result()
    return wide_checks(wide)


PUBLISH_MASKED_SQL = WITH_WIDE + """
SELECT 'null_phone' AS rule, count(*) FILTER (WHERE nomor_telepon IS NULL) AS violations,
       count(*) FILTER (WHERE nomor_telepon IS NULL) = 0 AS passed FROM wide
UNION ALL
SELECT 'bad_cost', count(*) FILTER (WHERE total_biaya < 0 OR total_biaya IS NULL),
       count(*) FILTER (WHERE total_biaya < 0 OR total_biaya IS NULL) = 0 FROM wide"""


def publish_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the masking job end to end and return its check report."""
    run = new_run_dir(spark, "publish_masked")
    paths = MaskedPublishPaths(f"{run}/data_final", f"{run}/data_final_masked_csv",
                               f"{run}/data_final_masked", f"{run}/data_final_backup")
    return publish_masked_job(load_booking_tables(spark, base_dir), paths,
                              f"{MASKED_LOAD_PREFIX}-1")
