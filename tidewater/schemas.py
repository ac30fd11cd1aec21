"""Column names, declared types and stored widths of the booking tables.

Raw fact files keep their CSV header names (``ID_Reservasi`` ...); stored
tables, intermediates and the wide table use the lower-case names.  All text
is ``string``; party size and cost are ``bigint``; the rating is ``int``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw incoming files, header names as delivered.
RESERVATIONS_RAW = _struct([
    ("ID_Reservasi", S), ("ID_Wisatawan", S), ("ID_Pembayaran", S), ("Nama", S),
    ("Nomor_Telepon", S), ("Tanggal_Reservasi", S), ("Jumlah_Orang", L), ("Total_Biaya", L),
])
ACTIVITIES_RAW = _struct([("ID_Reservasi", S), ("ID_Aktivitas", S), ("Tanggal_Wisata", S)])
REVIEWS_RAW = _struct([
    ("ID_Reservasi", S), ("Tanggal_Ulasan", S), ("Rating", I), ("Komentar", S), ("Preferensi", S),
])


def lower_schema(schema: T.StructType) -> T.StructType:
    """The same schema with lower-case field names (the stored tables' naming)."""
    return T.StructType([T.StructField(f.name.lower(), f.dataType, True) for f in schema.fields])


RESERVATIONS = lower_schema(RESERVATIONS_RAW)
ACTIVITIES = lower_schema(ACTIVITIES_RAW)
REVIEWS = lower_schema(REVIEWS_RAW)

PROFILES = _struct([("id_wisatawan", S), ("kategori", S), ("deskripsi", S)])
CATALOGUE = _struct([("id_aktivitas", S), ("nama_aktivitas", S), ("deskripsi", S), ("durasi", S)])
PAYMENTS = _struct([("id_pembayaran", S), ("jenis_pembayaran", S), ("deskripsi", S)])

# The wide booking table, in its published column order.
WIDE = _struct([
    ("id_reservasi", S), ("id_pembayaran", S), ("id_wisatawan", S), ("nama", S),
    ("nomor_telepon", S), ("tanggal_reservasi", S), ("jumlah_orang", L), ("total_biaya", L),
    ("kategori", S), ("deskripsi_wisatawan", S), ("jenis_pembayaran", S),
    ("deskripsi_pembayaran", S), ("id_aktivitas", S), ("tanggal_wisata", S),
    ("nama_aktivitas", S), ("deskripsi", S), ("durasi", S), ("tanggal_ulasan", S),
    ("rating", I), ("komentar", S), ("preferensi", S),
])
WIDE_COLUMNS = WIDE.fieldNames()
DATE_COLUMNS = ["tanggal_reservasi", "tanggal_wisata", "tanggal_ulasan"]

# Character widths of the stored tables' text columns (VARCHAR(n) in the target database).
RESERVATION_WIDTHS = {
    "id_reservasi": 20, "id_wisatawan": 20, "id_pembayaran": 20,
    "nama": 30, "nomor_telepon": 15, "tanggal_reservasi": 10,
}
ACTIVITY_WIDTHS = {"id_reservasi": 20, "id_aktivitas": 20, "tanggal_wisata": 20}
REVIEW_WIDTHS = {"id_reservasi": 20, "tanggal_ulasan": 20, "komentar": 50, "preferensi": 20}

# Table names as stored in a data folder (one Parquet file or folder each).
RESERVATIONS_TABLE = "reservasi_wisata"
ACTIVITIES_TABLE = "aktivitas_wisata"
REVIEWS_TABLE = "ulasan_preferensi"
PROFILES_TABLE = "master_profil_wisatawan"
CATALOGUE_TABLE = "master_aktivitas_wisata"
PAYMENTS_TABLE = "master_jenis_pembayaran"
STORED_SUFFIX = "_db"

FACT_RAW_SCHEMAS = {
    RESERVATIONS_TABLE: RESERVATIONS_RAW,
    ACTIVITIES_TABLE: ACTIVITIES_RAW,
    REVIEWS_TABLE: REVIEWS_RAW,
}
LOOKUP_SCHEMAS = {PROFILES_TABLE: PROFILES, CATALOGUE_TABLE: CATALOGUE, PAYMENTS_TABLE: PAYMENTS}
