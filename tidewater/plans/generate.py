"""Generate stand-in bookings and redraw derived columns from a data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import generate
from tidewater.session import new_run_dir
from tidewater.sources.files import write_csv
from tidewater.sources.tables import load_booking_tables

DEFAULT_SEED = 20240101
BOOKING_YEAR = 2024
ROWS_PER_PARTITION = 1_000_000  # generated rows per task


def write_generated(bookings: DataFrame, out_dir: str) -> None:
    """Write the three fact files as header CSVs with their incoming header names."""
    for name, raw in schemas.FACT_RAW_SCHEMAS.items():
        write_csv(bookings.select([F.col(f.name.lower()).alias(f.name) for f in raw.fields]),
                  f"{out_dir}/{name}")


def generate_bookings(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many stand-in bookings as the incoming reservation file has rows, written as CSVs."""
    t = load_booking_tables(spark, base_dir)
    n = t.reservations.count()
    bookings = generate.generate_bookings(
        spark, n, seed, BOOKING_YEAR,
        t.profiles.select("id_wisatawan"), t.payments.select("id_pembayaran"),
        t.catalogue.select("id_aktivitas"), t.catalogue.select("nama_aktivitas"),
        num_partitions=max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION)))
    write_generated(bookings, new_run_dir(spark, "generated_bookings"))
    return bookings


def comment_by_rating(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each review's comment replaced by a phrase for its rating; invalid ratings marked."""
    return generate.comment_by_rating(load_booking_tables(spark, base_dir).reviews, seed)


def party_size_by_segment(spark: SparkSession, base_dir: str,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Each reservation's party size redrawn from its segment's range."""
    return generate.party_size_by_segment(load_booking_tables(spark, base_dir).reservations, seed)
