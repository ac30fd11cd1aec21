"""Stand-in booking data generated as a distributed job.

Every value is a seeded hash draw on the row number (see
``tidewater.functions.draws``), so any row count is produced in parallel
from ``spark.range`` and the same seed gives the same rows at any
partitioning.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import format_day_first
from tidewater.functions.draws import pick, uniform_int

# Comment phrases per rating (three each) and the text for any other rating.
RATING_PHRASES = {
    5: ["Pulau dan pemandunya juara", "Kami pasti kembali tahun depan", "Hari terbaik liburan kami"],
    4: ["Lautnya jernih, kapal agak penuh", "Anak-anak senang sekali", "Pemandu ramah dan tepat waktu"],
    3: ["Acaranya jalan, makanannya standar", "Sesuai harga", "Bagus saat pagi, ramai saat siang"],
    2: ["Kapal terlambat dua jam", "Alat yang disewakan sudah tua", "Jadwal berubah tanpa kabar"],
    1: ["Perjalanan dibatalkan di dermaga", "Pantainya penuh sampah", "Uang muka tidak dikembalikan"],
}
INVALID_RATING = "Rating tidak valid"

# Inclusive party-size range per traveller segment; any other code gets DEFAULT_PARTY.
PARTY_SIZE_RANGES = {
    "IDW1": (2, 15),
    "IDW2": (5, 30),
    "IDW3": (10, 30),
    "IDW4": (10, 30),
    "IDW5": (1, 1),
}
DEFAULT_PARTY = (1, 10)

# Given names used to build guest names of two or three words.
GIVEN_NAMES = [
    "Adi", "Ayu", "Bima", "Citra", "Dewi", "Dimas", "Eka", "Fajar", "Gita", "Hadi",
    "Indah", "Joko", "Kartika", "Lestari", "Made", "Nadia", "Nyoman", "Putri", "Rizky", "Sari",
    "Tono", "Utami", "Wahyu", "Wulan", "Yudi", "Yuni", "Agus", "Bayu", "Rina", "Sinta",
]
COST_UNIT = 200000  # total cost is this unit times 1 to 10


def comment_for_rating(rating: Column, seed: int, keys: list[Column],
                       phrases: dict[int, list[str]] | None = None) -> Column:
    """One of the rating's phrases, drawn repeatably; other ratings (and NULL) get the invalid text."""
    phrases = RATING_PHRASES if phrases is None else phrases
    out = None
    for value, choices in phrases.items():
        branch = pick(seed, "komentar", keys, list(choices))
        out = (F.when(rating == F.lit(value), branch) if out is None
               else out.when(rating == F.lit(value), branch))
    return out.otherwise(F.lit(INVALID_RATING))


def party_size_for_segment(segment: Column, seed: int, keys: list[Column],
                           ranges: dict[str, tuple[int, int]] | None = None,
                           default: tuple[int, int] = DEFAULT_PARTY) -> Column:
    """A party size drawn uniformly from the segment's inclusive range (codes compared exactly)."""
    ranges = PARTY_SIZE_RANGES if ranges is None else ranges
    low = F.lit(default[0])
    high = F.lit(default[1])
    for code, (lo, hi) in reversed(list(ranges.items())):
        low = F.when(segment == F.lit(code), F.lit(lo)).otherwise(low)
        high = F.when(segment == F.lit(code), F.lit(hi)).otherwise(high)
    return uniform_int(seed, "jumlah_orang", keys, low, high)


def _row_keys(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns]


def comment_by_rating(reviews: DataFrame, seed: int,
                      phrases: dict[int, list[str]] | None = None) -> DataFrame:
    """Replace each review's comment with a phrase chosen for its rating.

    The draw is keyed on the whole input row, so identical rows get the same
    phrase and the output does not depend on partitioning.
    """
    keys = _row_keys(reviews)
    return reviews.select("id_reservasi", "rating",
                          comment_for_rating(F.col("rating"), seed, keys, phrases).alias("komentar"))


def party_size_by_segment(reservations: DataFrame, seed: int,
                          ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Redraw each reservation's party size from its segment's range."""
    keys = _row_keys(reservations)
    size = party_size_for_segment(F.col("id_wisatawan"), seed, keys, ranges)
    return reservations.select("id_reservasi", "id_wisatawan", size.alias("jumlah_orang"))


def _with_drawn(rows: DataFrame, seed: int, name: str, values: DataFrame) -> DataFrame:
    """Add the column ``name`` with one of the values of a one-column frame, drawn uniformly per ``id``.

    The distinct values are numbered and joined on the drawn number, so a
    lookup of any length works; without values the column is NULL.
    """
    numbered = values.toDF(name).where(F.col(name).isNotNull()).distinct().withColumn(
        "_number", F.row_number().over(Window.orderBy(name)).cast("long"))
    number = uniform_int(seed, name, [F.col("id")], 1, max(1, numbered.count()))
    return rows.withColumn("_number", number).join(numbered, "_number", "left").drop("_number")


def generate_bookings(spark: SparkSession, n: int, seed: int, year: int,
                      segment_codes: DataFrame, payment_codes: DataFrame,
                      activity_codes: DataFrame, activity_names: DataFrame,
                      num_partitions: int | None = None) -> DataFrame:
    """``n`` bookings: one reservation, one activity and one review per row.

    Ids are ``R`` plus the row number padded to four digits; codes are drawn
    uniformly from the given one-column frames; dates are a day of ``year``, the trip 1 to
    5 days later and the review 1 to 3 days after the trip, as ``dd/MM/yy``.
    """
    ids = spark.range(1, n + 1, numPartitions=num_partitions)
    for name, values in (("id_wisatawan", segment_codes), ("id_pembayaran", payment_codes),
                         ("id_aktivitas", activity_codes), ("preferensi", activity_names)):
        ids = _with_drawn(ids, seed, name, values)
    i = [F.col("id")]
    booked = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                        uniform_int(seed, "day", i, 0,
                                    F.datediff(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)),
                                               F.make_date(F.lit(year), F.lit(1), F.lit(1))) - 1
                                    ).cast("int"))
    trip = F.date_add(booked, uniform_int(seed, "trip", i, 1, 5).cast("int"))
    review = F.date_add(trip, uniform_int(seed, "review", i, 1, 3).cast("int"))
    words = uniform_int(seed, "words", i, 2, 3).cast("int")
    names = F.array(*[pick(seed, f"name{k}", i, GIVEN_NAMES) for k in range(3)])
    phone = F.concat(F.lit("08"), F.lpad(uniform_int(seed, "phone", i, 0, 999_999_999)
                                         .cast("string"), 9, "0"))
    rating = uniform_int(seed, "rating", i, 1, 5).cast("int")
    base = ids.select(
        F.format_string("R%04d", F.col("id")).alias("id_reservasi"),
        "id_wisatawan",
        "id_pembayaran",
        F.array_join(F.slice(names, 1, words), " ").alias("nama"),
        phone.alias("nomor_telepon"),
        format_day_first(booked).alias("tanggal_reservasi"),
        (uniform_int(seed, "cost", i, 1, 10) * F.lit(COST_UNIT)).cast("long").alias("total_biaya"),
        "id_aktivitas",
        format_day_first(trip).alias("tanggal_wisata"),
        format_day_first(review).alias("tanggal_ulasan"),
        rating.alias("rating"),
        "preferensi",
        F.col("id").alias("_i"),
    )
    keys = [F.col("_i")]
    return base.select(
        "id_reservasi", "id_wisatawan", "id_pembayaran", "nama", "nomor_telepon",
        "tanggal_reservasi",
        party_size_for_segment(F.col("id_wisatawan"), seed, keys).alias("jumlah_orang"),
        "total_biaya", "id_aktivitas", "tanggal_wisata", "tanggal_ulasan", "rating",
        comment_for_rating(F.col("rating"), seed, keys).alias("komentar"),
        "preferensi",
    )
