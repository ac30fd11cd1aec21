"""What guests will need and what they say: visits to plan for, and the words of their comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.dates import parse_day_first
from tidewater.operators import enrich
from tidewater.plans.wide_sql import WITH_WIDE, day_first_sql
from tidewater.sources.tables import BookingTables, load_booking_tables, read_lookups, read_stored

DAILY_GUESTS_SQL = f"""
WITH taken AS (
  SELECT DISTINCT id_reservasi, id_aktivitas, {day_first_sql('tanggal_wisata')} AS trip_date FROM aktivitas_wisata_db),
visits AS (
  SELECT t.id_aktivitas, t.trip_date, coalesce(r.jumlah_orang, 0) AS guests
  FROM taken t JOIN reservasi_wisata_db r USING (id_reservasi) JOIN master_aktivitas_wisata m USING (id_aktivitas)
  WHERE t.trip_date IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM visits)
SELECT d.trip_date, m.id_aktivitas, m.nama_aktivitas, count(v.guests) AS bookings,
       CAST(coalesce(sum(v.guests), 0) AS BIGINT) AS guests
FROM days d CROSS JOIN master_aktivitas_wisata m LEFT JOIN visits v USING (trip_date, id_aktivitas) GROUP BY ALL"""


def guests_by_day(reservations: DataFrame, activities: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Bookings and guests per activity on every day from the first visit to the last.

    A booking that takes an activity twice on one day counts once.  Days without
    visitors are filled in from one row per activity, after the visits have been
    summed, so no more rows than days × activities are ever put side by side.
    """
    names = catalogue.select("id_aktivitas", "nama_aktivitas")
    visits = (activities.select("id_reservasi", "id_aktivitas", parse_day_first("tanggal_wisata").alias("trip_date"))
              .where(F.col("trip_date").isNotNull()).distinct()
              .join(reservations.select("id_reservasi", F.coalesce("jumlah_orang", F.lit(0)).alias("guests")),
                    "id_reservasi")
              .join(names, "id_aktivitas")
              .groupBy("id_aktivitas", "nama_aktivitas", "trip_date")
              .agg(F.count(F.lit(1)).alias("bookings"), F.sum("guests").alias("guests")))
    nobody = names.withColumns({"trip_date": F.lit(None).cast("date"), "bookings": F.lit(0).cast("long"),
                                "guests": F.lit(0).cast("long")})
    everyone = Window.partitionBy()
    first, last = F.min("trip_date").over(everyone), F.max("trip_date").over(everyone)
    days = F.when(F.col("trip_date").isNull(), F.sequence("_first", "_last")).otherwise(F.array("trip_date"))
    return (visits.unionByName(nobody).withColumns({"_first": first, "_last": last})
            .withColumn("trip_date", F.explode(days))
            .groupBy("trip_date", "id_aktivitas", "nama_aktivitas")
            .agg(F.sum("bookings").alias("bookings"), F.sum("guests").alias("guests")))


def daily_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many guests each activity must expect on each day, to plan boats, guides and gear."""
    _, catalogue, _ = read_lookups(spark, base_dir)
    return guests_by_day(read_stored(spark, base_dir, schemas.RESERVATIONS_TABLE),
                         read_stored(spark, base_dir, schemas.ACTIVITIES_TABLE), catalogue)


# A word starts with a letter or digit and runs on over letters, digits and combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

COMMENT_WORDS_BY_ACTIVITY_SQL = WITH_WIDE + f""", spoken AS (
  SELECT nama_aktivitas, rating,
         unnest(list_distinct(list_transform(regexp_extract_all(komentar, '{WORD}'), lambda w: lower(w)))) AS word
  FROM wide)
SELECT nama_aktivitas, word, count(*) AS n, avg(rating) AS avg_rating FROM spoken GROUP BY ALL"""


def distinct_words(text: Column | str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def words_by_activity(tables: BookingTables) -> DataFrame:
    """Per activity and word: the wide rows whose comment holds the word, and their mean rating.

    Comments are cut into words only after each review has met the number of
    wide rows it stands for, so words are counted where they arise and only one
    row per activity, word and task is shuffled.
    """
    stays = enrich.enriched_reservations(tables).groupBy("id_reservasi").agg(F.count(F.lit(1)).alias("_stays"))
    trips = (enrich.enriched_activities(tables).groupBy("id_reservasi", "nama_aktivitas")
             .agg(F.count(F.lit(1)).alias("_trips")))
    rows = F.col("_stays") * F.col("_trips")
    return (tables.reviews.select("id_reservasi", "rating", "komentar").where(F.col("komentar").isNotNull())
            .join(stays, "id_reservasi").join(trips, "id_reservasi")
            .select("nama_aktivitas", "rating", rows.alias("_rows"), F.explode(distinct_words("komentar")).alias("word"))
            .groupBy("nama_aktivitas", "word")
            .agg(F.sum("_rows").alias("n"),
                 F.try_divide(F.sum(F.col("rating") * F.col("_rows")).cast("double"),
                              F.sum(F.when(F.col("rating").isNotNull(), F.col("_rows")))).alias("avg_rating")))


def comment_words_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words guests use about each activity, and how they rate it when they do."""
    return words_by_activity(load_booking_tables(spark, base_dir))
