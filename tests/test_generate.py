"""Generated bookings and redrawn columns obey their rules and repeat for a seed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day_first
from tidewater.operators import generate as ops
from tidewater.plans import generate as plans


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _lookups(spark, *lists):
    return [spark.createDataFrame([(v,) for v in values], "value string") for values in lists]


def test_lookups_of_any_length_are_drawn_from(spark):
    codes = spark.range(1001).selectExpr("concat('IDW', id)")
    df = ops.generate_bookings(spark, 20_000, 5, 2024, codes, *_lookups(spark, ["IDP1"], [], ["BBQ"]))
    assert df.select("id_wisatawan").distinct().count() == 1001
    assert df.where("id_aktivitas is not null").count() == 0


def test_generated_rows_follow_the_rules(spark):
    df = ops.generate_bookings(spark, 12_400, 7, 2024, *_lookups(
        spark, ["IDW1", "IDW2", "IDW3", "IDW4", "IDW5"], ["IDP1", "IDP2", "IDP3"], ["IDA1", "IDA2"], ["BBQ", "Camping"]),
                               num_partitions=3)
    assert df.count() == 12_400
    assert df.filter(F.col("id_reservasi") == "R12345").count() == 1
    assert df.filter(F.col("id_reservasi") == "R0001").count() == 1
    d = df.select(
        "*", parse_day_first("tanggal_reservasi").alias("b"),
        parse_day_first("tanggal_wisata").alias("t"), parse_day_first("tanggal_ulasan").alias("u"))
    bad = d.filter(
        (F.year("b") != 2024) | (F.datediff("t", "b") < 1) | (F.datediff("t", "b") > 5)
        | (F.datediff("u", "t") < 1) | (F.datediff("u", "t") > 3)
        | ~F.col("nomor_telepon").rlike("^08[0-9]{9}$")
        | ~F.col("total_biaya").isin([200000 * k for k in range(1, 11)])
        | ~F.col("rating").between(1, 5)
        | (F.size(F.split("nama", " ")) < 2) | (F.size(F.split("nama", " ")) > 3))
    assert bad.count() == 0
    for code, (lo, hi) in ops.PARTY_SIZE_RANGES.items():
        seg = df.filter(F.col("id_wisatawan") == code)
        assert seg.filter(~F.col("jumlah_orang").between(lo, hi)).count() == 0
    comments = df.filter(~F.col("komentar").isin(sum(ops.RATING_PHRASES.values(), [])))
    assert comments.count() == 0


def test_same_seed_same_rows_at_any_partitioning(spark):
    args = _lookups(spark, ["IDW1", "IDW5"], ["IDP1"], ["IDA1"], ["BBQ"])
    a = ops.generate_bookings(spark, 500, 3, 2024, *args, num_partitions=1)
    b = ops.generate_bookings(spark, 500, 3, 2024, *args, num_partitions=7)
    assert _rows(a) == _rows(b)


def test_comment_marks_invalid_ratings(spark):
    rows = [("R1", "01/01/24", r, "x", "BBQ") for r in [0, 6, None, -1, 10, 1, 5]]
    df = spark.createDataFrame(rows, "id_reservasi string, tanggal_ulasan string, rating int, "
                                     "komentar string, preferensi string")
    out = ops.comment_by_rating(df, 1).collect()
    assert [r.komentar for r in out[:5]] == [ops.INVALID_RATING] * 5
    assert out[5].komentar in ops.RATING_PHRASES[1] and out[6].komentar in ops.RATING_PHRASES[5]


def test_party_size_plan_on_odd_rows(spark, odd_dir):
    out = plans.party_size_by_segment(spark, odd_dir)
    lo = F.coalesce(*[F.when(F.col("id_wisatawan") == c, F.lit(r[0]))
                      for c, r in ops.PARTY_SIZE_RANGES.items()], F.lit(1))
    hi = F.coalesce(*[F.when(F.col("id_wisatawan") == c, F.lit(r[1]))
                      for c, r in ops.PARTY_SIZE_RANGES.items()], F.lit(10))
    assert out.filter(~F.col("jumlah_orang").between(lo, hi)).count() == 0
    assert out.filter((F.col("id_wisatawan") == "IDW5") & (F.col("jumlah_orang") != 1)).count() == 0
    assert _rows(out) == _rows(plans.party_size_by_segment(spark, odd_dir))


def test_comment_plan_covers_every_review(spark, odd_dir):
    out = plans.comment_by_rating(spark, odd_dir)
    assert out.filter(F.col("komentar").isNull()).count() == 0
    reviews = spark.read.parquet(f"{odd_dir}/ulasan_preferensi.parquet")
    assert out.count() == reviews.count()


def test_generate_plan_matches_reservation_count(spark, small_dir):
    out = plans.generate_bookings(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/reservasi_wisata.parquet").count()
    assert out.count() == n
    assert out.select("id_reservasi").distinct().count() == n
