"""Properties of the column expressions, checked on generated values in one DataFrame each."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day_first
from tidewater.functions.draws import uniform_int
from tidewater.functions.text import mask_phone
from tidewater.operators.filters import bin_measure
from tidewater.operators.reports import payment_share

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
phones = st.one_of(st.none(), st.text(alphabet="0123456789+-* é", max_size=16))


@SETTINGS
@given(st.lists(phones, min_size=1, max_size=40))
def test_mask_keeps_ends_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select("p", mask_phone("p").alias("m"),
                     mask_phone(mask_phone("p")).alias("mm")).collect()
    for r in rows:
        if r.p is None or len(r.p) <= 6:
            assert r.m == r.p
        else:
            assert r.m == r.p[:2] + "****" + r.p[-4:] and len(r.m) == 10
        assert r.mm == r.m


def _python_parse(text):
    if text is None or len(text) != 8 or text[2] != "/" or text[5] != "/":
        return None
    parts = (text[0:2], text[3:5], text[6:8])
    if not all(p.isascii() and p.isdigit() for p in parts):
        return None
    try:
        return dt.date(2000 + int(parts[2]), int(parts[1]), int(parts[0]))
    except ValueError:
        return None


day_texts = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y:02d}", st.integers(0, 39), st.integers(0, 19),
              st.integers(0, 99)),
    st.text(alphabet="0123456789/-", max_size=10),
)


@SETTINGS
@given(st.lists(day_texts, min_size=1, max_size=40))
def test_strict_day_first_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", parse_day_first("s").alias("d")).collect():
        assert r.d == _python_parse(r.s), r.s


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3_000_000_000, 3_000_000_000)), min_size=1,
                max_size=40))
def test_bin_lower_edge_matches_floor(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    for r in df.select("c", bin_measure("c").alias("b")).collect():
        assert r.b == (None if r.c is None else (r.c // 284723) * 284723)


@SETTINGS
@given(st.lists(st.sampled_from(["Tunai", "E-Wallet", "Transfer Bank", "Kartu"]), min_size=1,
                max_size=60))
def test_shares_sum_to_one(spark, payments):
    wide = spark.createDataFrame([(f"R{i}", p) for i, p in enumerate(payments)],
                                 "id_reservasi string, jenis_pembayaran string")
    rows = payment_share(wide).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert [r.jenis_pembayaran for r in sorted(rows, key=lambda r: r.position)] == \
        sorted(set(payments))


@SETTINGS
@given(st.integers(0, 2**31), st.integers(-50, 50), st.integers(0, 50))
def test_draws_stay_in_range(spark, seed, low, width):
    df = spark.range(0, 500)
    d = df.select(uniform_int(seed, "t", [F.col("id")], low, low + width).alias("v"))
    lo, hi = d.agg(F.min("v"), F.max("v")).collect()[0]
    assert low <= lo <= hi <= low + width
