"""Factorized reports equal the same reports over materialized wide rows."""

from __future__ import annotations

import random

import pytest

from tidewater.operators import enrich, fact_reports, reports
from tidewater.sources.tables import BookingTables


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def hot_tables(spark):
    rng = random.Random(5)
    codes_w = ["IDW1", "IDW2", "IDW9", None]
    codes_p = ["IDP1", "IDP2", None]
    codes_a = ["IDA1", "IDA2", "IDA3", "IDA9", None]
    dates = ["01/02/24", "15/03/24", "31/02/24", "3/2/24", None, "20/12/23"]
    res, act, rev = [], [], []
    for i in range(120):
        rid = "HOT" if i % 3 == 0 else f"R{i % 50}"  # one id carries a third of the rows
        res.append((rid, rng.choice(codes_w), rng.choice(codes_p), "Ana", None if i % 7 == 0 else "0812",
                    rng.choice(dates), rng.choice([None, 1, 4]), rng.choice([None, -5, 0, 200000])))
        act.append((rid, rng.choice(codes_a), rng.choice(dates)))
        rev.append((None if i % 11 == 0 else rid, rng.choice(dates), rng.choice([None, 0, 3, 5, 6]),
                    "ok", rng.choice(["BBQ", "bbq ", None, "Camping"])))
    t = BookingTables(
        spark.createDataFrame(res, "id_reservasi string, id_wisatawan string, id_pembayaran string, "
                              "nama string, nomor_telepon string, tanggal_reservasi string, "
                              "jumlah_orang bigint, total_biaya bigint"),
        spark.createDataFrame(act, "id_reservasi string, id_aktivitas string, tanggal_wisata string"),
        spark.createDataFrame(rev, "id_reservasi string, tanggal_ulasan string, rating int, "
                              "komentar string, preferensi string"),
        spark.createDataFrame([("IDW1", "K", "d"), ("IDW2", "G", "d")],
                              "id_wisatawan string, kategori string, deskripsi string"),
        spark.createDataFrame([("IDA1", "BBQ", "d", "1 Jam"), ("IDA2", "Camping", "d", "2 Jam"),
                               ("IDA3", "Tur Mangrove", "d", "3 Jam")],
                              "id_aktivitas string, nama_aktivitas string, deskripsi string, durasi string"),
        spark.createDataFrame([("IDP1", "Tunai", "d"), ("IDP2", "E-Wallet", "d")],
                              "id_pembayaran string, jenis_pembayaran string, deskripsi string"),
    )
    wide = enrich.wide_table(t)
    assert wide.count() > 1000  # the hot id multiplies out in the wide table
    return t, wide


def test_reports_equal_wide_versions(hot_tables):
    t, wide = hot_tables
    extract = enrich.typed_extract(wide)
    pairs = [
        (fact_reports.rating_avg_by_activity(t), reports.rating_avg_by_activity(wide)),
        (fact_reports.rating_sum_by_activity(t), reports.rating_sum_by_activity(wide)),
        (fact_reports.monthly_avg_cost(t), reports.monthly_avg_cost(extract)),
        (fact_reports.headline_totals(t), reports.headline_totals(wide)),
        (fact_reports.payment_share(t), reports.payment_share(wide)),
        (fact_reports.preference_rank(t), reports.preference_rank(wide)),
        (fact_reports.cost_bin_counts(t), reports.cost_bin_counts(wide)),
    ]
    for factorized, joined in pairs:
        assert factorized.columns == joined.columns
        assert _rows(factorized) == _rows(joined)


def test_cardinality_equals_wide_version(hot_tables):
    t, wide = hot_tables
    assert _rows(fact_reports.column_cardinality(t)) == _rows(reports.column_cardinality(wide))
    approx = {r[0]: r[1] for r in fact_reports.column_cardinality(t, exact=False).collect()}
    exact = {r[0]: r[1] for r in reports.column_cardinality(wide).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - n) <= 0.1 * n for c, n in exact.items())


def test_filtered_reports_equal_wide_versions(hot_tables):
    t, wide = hot_tables
    extract = enrich.typed_extract(wide)
    f = reports.ReportFilters(activities=["BBQ", "Camping"], payments=["Tunai"])
    suite = reports.report_suite(extract, f)
    assert _rows(fact_reports.payment_share(t, ["BBQ", "Camping"], ["Tunai"])) == \
        _rows(suite["payment_share"])
    picked = reports.ReportFilters(selected_activities=["BBQ"], selected_payments=["E-Wallet"])
    assert _rows(fact_reports.monthly_avg_cost(t, ["BBQ"], ["E-Wallet"])) == \
        _rows(reports.report_suite(extract, picked)["monthly_avg_cost"])


def test_checks_equal_wide_versions(hot_tables):
    from tidewater.operators.quality import wide_checks
    t, wide = hot_tables
    assert _rows(fact_reports.wide_checks(t)) == _rows(wide_checks(wide))


def test_empty_tables_give_null_totals(spark, hot_tables):
    t, _ = hot_tables
    empty = BookingTables(t.reservations.limit(0), t.activities, t.reviews,
                          t.profiles, t.catalogue, t.payments)
    assert {r.measure: r.value for r in fact_reports.headline_totals(empty).collect()} == \
        {"jumlah_orang": None, "rating": None, "total_biaya": None}
    assert {r.rule: (r.violations, r.passed) for r in fact_reports.wide_checks(empty).collect()} == \
        {"null_phone": (0, True), "bad_cost": (0, True)}


@pytest.mark.parametrize("filters", [
    dict(),
    dict(activities=["BBQ", "Camping"], payments=["Tunai"]),
    dict(activities=["BBQ", "Camping", "Tur Mangrove"], payments=["Tunai", "E-Wallet"],
         selected_activities=["BBQ"], selected_payments=["E-Wallet"]),
    dict(selected_activities=["Camping"], payments=[]),
])
def test_report_suite_from_facts_equals_wide_suite(hot_tables, filters):
    t, wide = hot_tables
    f = reports.ReportFilters(**filters)
    from_facts = fact_reports.report_suite(t, f)
    from_wide = reports.report_suite(enrich.typed_extract(wide), f)
    assert set(from_facts) == set(from_wide)
    for name in from_wide:
        assert from_facts[name].columns == from_wide[name].columns, name
        assert _rows(from_facts[name]) == _rows(from_wide[name]), name
