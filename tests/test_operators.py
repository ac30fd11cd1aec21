"""Hand-written edge cases for the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day_first
from tidewater.operators import enrich, loads, quality, reports
from tidewater.operators.filters import bin_measure, filter_members
from tidewater.sources.files import read_csv, read_csv_with_types, write_delimited
from tidewater.sources.jdbc import JdbcConnection, modulo_predicates
from tidewater.sources.tables import BookingTables


def test_insert_missing_inserts_new_rows_once(spark):
    schema = "a string, b bigint"
    existing = spark.createDataFrame([("A", 1)], schema)
    incoming = spark.createDataFrame([("A", 1), ("B", 2), ("B", 2)], schema)
    assert [tuple(r) for r in loads.insert_missing(incoming, existing).collect()] == [("B", 2)]


def test_insert_missing_null_handling(spark):
    schema = "a string, b bigint"
    row = [("A", None)]
    existing = spark.createDataFrame(row, schema)
    incoming = spark.createDataFrame(row, schema)
    assert loads.insert_missing(incoming, existing).count() == 0
    assert loads.insert_missing(incoming, existing, null_safe=False).count() == 1


def test_strict_day_first_dates(spark):
    df = spark.createDataFrame([("03/02/24",), ("31/02/24",), ("3/2/24",), ("2024-02-03",),
                                ("",), (None,), ("29/02/24",)], "s string")
    got = [r.d for r in df.select(parse_day_first("s").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 3), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_cost_bins(spark):
    df = spark.createDataFrame([(-1,), (0,), (284722,), (284723,), (None,)], "c bigint")
    got = [r.b for r in df.select(bin_measure("c").alias("b")).collect()]
    assert got == [-284723, 0, 0, 284723, None]


def test_checks_on_edge_values(spark):
    df = spark.createDataFrame([(None, -1), ("", 0), ("abc", 200000), ("x", None)],
                               "p string, c bigint")
    got = {r.rule: (r.violations, r.passed) for r in quality.rule_report(df, {
        "null_phone": F.col("p").isNull(), "bad_cost": F.col("c").isNull() | (F.col("c") < 0),
    }).collect()}
    assert got == {"null_phone": (1, False), "bad_cost": (2, False)}
    empty = quality.check_not_null(df.limit(0), "p").collect()[0]
    assert (empty.violations, empty.passed) == (0, True)


def test_preference_rank_is_competition_rank(spark):
    rows = [("a",)] * 5 + [("b",)] * 3 + [("c",)] * 3 + [("d",)] + [(None,)]
    wide = spark.createDataFrame(rows, "preferensi string")
    got = {r.preferensi: (r.n, r.rank) for r in reports.preference_rank(wide).collect()}
    assert got == {"a": (5, 1), "b": (3, 2), "c": (3, 2), "d": (1, 4), None: (0, 5)}


def test_payment_share_of_one_type_is_one(spark):
    wide = spark.createDataFrame([("R1", "Tunai"), ("R2", "Tunai")],
                                 "id_reservasi string, jenis_pembayaran string")
    row = reports.payment_share(wide).collect()[0]
    assert (row.n, row.share, row.position) == (2, 1.0, 1)


def test_sort_by_list_puts_unknown_names_last(spark):
    df = spark.createDataFrame([("BBQ",), ("Kayak",), ("Tur Mangrove",)], "nama_aktivitas string")
    got = [r[0] for r in reports.sort_by_list(df, "nama_aktivitas",
                                              reports.ACTIVITY_REPORT_ORDER).collect()]
    assert got == ["Tur Mangrove", "BBQ", "Kayak"]


def test_monthly_cost_keeps_years_apart(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), "BBQ", 100), (dt.date(2025, 1, 5), "BBQ", 300)],
                               "tanggal_reservasi date, nama_aktivitas string, total_biaya bigint")
    assert reports.monthly_avg_cost(df).count() == 2


def _tables(spark, reservations, activities, reviews):
    res = spark.createDataFrame(reservations, "id_reservasi string, id_wisatawan string, "
                                "id_pembayaran string, nama string, nomor_telepon string, "
                                "tanggal_reservasi string, jumlah_orang bigint, total_biaya bigint")
    act = spark.createDataFrame(activities, "id_reservasi string, id_aktivitas string, tanggal_wisata string")
    rev = spark.createDataFrame(reviews, "id_reservasi string, tanggal_ulasan string, rating int, "
                                "komentar string, preferensi string")
    prof = spark.createDataFrame([("IDW1", "Keluarga", "d")], "id_wisatawan string, kategori string, deskripsi string")
    cat = spark.createDataFrame([("IDA1", "BBQ", "d", "2 Jam")],
                                "id_aktivitas string, nama_aktivitas string, deskripsi string, durasi string")
    pay = spark.createDataFrame([("IDP1", "Tunai", "d")], "id_pembayaran string, jenis_pembayaran string, deskripsi string")
    return BookingTables(res, act, rev, prof, cat, pay)


def test_wide_table_multiplies_and_drops(spark):
    r = ("R1", "IDW1", "IDP1", "Ani", "081", "01/01/24", 2, 200000)
    two_by_two = _tables(spark, [r], [("R1", "IDA1", "02/01/24")] * 2,
                         [("R1", "03/01/24", 5, "ok", "BBQ")] * 2)
    assert enrich.wide_table(two_by_two).count() == 4
    for bad in ([("R1", "IDW9", *r[2:])], [(*r[:2], None, *r[3:])]):
        t = _tables(spark, bad, [("R1", "IDA1", "02/01/24")], [("R1", "03/01/24", 5, "ok", "BBQ")])
        assert enrich.wide_table(t).count() == 0
    no_review = _tables(spark, [r], [("R1", "IDA1", "02/01/24")], [])
    assert enrich.wide_table(no_review).count() == 0


def test_filter_members_none_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), (None,)], "x string")
    assert filter_members(df, "x", None).count() == 2
    assert filter_members(df, "x", []).count() == 0


def test_delimited_copy_quotes_and_crlf(spark, scratch):
    # made-up value with the separator and quotes inside, to check escaping
    df = spark.createDataFrame([("a", 'b;"c"')], "x string, y string").coalesce(1)
    out = f"{scratch}/delimited"
    write_delimited(df, out)
    import glob
    text = open(glob.glob(out + "/part-*.csv")[0], newline="").read()
    assert text == 'x;y\r\na;"b;""c"""\r\n'


def test_csv_with_types_keeps_leading_zero(spark, scratch):
    from pyspark.sql import types as T
    path = f"{scratch}/phones"
    spark.createDataFrame([("08123456789", 3)], "phone string, n int").write.mode("overwrite") \
        .option("header", True).csv(path)
    df = read_csv_with_types(spark, path, {"phone": T.StringType()})
    assert df.collect()[0].phone == "08123456789"
    inferred = read_csv(spark, path, T.StructType([T.StructField("phone", T.LongType()),
                                                   T.StructField("n", T.IntegerType())]))
    assert inferred.collect()[0].phone == 8123456789


def test_jdbc_options_and_predicates():
    conn = JdbcConnection("jdbc:postgresql://db/x", user="u", password="p")
    assert conn.options() == {"url": "jdbc:postgresql://db/x", "user": "u", "password": "p"}
    preds = modulo_predicates("abs(hashtext(id))", 3)
    assert len(preds) == 4 and preds[-1].endswith("IS NULL")


def test_dimension_tables_are_unique_and_complete(spark, scratch):
    from tidewater.plans.publish import publish_lookups
    from tidewater.sources.lookups import dimension_tables

    dims = dimension_tables(spark)
    assert [dims[t].count() for t in dims] == [5, 5, 3]
    for name, df in dims.items():
        key = df.columns[0]
        assert df.select(key).distinct().count() == df.count()
    rows = publish_lookups(dims, f"{scratch}/dims/tables", f"{scratch}/dims/csv")
    assert rows.count() == 13 and rows.filter("durasi IS NOT NULL").count() == 5


def _report_input(spark):
    return spark.createDataFrame(
        [("R1", "Tunai", "BBQ", 5, 2, 400000), ("R2", "E-Wallet", "Camping", 3, 4, 200000),
         ("R3", "Tunai", "Kayak", None, 1, None)],
        "id_reservasi string, jenis_pembayaran string, nama_aktivitas string, rating int, "
        "jumlah_orang bigint, total_biaya bigint")


def test_sorts(spark):
    df = _report_input(spark)
    assert [r.jenis_pembayaran for r in reports.sort_by_label(df, "jenis_pembayaran").collect()] == \
        ["E-Wallet", "Tunai", "Tunai"]
    assert [r.id_reservasi for r in reports.sort_by_measure(df, "id_reservasi", "rating").collect()] == \
        ["R1", "R2", "R3"]
    assert reports.preview(df, 2, ["id_reservasi"]).collect()[1].id_reservasi == "R2"


def test_measures_to_rows_and_headline(spark):
    from tidewater.operators.filters import measures_to_rows
    df = _report_input(spark)
    rows = measures_to_rows(df.select("id_reservasi", "jumlah_orang", "total_biaya")
                            .drop("id_reservasi"), ["jumlah_orang", "total_biaya"]).collect()
    assert len(rows) == 6 and {r.measure for r in rows} == {"jumlah_orang", "total_biaya"}
    totals = {r.measure: r.value for r in reports.headline_totals(df).collect()}
    assert totals == {"jumlah_orang": 7, "rating": 8, "total_biaya": 600000}


def test_cross_filter_restricts_to_a_selection(spark):
    from tidewater.operators.filters import cross_filter
    df = _report_input(spark)
    picked = reports.select_members(df, "jenis_pembayaran", ["Tunai"])
    kept = cross_filter(df, picked, "jenis_pembayaran")
    assert sorted(r.id_reservasi for r in kept.collect()) == ["R1", "R3"]


def test_count_by_counts_non_null_values(spark):
    df = _report_input(spark)
    got = {r.jenis_pembayaran: r.n for r in reports.count_by(df, "jenis_pembayaran", "rating").collect()}
    assert got == {"Tunai": 1, "E-Wallet": 1}


def test_select_rename_rejects_unknown_columns(spark):
    import pytest
    from tidewater.operators.columns import select_rename
    df = _report_input(spark)
    assert select_rename(df, {"rating": "r", "id_reservasi": "id"}).columns == ["r", "id"]
    with pytest.raises(ValueError):
        select_rename(df, {"nope": "x"})


def test_work_root_prefers_explicit_setting_then_checkpoint_dir(spark):
    from tidewater.session import WORK_DIR_CONF, new_run_dir, work_root

    checkpoint = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == checkpoint.rstrip("/") + "/tidewater"
    spark.conf.set(WORK_DIR_CONF, "/shared/tidewater-work")
    try:
        assert work_root(spark) == "/shared/tidewater-work"
        run = new_run_dir(spark, "job")
        assert run.startswith("/shared/tidewater-work/runs/job-")
        assert new_run_dir(spark, "job") != run
    finally:
        spark.conf.unset(WORK_DIR_CONF)


def test_generated_files_use_incoming_headers(spark, scratch):
    from tidewater import schemas
    from tidewater.operators.generate import generate_bookings
    from tidewater.plans.generate import write_generated
    from tidewater.sources.files import read_typed_csv

    rows = generate_bookings(spark, 250, 9, 2024, *(
        spark.createDataFrame([(v,) for v in values], "value string")
        for values in (["IDW1", "IDW5"], ["IDP1"], ["IDA1"], ["BBQ"])))
    out = f"{scratch}/generated"
    write_generated(rows, out)
    for name, raw in schemas.FACT_RAW_SCHEMAS.items():
        back = read_typed_csv(spark, f"{out}/{name}", raw)  # fails on a header mismatch
        assert back.count() == 250
        lower = rows.select([F.col(f.name.lower()).alias(f.name) for f in raw.fields])
        assert back.exceptAll(lower).count() == 0 and lower.exceptAll(back).count() == 0
