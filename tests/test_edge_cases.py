"""Cases at the edge of what the jobs promise: odd text, repeated runs, file order, hot keys."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidewater import schemas, session
from tidewater.functions.dates import parse_day_first
from tidewater.operators import enrich, loads, reports
from tidewater.plans import publish
from tidewater.plans import reports as report_plans
from tidewater.plans.loads import LoadPaths, load_fact
from tidewater.sources import journal
from tidewater.sources.files import read_declared
from tidewater.sources.stored import StoredTable
from tidewater.sources.tables import load_booking_tables
from tidewater.streaming.loads import ingest_stream
from tidewater.streaming.sources import fact_stream, run_to_end


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("03/02/24",), ("03/02/24\n",), ("03/02/24\r\n",)], "d string")
    assert [r[0] is None for r in df.select(parse_day_first("d")).collect()] == [False, True, True]


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert round(reports.column_cardinality(df, exact=False).first()[1]) == 3


def test_ranks_leave_gaps_after_ties(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1)], "preferensi string, n long")
    ranked = {r.preferensi: r["rank"] for r in reports.rank_counts(counts).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_typed_extract_of_no_rows(spark, scratch):
    empty = spark.createDataFrame([], schemas.WIDE)
    stored = publish.publish_typed_extract(empty, os.path.join(scratch, "empty-extract"))
    assert stored.count() == 0 and stored.columns == empty.columns


def test_a_second_run_replaces_the_first(spark, small_dir):
    first, second = (publish.build_wide_table(spark, small_dir) for _ in range(2))
    path = session.job_dir(spark, "data_final", small_dir)
    folders = [{os.path.dirname(name).split("file:")[1].lstrip("/") for name in run.inputFiles()} for run in (first, second)]
    assert folders[1] == {journal.current(spark, path).split("file:")[-1].lstrip("/")}
    assert folders[0] == {journal.outdated(spark, path)[-1].split("file:")[-1].lstrip("/")}
    assert sum(name.endswith(".parquet") for name in os.listdir("/" + folders[1].pop())) == len(second.inputFiles())
    assert first.count() == second.count() > 0  # the replaced copy can still be read


def test_a_stored_table_keeps_its_number_of_buckets(spark, scratch):
    path = os.path.join(scratch, "buckets-kept")
    StoredTable(path, loads.ACTIVITIES.schema, buckets=5).ensure(spark)
    assert StoredTable(path, loads.ACTIVITIES.schema, buckets=9).bucket_count(spark) == 5


HEADER = "ID_Reservasi,ID_Wisatawan,ID_Pembayaran,Nama,Nomor_Telepon,Tanggal_Reservasi,Jumlah_Orang,Total_Biaya"


@pytest.fixture
def two_files(tmp_path):
    """Two made-up files for one id; the one with the later name arrived first."""
    for name, cost, time in (("b.csv", 111, 1_700_000_000), ("a.csv", 222, 1_700_000_100)):
        file = tmp_path / "in" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(f"{HEADER}\nR0001,IDW1,IDP1,Ana Bima,081234567890,01/02/24,2,{cost}\n")
        os.utime(file, (time, time))
    return tmp_path


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_csv_streams_store_what_the_batch_load_stores(spark, two_files, files_per_batch):
    spec, incoming = loads.RESERVATIONS, str(two_files / "in")
    paths = LoadPaths(incoming, *(str(two_files / d) for d in ("target", "quarantine", "copy", "judged")))
    inserted = load_fact(spark, spec, paths, "one", fmt="csv").inserted
    assert [r.total_biaya for r in inserted.collect()] == [111]
    rows = fact_stream(spark, incoming, spec, fmt="csv", max_files_per_trigger=files_per_batch)
    target = str(two_files / "stream-target")
    run_to_end(ingest_stream(rows, spec, target, str(two_files / "q"), str(two_files / "c")))
    assert [r.total_biaya for r in StoredTable(target, spec.schema).read(spark).collect()] == [111]


def test_one_large_csv_file_is_read_by_several_tasks(spark, two_files):
    file = two_files / "in" / "a.csv"
    file.write_text(HEADER + "\n" + "R0001,IDW1,IDP1,Ana,0812,01/02/24,2,5\n" * 20_000)
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "100k")
    try:
        df = read_declared(spark, str(file), loads.RESERVATIONS.raw_schema, "csv")
        assert df.count() == 20_000 and df.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set(key, before)


def test_a_hot_reservation_is_split_in_the_wide_join(spark, small_dir):
    tables = load_booking_tables(spark, small_dir)
    hot = spark.range(60_000).select(F.lit("R0001").alias("id_reservasi"), F.lit("IDA1").alias("id_aktivitas"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("tanggal_wisata"))
    tables = type(tables)(**{**vars(tables), "activities": tables.activities.unionByName(hot).repartition(8)})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        wide = enrich.wide_table(tables)
        wide.collect()
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan


def test_dashboard_filters_have_their_scopes(spark, small_dir):
    rows = report_plans.dashboard_reports(spark, small_dir).collect()
    items = {name: {r.item for r in rows if r.report == name} for name in report_plans.DASHBOARD_COLUMNS}
    assert items["payment_share"] == {"Tunai", "E-Wallet"}
    assert items["rating_sum_by_activity"] == {"Snorkeling", "Camping", "BBQ"}
    assert items["rating_avg_by_activity"] == items["monthly_avg_cost"] == {"Camping", "BBQ"}
    assert len([r for r in rows if r.report == "headline_totals"]) == 3
    assert abs(sum(r.value for r in rows if r.report == "payment_share") - 1) < 1e-9
    assert min(r["rank"] for r in rows if r.report == "preference_rank") == 1
