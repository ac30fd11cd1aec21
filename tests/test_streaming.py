"""Streaming jobs equal their batch results across batch sizes, stops and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.operators import enrich, loads
from tidewater.plans import loads as load_plans
from tidewater.plans import streams
from tidewater.sources import stored
from tidewater.sources.tables import load_booking_tables, read_lookups, table_path
from tidewater.streaming.loads import STREAM_LOAD_PREFIX, ingest_stream
from tidewater.streaming.sources import (
    ROCKSDB_PROVIDER,
    STATE_PREALLOCATION_CONF,
    STATE_PROVIDER_CONF,
    STATE_ROW_COUNT_CONF,
    fact_stream,
    run_to_end,
    use_disk_backed_state,
)
from tidewater.streaming.wide import append_to_table, wide_stream

SQL_CASES = [
    ("stream_wide_table", streams.STREAM_WIDE_TABLE_SQL),
    ("stream_rating_by_activity", streams.STREAM_RATING_BY_ACTIVITY_SQL),
    ("stream_payment_share", streams.STREAM_PAYMENT_SHARE_SQL),
    ("stream_monthly_avg_cost", streams.STREAM_MONTHLY_AVG_COST_SQL),
    ("stream_quality_counts", streams.STREAM_QUALITY_COUNTS_SQL),
    ("stream_date_parse_failures", streams.STREAM_DATE_PARSE_FAILURES_SQL),
    ("stream_unknown_codes", streams.STREAM_UNKNOWN_CODES_SQL),
    ("stream_masked_publish", streams.STREAM_MASKED_PUBLISH_SQL),
    ("stream_ingest_reservations", load_plans.INGEST_RESERVATIONS_SQL),
    ("stream_ingest_activities", load_plans.INGEST_ACTIVITIES_SQL),
    ("stream_ingest_reviews", load_plans.INGEST_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_stream_matches_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(streams, name)(spark, odd_dir), odd_dir, sql)


def _split(spark, base_dir, name, out_dir, parts, order=None):
    """Write a table as ``parts`` Parquet files in row order, one after another."""
    df = spark.read.parquet(table_path(base_dir, name))
    df = df.select("*", F.col("_metadata.row_index").alias("_i"))
    n = df.count()
    size = -(-n // parts)
    os.makedirs(out_dir, exist_ok=True)
    folders = []
    for p in (order or range(parts)):
        chunk = df.filter((F.col("_i") >= p * size) & (F.col("_i") < (p + 1) * size)).drop("_i")
        path = os.path.join(out_dir, f"part-{p:03d}.parquet")
        chunk.coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
        folders.append((path, path + ".tmp"))
    return folders



def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_ingest_with_stops_equals_batch_load(spark, odd_dir, scratch):
    base = os.path.join(scratch, "stream-ingest")
    chunks = _split(spark, odd_dir, schemas.RESERVATIONS_TABLE, os.path.join(base, "chunks"), 5)
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox, exist_ok=True)
    load_plans.seed_targets(spark, odd_dir, base, [loads.RESERVATIONS])
    target = os.path.join(base, schemas.RESERVATIONS_TABLE)
    ckpt = os.path.join(base, "ckpt")
    for visible in (2, 3, 5):  # stop after each drain, then restart on more files
        for path, tmp in chunks[:visible]:
            dest = os.path.join(inbox, os.path.basename(path))
            if not os.path.exists(dest):
                part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
                os.link(os.path.join(tmp, part), dest)
        rows = fact_stream(spark, inbox, loads.RESERVATIONS, max_files_per_trigger=1)
        run_to_end(ingest_stream(rows, loads.RESERVATIONS, target, os.path.join(base, "q"), ckpt))
    table = stored.StoredTable(target, loads.RESERVATIONS.schema)
    streamed = table.read_loads(spark, STREAM_LOAD_PREFIX)
    batch = load_plans.ingest_reservations(spark, odd_dir)
    assert _rows(streamed) == _rows(batch)

    # Replay the last batch as if the query stopped after writing but before committing.
    commits = os.path.join(ckpt, "commits")
    last = max(os.listdir(commits), key=lambda f: int(f) if f.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    rows = fact_stream(spark, inbox, loads.RESERVATIONS, max_files_per_trigger=1)
    run_to_end(ingest_stream(rows, loads.RESERVATIONS, target, os.path.join(base, "q"), ckpt))
    again = table.read_loads(spark, STREAM_LOAD_PREFIX)
    assert _rows(again) == _rows(batch)


def test_stream_wide_table_with_partners_out_of_order(spark, odd_dir, scratch):
    base = os.path.join(scratch, "stream-wide")
    inboxes = {}
    orders = {schemas.RESERVATIONS_TABLE: [2, 1, 0], schemas.ACTIVITIES_TABLE: [0, 2, 1],
              schemas.REVIEWS_TABLE: [1, 0, 2]}
    chunks = {}
    for name, order in orders.items():
        chunks[name] = _split(spark, odd_dir, name, os.path.join(base, "chunks", name), 3, order)
        inboxes[name] = os.path.join(base, "inbox", name)
        os.makedirs(inboxes[name], exist_ok=True)
    profiles, catalogue, payments = read_lookups(spark, odd_dir)
    out, ckpt = os.path.join(base, "wide"), os.path.join(base, "ckpt")
    for step, upto in enumerate((1, 2, 3)):
        for name in orders:
            for path, tmp in chunks[name][:upto]:
                dest = os.path.join(inboxes[name], os.path.basename(path))
                if not os.path.exists(dest):
                    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
                    os.link(os.path.join(tmp, part), dest)
        specs = {s.name: s for s in loads.FACTS}
        w = wide_stream(*[fact_stream(spark, inboxes[n], specs[n], max_files_per_trigger=1)
                          for n in orders], profiles, catalogue, payments)
        run_to_end(append_to_table(w, out, ckpt))
    streamed = spark.read.schema(schemas.WIDE).parquet(out)
    batch = enrich.wide_table(load_booking_tables(spark, odd_dir))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_state_files_reserve_no_disk_unless_the_session_wants_it(spark):
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(STATE_PREALLOCATION_CONF, "true")
    for session, reserved in ((plain, "false"), (own, "true")):
        use_disk_backed_state(session)
        assert session.conf.get(STATE_PROVIDER_CONF) == ROCKSDB_PROVIDER
        assert session.conf.get(STATE_PREALLOCATION_CONF) == reserved


def test_joins_write_state_without_counting_it_also_after_a_restart(spark, scratch):
    base = os.path.join(scratch, "uncounted")
    facts = {  # ids that repeat, are NULL or meet no partner
        "left": [[("a", 1), ("a", 1), (None, 2)], [("b", 3), ("c", 4)]],
        "right": [[("b", 5), (None, 6)], [("a", 7), ("a", 8), ("d", 9)]],
    }
    for step, counted in enumerate((True, False)):  # the first run counts, as the session asks for it
        session = spark.newSession()
        if counted:
            session.conf.set(STATE_ROW_COUNT_CONF, "true")
        use_disk_backed_state(session)
        sides = []
        for side, parts in facts.items():
            schema = f"id string, {side} int"
            session.createDataFrame(parts[step], schema).coalesce(1).write.mode("append").parquet(f"{base}/{side}")
            sides.append(session.readStream.schema(schema).parquet(f"{base}/{side}"))
        query = append_to_table(sides[0].join(sides[1], "id"), f"{base}/joined", f"{base}/ckpt")
        run_to_end(query)
        state = query.lastProgress["stateOperators"][0]
        assert state["numRowsUpdated"] > 0
        assert (state["numRowsTotal"] > 0) == counted
    joined = spark.read.parquet(f"{base}/joined").select("id", "left", "right")
    assert _rows(joined) == [("a", 1, 7), ("a", 1, 7), ("a", 1, 8), ("a", 1, 8), ("b", 3, 5)]


def test_incremental_report_with_stops_and_replay_equals_batch(spark, scratch):
    import random

    from pyspark.sql import types as T

    from tidewater.operators import fact_reports
    from tidewater.operators.wide_aggregates import aggregate_wide, side_rows
    from tidewater.sources.tables import BookingTables
    from tidewater.streaming.incremental import IncrementalReport, run_incremental

    # made-up bookings for the test: one hot id with many activities and reviews, NULLs, bad codes
    rng = random.Random(11)
    dates = ["01/02/24", "15/03/24", "31/02/24", None, "20/12/23"]
    res, act, rev = [], [], []
    for i in range(90):
        rid = "HOT" if i % 3 == 0 else f"R{i % 30}"
        res.append((rid, rng.choice(["IDW1", "IDW2", "IDW9", None]), rng.choice(["IDP1", "IDP2"]),
                    "Ana", "0812", rng.choice(dates), rng.choice([None, 2]),
                    rng.choice([None, -5, 0, 200000])))
        act.append((rid, rng.choice(["IDA1", "IDA2", "IDA9"]), rng.choice(dates)))
        rev.append((rid, rng.choice(dates), rng.choice([None, 1, 5]), "ok", "BBQ"))
    rows = {schemas.RESERVATIONS_TABLE: res, schemas.ACTIVITIES_TABLE: act,
            schemas.REVIEWS_TABLE: rev}
    specs = {s.name: s for s in loads.FACTS}
    base = os.path.join(scratch, "stream-incremental")
    orders = {schemas.RESERVATIONS_TABLE: [2, 0, 1], schemas.ACTIVITIES_TABLE: [1, 2, 0],
              schemas.REVIEWS_TABLE: [0, 1, 2]}
    chunk_paths = {}
    for name, order in orders.items():
        df = spark.createDataFrame(rows[name], specs[name].raw_schema)
        chunk_paths[name] = []
        for p in order:
            part = spark.createDataFrame(rows[name][p * 30:(p + 1) * 30], specs[name].raw_schema)
            path = os.path.join(base, "chunks", name, f"part-{p}")
            part.coalesce(1).write.mode("overwrite").parquet(path)
            chunk_paths[name].append(path)
        assert df.count() == 90
    profiles = spark.createDataFrame([("IDW1", "K", "d"), ("IDW2", "G", "d")], schemas.PROFILES)
    catalogue = spark.createDataFrame([("IDA1", "BBQ", "d", "1 Jam"), ("IDA2", "Camping", "d", "2 Jam")],
                                      schemas.CATALOGUE)
    payments = spark.createDataFrame([("IDP1", "Tunai", "d"), ("IDP2", "E-Wallet", "d")],
                                     schemas.PAYMENTS)
    report = IncrementalReport(
        [fact_reports.booking_month_key(), fact_reports.activity_key()],
        [fact_reports.cost_measure(), fact_reports.rating_measure()],
        {"month": T.DateType(), "nama_aktivitas": T.StringType()},
        os.path.join(base, "partials"), os.path.join(base, "result"))
    ckpt = os.path.join(base, "ckpt")
    inboxes = {n: os.path.join(base, "inbox", n) for n in orders}

    def run():
        streams_ = [fact_stream(spark, inboxes[n], specs[n], max_files_per_trigger=1)
                    .select(*specs[n].columns) for n in orders]
        tables = BookingTables(*streams_, profiles, catalogue, payments)
        run_to_end(run_incremental(report, side_rows(tables), ckpt))

    for upto in (1, 3):  # stop after the first files, restart on the rest
        for name in orders:
            os.makedirs(inboxes[name], exist_ok=True)
            for path in chunk_paths[name][:upto]:
                dest = os.path.join(inboxes[name], os.path.basename(path) + ".parquet")
                if not os.path.exists(dest):
                    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
                    os.link(os.path.join(path, part), dest)
        run()
    lower = {n: spark.createDataFrame(rows[n], specs[n].schema) for n in orders}
    t = BookingTables(lower[schemas.RESERVATIONS_TABLE], lower[schemas.ACTIVITIES_TABLE],
                      lower[schemas.REVIEWS_TABLE], profiles, catalogue, payments)
    expected = aggregate_wide(t, report.keys, report.measures)
    assert _rows(report.current(spark)) == _rows(expected)

    # Replay the last batch as if it stopped after writing but before committing.
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    assert _rows(report.current(spark)) == _rows(expected)
