"""Insert-only loads: SQL statements, the load laws and hand-made edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.operators import loads
from tidewater.plans import loads as plans
from tidewater.sources.tables import table_path

CASES = [
    ("ingest_reservations", plans.INGEST_RESERVATIONS_SQL),
    ("ingest_activities", plans.INGEST_ACTIVITIES_SQL),
    ("ingest_reviews", plans.INGEST_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


def _run(spark, base_dir, scratch, label, load_id=None):
    target = os.path.join(scratch, label, "target")
    work = os.path.join(scratch, label, "work")
    if not os.path.exists(target):
        plans.seed_targets(spark, base_dir, target, loads.FACTS)
    incoming = {s.name: table_path(base_dir, s.name) for s in loads.FACTS}
    return plans.load_all_facts(spark, incoming, target, work, load_id=load_id)


def test_second_run_inserts_nothing_and_counts_add_up(spark, odd_dir, scratch):
    first = _run(spark, odd_dir, scratch, "twice")
    second = _run(spark, odd_dir, scratch, "twice")
    for name in first:
        a = first[name].counts.collect()[0]
        b = second[name].counts.collect()[0]
        assert a.read_rows == a.inserted_rows + a.skipped_rows + a.quarantined_rows
        assert b.read_rows == a.read_rows and b.inserted_rows == 0
        assert a.inserted_rows == first[name].inserted.count() > 0
    res = first[schemas.RESERVATIONS_TABLE].inserted
    assert res.select("id_reservasi").distinct().count() == res.count()


def test_rerun_of_same_load_replaces_it(spark, odd_dir, scratch):
    first = _run(spark, odd_dir, scratch, "rerun", load_id="fixed")
    before = {name: r.inserted.count() for name, r in first.items()}
    again = _run(spark, odd_dir, scratch, "rerun", load_id="fixed")
    for name in first:
        assert before[name] == again[name].inserted.count()
        stored = spark.read.parquet(os.path.join(scratch, "rerun", "target", name))
        assert stored.filter(F.col("load_id") == "fixed").count() == again[name].inserted.count()


def _judge(spark, spec, incoming_rows, stored_rows):
    schema = spec.schema
    order = "struct<file:string,block:bigint,pos:bigint>"
    inc = spark.createDataFrame(
        [r + (("f", 0, i),) for i, r in enumerate(incoming_rows)],
        f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema.fields)}, _ord {order}")
    st = spark.createDataFrame(stored_rows, schema)
    j = loads.judge(inc, st, spec)
    inserted = sorted((tuple(r) for r in j.inserted().collect()), key=str)
    return inserted, j.counts().collect()[0], j.quarantined().collect()


def test_unkeyed_inserts_new_rows_once(spark):
    a, b = ("R1", "IDA1", "01/01/24"), ("R2", "IDA2", "02/01/24")
    inserted, counts, _ = _judge(spark, loads.ACTIVITIES, [a, b, b], [a])
    assert inserted == [b]
    assert (counts.read_rows, counts.inserted_rows, counts.skipped_rows) == (3, 1, 2)


def test_unkeyed_null_equals_null(spark):
    row = ("R1", None, "01/01/24")
    inserted, counts, _ = _judge(spark, loads.ACTIVITIES, [row], [row, row])
    assert inserted == [] and counts.skipped_rows == 1


def test_unkeyed_quarantines_wide_values(spark):
    wide = ("R" + "9" * 25, "IDA1", "01/01/24")
    inserted, counts, quarantined = _judge(spark, loads.ACTIVITIES, [wide, wide], [])
    assert inserted == [] and counts.quarantined_rows == 2
    assert {q.reason for q in quarantined} == {"too_long:id_reservasi"}


def _res(rid, cost, phone="08123456789"):
    return (rid, "IDW1", "IDP1", "Ani Budi", phone, "01/02/24", 3, cost)


def test_keyed_rules_follow_file_order(spark):
    stored = [_res("R1", 200000)]
    incoming = [
        _res("R1", 200000),            # equals the stored row: skipped
        _res("R1", 400000),            # stored id, other values: quarantined
        _res("R2", 600000),            # new id, first version: inserted
        _res("R2", 600000),            # exact copy of an inserted row: skipped
        _res("R2", 800000),            # inserted id, other values: quarantined
        _res("R3", 200000, "0" * 16),  # too wide: quarantined, not inserted
        _res("R3", 400000),            # first narrow version of R3: inserted
    ]
    inserted, counts, quarantined = _judge(spark, loads.RESERVATIONS, incoming, stored)
    assert inserted == sorted([_res("R2", 600000), _res("R3", 400000)], key=str)
    assert (counts.read_rows, counts.inserted_rows, counts.skipped_rows,
            counts.quarantined_rows) == (7, 2, 2, 3)
    reasons = sorted(q.reason for q in quarantined)
    assert reasons == ["key_conflict:incoming", "key_conflict:stored", "too_long:nomor_telepon"]


def test_keyed_first_version_wins_whatever_the_partitioning(spark):
    incoming = [_res("R5", 200000 * (i % 3 + 1)) for i in range(30)]
    inserted, counts, _ = _judge(spark, loads.RESERVATIONS, incoming, [])
    assert inserted == [_res("R5", 200000)]
    assert counts.quarantined_rows == 20 and counts.skipped_rows == 9


def test_header_mismatch_raises(spark, small_dir, scratch):
    paths = plans.LoadPaths(table_path(small_dir, schemas.ACTIVITIES_TABLE),
                            os.path.join(scratch, "hdr", "t"), os.path.join(scratch, "hdr", "q"),
                            os.path.join(scratch, "hdr", "c"), os.path.join(scratch, "hdr", "j"))
    with pytest.raises(ValueError, match="header mismatch"):
        plans.load_fact(spark, loads.RESERVATIONS, paths, "x")


def test_restricting_stored_rows_to_the_batch_changes_nothing(spark, odd_dir):
    from tidewater.sources.files import read_declared
    from tidewater.sources.tables import read_stored
    for spec in loads.FACTS:
        raw = read_declared(spark, table_path(odd_dir, spec.name), spec.raw_schema, with_order=True)
        inc = raw.select(*[F.col(f.name).alias(f.name.lower()) for f in spec.raw_schema.fields], "_ord")
        inc = inc.filter(F.col("_ord.pos") % 4 == 1)  # a quarter of the file as one batch
        existing = read_stored(spark, odd_dir, spec.name)
        full = loads.judge(inc, existing, spec)
        near = loads.judge(inc, loads.restrict_to_batch(existing, inc), spec)
        key = lambda r: repr(tuple(r))
        assert sorted(full.versions.collect(), key=key) == sorted(near.versions.collect(), key=key)


def test_restrict_keeps_null_ids(spark):
    stored = spark.createDataFrame([(None, "IDA1", "x"), ("R1", "IDA1", "x"), ("R2", "IDA2", "y")],
                                   "id_reservasi string, id_aktivitas string, tanggal_wisata string")
    batch = spark.createDataFrame([(None, "IDA1", "x"), ("R1", "IDA9", "z")],
                                  "id_reservasi string, id_aktivitas string, tanggal_wisata string")
    got = sorted((tuple(r) for r in loads.restrict_to_batch(stored, batch).collect()), key=repr)
    assert got == sorted([(None, "IDA1", "x"), ("R1", "IDA1", "x")], key=repr)


def test_quarantine_summary_adds_up_to_the_load_counts(spark, odd_dir, scratch):
    results = _run(spark, odd_dir, scratch, "quarantine", load_id="q1")
    summary = plans.summarize_quarantine(spark, os.path.join(scratch, "quarantine", "work"), "q1")
    per_table = {}
    for r in summary.collect():
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.n
        assert r.reason.startswith(("too_long:", "key_conflict:", "null_key"))
    for name, res in results.items():
        assert per_table.get(name, 0) == res.counts.collect()[0].quarantined_rows


def test_csv_input_loads_like_parquet(spark, odd_dir, scratch):
    from tidewater.sources.files import write_csv
    spec = loads.RESERVATIONS
    raw = spark.read.parquet(table_path(odd_dir, spec.name))
    csv_path = os.path.join(scratch, "csv-in", spec.name)
    write_csv(raw.coalesce(1), csv_path)
    results = {}
    for fmt, path in (("csv", csv_path), ("parquet", table_path(odd_dir, spec.name))):
        base = os.path.join(scratch, f"csv-load-{fmt}")
        plans.seed_targets(spark, odd_dir, os.path.join(base, "t"), [spec])
        paths = plans.LoadPaths(path, os.path.join(base, "t", spec.name), os.path.join(base, "q"),
                                os.path.join(base, "c"), os.path.join(base, "j"))
        results[fmt] = plans.load_fact(spark, spec, paths, "l1", fmt=fmt).inserted
    key = lambda r: repr(tuple(r))
    assert sorted(results["csv"].collect(), key=key) == sorted(results["parquet"].collect(), key=key)


def test_csv_header_mismatch_raises(spark, odd_dir, scratch):
    from tidewater.sources.files import write_csv
    spec = loads.ACTIVITIES
    raw = spark.read.parquet(table_path(odd_dir, spec.name)).withColumnRenamed("ID_Aktivitas", "Kode")
    csv_path = os.path.join(scratch, "csv-bad", spec.name)
    write_csv(raw, csv_path)
    base = os.path.join(scratch, "csv-bad-load")
    paths = plans.LoadPaths(csv_path, os.path.join(base, "t"), os.path.join(base, "q"),
                            os.path.join(base, "c"), os.path.join(base, "j"))
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        plans.load_fact(spark, spec, paths, "l1", fmt="csv")


def test_a_load_writes_at_most_one_file_per_bucket(spark, scratch):
    from tidewater.sources.stored import StoredTable

    table = StoredTable(f"{scratch}/few-files", schemas.ACTIVITIES, buckets=3)
    table.ensure(spark)
    rows = spark.range(500).repartition(20).selectExpr("concat('R', id) id_reservasi", "'IDA1' id_aktivitas", "'x' tanggal_wisata")
    table.write_load(rows, "one")
    assert table.read(spark).count() == 500 and len(table.read(spark).inputFiles()) == 3


def test_keyed_judgement_reads_the_file_once(spark, tmp_path):
    columns = [f"cast(id as {f.dataType.simpleString()}) {f.name}" for f in loads.RESERVATIONS.schema]
    spark.range(50).selectExpr(*columns, "id _ord").write.parquet(str(tmp_path / "incoming"))
    incoming = spark.read.parquet(str(tmp_path / "incoming"))
    stored = spark.createDataFrame([], loads.RESERVATIONS.schema)
    plan = loads.judge(incoming, stored, loads.RESERVATIONS).versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
