"""Stored tables, exports, backups and masking: SQL statements, round trips and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.functions.text import mask_phone
from tidewater.plans import publish as plans
from tidewater.sources import journal
from tidewater.sources.files import backup_table, read_backup
from tidewater.sources.journal import current
from tidewater.sources.stored import overwrite_table, read_current
from tidewater.sources.tables import load_booking_tables

CASES = [
    ("build_wide_table", plans.BUILD_WIDE_TABLE_SQL),
    ("join_traveller_profile", plans.JOIN_TRAVELLER_PROFILE_SQL),
    ("join_payment_type", plans.JOIN_PAYMENT_TYPE_SQL),
    ("join_activity_catalogue", plans.JOIN_ACTIVITY_CATALOGUE_SQL),
    ("typed_extract", plans.TYPED_EXTRACT_SQL),
    ("publish_lookup_tables", plans.PUBLISH_LOOKUP_TABLES_SQL),
    ("export_wide_csv", plans.EXPORT_WIDE_CSV_SQL),
    ("backup_wide_table", plans.BACKUP_WIDE_TABLE_SQL),
    ("mask_phones", plans.MASK_PHONES_SQL),
    ("masked_wide_table", plans.MASKED_WIDE_TABLE_SQL),
    ("mask_csv_export", plans.MASK_CSV_EXPORT_SQL),
    ("append_masked_rows", plans.APPEND_MASKED_ROWS_SQL),
    ("publish_masked", plans.PUBLISH_MASKED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_publish_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


def test_mask_examples(spark):
    rows = [("08123456789",), ("081234567890",), ("0812345",), ("081234",), ("",), (None,),
            ("08****6789",), ("+62812345678",), ("08é1234567",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.m for r in df.select(mask_phone("p").alias("m")).collect()]
    assert got == ["08****6789", "08****7890", "08****2345", "081234", "", None,
                   "08****6789", "+6****5678", "08****4567"]


def test_masking_is_idempotent(spark, odd_dir):
    once = plans.masked_wide_table(spark, odd_dir)
    twice = once.withColumn("nomor_telepon", mask_phone("nomor_telepon"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    changed = once.filter(F.length("nomor_telepon") > 6)
    assert changed.filter(F.length("nomor_telepon") != 10).count() == 0


def test_masking_job_writes_masked_rows_once_and_compresses_its_backup(spark, small_dir, tmp_path):
    paths = plans.MaskedPublishPaths(*(str(tmp_path / name) for name in ("wide", "csv", "masked", "backup")))
    plans.publish_masked_job(load_booking_tables(spark, small_dir), paths, "run-1")
    assert not (tmp_path / "masked_pending").exists()
    assert list(tmp_path.glob("backup/copies/*/*.csv.gz")) and not list(tmp_path.glob("backup/copies/*/*.csv"))
    wide = read_current(spark, paths.wide_table, schemas.WIDE)
    kept = read_backup(spark, paths.backup, schemas.WIDE)
    assert wide.count() > 0 and wide.exceptAll(kept).count() == 0 and kept.exceptAll(wide).count() == 0


def test_append_masked_twice_adds_nothing(spark, odd_dir, scratch):
    masked = plans.masked_wide_table(spark, odd_dir)
    table = f"{scratch}/masked-twice"
    first = plans.append_new_rows(masked, table, "run-1")
    second = plans.append_new_rows(masked, table, "run-2")
    assert first.count() == masked.count() and second.count() == 0
    # repeating a load id replaces that load instead of adding to it
    again = plans.append_new_rows(masked, table, "run-1")
    assert again.count() == masked.count()
    stored = spark.read.parquet(table).drop("load_id")
    assert stored.count() == masked.count()


def test_append_respects_multiplicity(spark, scratch):
    schema = "a string, b bigint"
    table = f"{scratch}/multiset"
    plans.append_new_rows(spark.createDataFrame([("x", 1), (None, None)], schema), table, "l1")
    incoming = spark.createDataFrame([("x", 1), ("x", 1), (None, None), ("y", 2)], schema)
    added = sorted(plans.append_new_rows(incoming, table, "l2").collect(), key=str)
    assert [tuple(r) for r in added] == [("x", 1), ("y", 2)]


def test_publish_masked_reports_dirty_counts(spark, odd_dir):
    report = {r.rule: (r.violations, r.passed) for r in plans.publish_masked(spark, odd_dir).collect()}
    assert set(report) == {"null_phone", "bad_cost"}
    assert report["bad_cost"][0] > 0 and report["bad_cost"][1] is False


def test_wide_columns_in_order(spark, small_dir):
    assert plans.build_wide_table(spark, small_dir).columns == schemas.WIDE_COLUMNS


def test_typed_extract_is_partitioned_by_month(spark, odd_dir, scratch):
    import os

    from tidewater.operators.enrich import wide_table
    from tidewater.sources.tables import load_booking_tables

    path = os.path.join(scratch, "extract-by-month")
    rows = plans.publish_typed_extract(wide_table(load_booking_tables(spark, odd_dir)).repartition(20), path)
    assert rows.columns == schemas.WIDE_COLUMNS
    folders = [f for f in os.listdir(current(spark, path)) if f.startswith("booking_month=")]
    assert len(rows.inputFiles()) == len(folders)
    assert len(folders) > 12 and any("__HIVE_DEFAULT_PARTITION__" in f for f in folders)
    from pyspark.sql import functions as F
    one_month = rows.filter(F.trunc("tanggal_reservasi", "month") == F.lit("2024-03-01").cast("date"))
    assert one_month.count() > 0


def test_failed_write_leaves_the_old_copy(spark, scratch):
    good = spark.createDataFrame([("R1", 1), ("R2", None)], "id string, n bigint")
    failing = good.withColumn("n", F.raise_error(F.lit("stopped")).cast("bigint"))
    for write, read in ((overwrite_table, read_current), (backup_table, read_backup)):
        path = f"{scratch}/kept-{write.__name__}"
        with pytest.raises(FileNotFoundError):
            read(spark, path, good.schema)
        first = write(good, path)
        with pytest.raises(Exception, match="stopped"):
            write(failing, path)
        assert sorted(map(tuple, read(spark, path, good.schema).collect())) == [("R1", 1), ("R2", None)]
        write(good.limit(1), path)
        # Whoever holds the replaced copy can still read it.
        assert (first.count(), read(spark, path, good.schema).count()) == (2, 1)
        assert len(journal.outdated(spark, path)) == 1
