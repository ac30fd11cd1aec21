"""Taking back loads: the SQL statement, all tables of the store, stops, later loads and compaction."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.operators import enrich, loads
from tidewater.operators.privacy import mask_phones
from tidewater.plans import rollback as plans
from tidewater.plans.refresh import BookingStore
from tidewater.sources.stored import StoredTable
from tidewater.sources.tables import read_lookups


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_rollback_matches_sql(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    assert_matches(plans.roll_back_loads(spark, base_dir), base_dir, plans.ROLL_BACK_LOADS_SQL)


def test_a_stopped_rollback_ends_with_the_same_loads(spark, odd_dir, scratch, monkeypatch):
    store = BookingStore(f"{scratch}/rollback")
    plans.restore_store(spark, odd_dir, store)
    tables = plans.tables_by_load(spark, store)
    before = _rows(store.wide_loads.read(spark))
    going = plans.latest_loads(spark, tables, 3)
    take_back, done = StoredTable.take_back, []

    def stop_at_third(table, *args):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(take_back(table, *args))

    monkeypatch.setattr(StoredTable, "take_back", stop_at_third)
    with pytest.raises(RuntimeError):
        plans.roll_back(spark, store, 3)
    monkeypatch.undo()
    gone = plans.roll_back(spark, store, 3)

    for table in tables.values():
        assert table.taken_back(spark) == set(going)
        assert table.read_all(spark).where(f"cast(load_id as long) >= {min(map(int, going))}").count() == 0
    left = store.wide_loads.read(spark)
    assert sum(_rows(gone).values()) > 0 and _rows(gone) + _rows(left) == before
    assert _rows(left) == _rows(enrich.wide_table(store.tables(spark, read_lookups(spark, odd_dir))))
    assert _rows(tables["masked"].read(spark)) == _rows(mask_phones(left))


def test_files_of_a_restored_store_do_not_grow_with_its_loads(spark, small_dir, scratch):
    store = BookingStore(f"{scratch}/restored-store")
    plans.restore_store(spark, small_dir, store)
    for table in plans.tables_by_load(spark, store).values():
        assert len(table.files(spark)) <= 8


def test_a_load_taken_back_can_run_again_and_compaction_leaves_it_out(spark, scratch):
    table = StoredTable(f"{scratch}/taken-back", schemas.ACTIVITIES, buckets=2)
    table.ensure(spark)
    rows = {load: spark.createDataFrame([(f"R{load}", "IDA1", "x")], schemas.ACTIVITIES) for load in "123"}
    for load, df in rows.items():
        table.write_load(df, load)
    table.take_back(spark, ["2", "3"])
    table.take_back(spark, ["2", "3"])
    assert [r.id_reservasi for r in table.read(spark).collect()] == ["R1"]
    table.write_load(rows["2"], "2")
    assert sorted(r.id_reservasi for r in table.read(spark).collect()) == ["R1", "R2"]
    table.compact(spark)
    assert sorted(r.load_id for r in table.read_all(spark).collect()) == ["1", "2"]
    assert table.read_taken_back(spark, ["3"]).count() == 0
