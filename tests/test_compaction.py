"""Compaction of stored loads: same rows and loads in few files, safe reruns, stops, later loads."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.operators import loads
from tidewater.plans import loads as plans
from tidewater.sources.stored import StoredTable
from tidewater.sources.tables import table_path


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_compaction_keeps_loads_and_rows_in_few_files(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    out = plans.compact_stored_loads(spark, base_dir)
    assert out.columns == ["table_name", "loads", "stored_rows", "files"]
    assert all(0 < row.files <= 16 for row in out.collect())
    assert_matches(out.drop("files"), base_dir, plans.COMPACT_STORED_LOADS_SQL)


def _many_loads(spark, scratch, label, number=12):
    table = StoredTable(f"{scratch}/{label}", schemas.ACTIVITIES, buckets=4)
    table.ensure(spark)
    table.write_loads(spark.range(number * 10).selectExpr(
        "concat('R', id div 2) id_reservasi", "if(id % 7 = 0, null, 'IDA1') id_aktivitas", "'x' tanggal_wisata",
        f"concat('l', id % {number}) load_id"))
    return table


def test_a_history_of_small_loads_has_one_file_for_each(spark, scratch):
    for spec in loads.FACTS:
        columns = [f"cast(id as {f.dataType.simpleString()}) {f.name}" for f in spec.schema]
        (spark.range(200).selectExpr(*columns, "id % 20 load_id")
         .write.parquet(table_path(f"{scratch}/history", f"{spec.name}_loads")))
    for table in plans.restore_history(spark, f"{scratch}/history", f"{scratch}/restored").values():
        assert len(table.files(spark)) == 20
        assert _rows(table.read_all(spark).groupBy("load_id").count()) == {(str(i), 10): 1 for i in range(20)}


def test_every_load_reads_as_before_and_can_run_again(spark, scratch):
    table = _many_loads(spark, scratch, "compact")
    before, files = _rows(table.read_all(spark)), len(table.files(spark))
    one, others = _rows(table.read_load(spark, "l3")), _rows(table.read(spark, exclude_load="l3"))
    assert table.compact(spark) == table.path
    assert _rows(table.read_all(spark)) == before and len(table.files(spark)) <= 8 < files
    assert _rows(table.read_load(spark, "l3")) == one and _rows(table.read(spark, exclude_load="l3")) == others
    assert table.compact(spark) is None  # nothing new to merge

    # The same load once more takes the place of its merged rows, also when it has no rows left.
    table.write_load(spark.createDataFrame([("R9", "IDA2", "y")], schemas.ACTIVITIES), "l3")
    assert _rows(table.read_load(spark, "l3")) == {("R9", "IDA2", "y"): 1}
    assert _rows(table.read(spark)) == others + Counter({("R9", "IDA2", "y"): 1})
    table.write_load(spark.createDataFrame([], schemas.ACTIVITIES), "l4")
    assert table.read_load(spark, "l4").count() == 0
    kept = _rows(table.read_all(spark))
    assert table.compact(spark) is not None and _rows(table.read_all(spark)) == kept


def test_a_stopped_compaction_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = _many_loads(spark, scratch, "compact-stop")
    before, files = _rows(table.read_all(spark)), sorted(table.files(spark))
    insert = StoredTable._insert

    def stop_after(*args):
        insert(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(StoredTable, "_insert", stop_after)
    with pytest.raises(RuntimeError):
        table.compact(spark)
    monkeypatch.undo()
    assert _rows(table.read_all(spark)) == before and sorted(table.files(spark)) == files
    table.compact(spark)
    assert _rows(table.read_all(spark)) == before


def test_a_file_loaded_before_the_compaction_inserts_nothing_after_it(spark, odd_dir, scratch):
    incoming = {spec.name: table_path(odd_dir, spec.name) for spec in loads.FACTS}
    folder = f"{scratch}/compact-load"
    plans.seed_targets(spark, odd_dir, f"{folder}/facts", loads.FACTS)
    plans.load_all_facts(spark, incoming, f"{folder}/facts", f"{folder}/work")
    for spec in loads.FACTS:
        StoredTable(f"{folder}/facts/{spec.name}", spec.schema).compact(spark)
    for result in plans.load_all_facts(spark, incoming, f"{folder}/facts", f"{folder}/work").values():
        assert result.inserted.count() == 0


def test_only_folders_of_this_run_can_be_removed(spark, scratch):
    from tidewater.session import new_run_dir, remove_own
    spark.range(3).write.parquet(f"{scratch}/kept")
    for folder in (f"{scratch}/kept", new_run_dir(spark, "x"), f"{new_run_dir(spark, 'x')}/../../kept"):
        with pytest.raises(ValueError):
            remove_own(spark, folder)
    assert spark.read.parquet(f"{scratch}/kept").count() == 3
