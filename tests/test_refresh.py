"""Adding to and refreshing the stored wide table: SQL statements, laws over several loads, stops between steps."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.operators import enrich, loads
from tidewater.plans import refresh as plans
from tidewater.plans.loads import seed_targets
from tidewater.sources.files import read_backup
from tidewater.sources.stored import StoredTable, read_current
from tidewater.sources.tables import read_lookups, table_path


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name, sql", [("extend_wide_table", plans.EXTEND_WIDE_TABLE_SQL),
                                       ("refresh_bookings", plans.REFRESH_BOOKINGS_SQL)])
def test_refresh_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


def _rows(df):
    return Counter(map(tuple, df.select(schemas.WIDE_COLUMNS).collect()))


def _portions(spark, base_dir, scratch, label, parts):
    """The incoming files cut into ``parts`` deliveries."""
    deliveries = []
    for part in range(parts):
        folder = f"{scratch}/{label}-{part}"
        for spec in loads.FACTS:
            rows = spark.read.parquet(table_path(base_dir, spec.name))
            rows.where(f"pmod(hash(*), {parts}) = {part}").write.mode("overwrite").parquet(f"{folder}/{spec.name}")
        deliveries.append({spec.name: f"{folder}/{spec.name}" for spec in loads.FACTS})
    return deliveries


def test_additions_equal_a_rebuild_after_every_load(spark, odd_dir, scratch):
    store, lookups = plans.BookingStore(f"{scratch}/extend"), read_lookups(spark, odd_dir)
    seed_targets(spark, odd_dir, f"{store.folder}/facts", loads.FACTS[1:])  # the first load brings all reservations
    store.wide_loads.ensure(spark)
    deliveries = _portions(spark, odd_dir, scratch, "delivery", 2)
    for incoming in deliveries:
        added = plans.extend_wide(spark, incoming, lookups, store)
        assert added.count() > 0
        assert _rows(store.wide_loads.read(spark)) == _rows(enrich.wide_table(store.tables(spark, lookups)))
    assert plans.extend_wide(spark, deliveries[0], lookups, store).count() == 0


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stopped_in", ["load_all_facts", "wide_checks", "backup_table"])
def test_a_stopped_refresh_goes_on_and_stores_nothing_twice(spark, small_dir, scratch, monkeypatch, stopped_in):
    store, lookups = plans.BookingStore(f"{scratch}/stopped-{stopped_in}"), read_lookups(spark, small_dir)
    seed_targets(spark, small_dir, f"{store.folder}/facts", loads.FACTS)
    incoming = {spec.name: table_path(small_dir, spec.name) for spec in loads.FACTS}
    step = getattr(plans, stopped_in)

    def stop_after(*args):
        step(*args)
        raise Stopped

    monkeypatch.setattr(plans, stopped_in, stop_after)
    with pytest.raises(Stopped):
        plans.refresh(spark, incoming, lookups, store)
    monkeypatch.undo()
    masked = _rows(plans.refresh(spark, incoming, lookups, store))
    stored = StoredTable(store.masked, schemas.WIDE)
    assert _rows(stored.read(spark)) == masked and sum(masked.values()) > 0
    assert _rows(read_backup(spark, store.backup, schemas.WIDE)) == _rows(read_current(spark, store.wide, schemas.WIDE))
    for spec in loads.FACTS:
        assert spark.table(store.fact(spec).name).select("load_id").distinct().count() == 2  # the seed and one load
    # A further run over the same files finds everything stored.
    assert _rows(plans.refresh(spark, incoming, lookups, store)) == masked == _rows(stored.read(spark))
