"""Distinct values from load to load: exact counts within the stated error, and further loads."""

from __future__ import annotations

import pytest

from tests.oracle import duckdb_rows
from tidewater import schemas
from tidewater.operators import enrich, growth, loads
from tidewater.plans import reports as plans
from tidewater.plans.wide_sql import wide_sql
from tidewater.sources.tables import BookingTables, read_lookups, read_table


def _exact(base_dir, load_id):
    stored = ", ".join(f"s{i} AS (SELECT * FROM {spec.name}_loads WHERE load_id <= {load_id})"
                       for i, spec in enumerate(loads.FACTS))
    counts = ", ".join(f"count(DISTINCT {c}) AS {c}" for c in schemas.WIDE_COLUMNS)
    names, rows = duckdb_rows(base_dir, f"WITH {stored}, {wide_sql('wide', 's0', 's1', 's2')} SELECT {counts} FROM wide")
    return dict(zip(names, rows[0]))


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_estimates_stay_close_to_exact_counts_after_every_load(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    got = {}
    for row in plans.column_cardinality_by_load(spark, base_dir).collect():
        got.setdefault(row.load_id, {})[row.column_name] = row.n_distinct_approx
    _, listed = duckdb_rows(base_dir, " UNION ".join(f"SELECT load_id FROM {spec.name}_loads" for spec in loads.FACTS))
    assert set(got) == {load_id for load_id, in listed}
    for load_id, estimates in got.items():
        exact = _exact(base_dir, load_id)
        assert set(estimates) == set(exact)
        for column, n in exact.items():
            assert abs(estimates[column] - n) <= 0.1 * n, (load_id, column, estimates[column], n)


def test_a_further_load_only_needs_its_own_wide_rows(spark, odd_dir):
    facts = [read_table(spark, odd_dir, f"{spec.name}_loads") for spec in loads.FACTS]
    lookups = read_lookups(spark, odd_dir)
    last = max(fact.agg({"load_id": "max"}).first()[0] for fact in facts)
    before = BookingTables(*[fact.where(f"load_id < {last}") for fact in facts], *lookups)
    old, new = (BookingTables(*[fact.where(f"load_id {sign} {last}").drop("load_id") for fact in facts], *lookups)
                for sign in ("<", "="))
    added = enrich.added_wide_rows(old, new)
    step = growth.history_sketches(before).unionByName(growth.load_sketches(added, last))
    whole = growth.history_sketches(BookingTables(*facts, *lookups))
    rows = [{(r.load_id, r.column_name): round(r.n_distinct_approx, 3) for r in growth.distinct_by_load(s).collect()}
            for s in (step, whole)]
    assert rows[0].keys() == rows[1].keys()
    assert all(abs(n - rows[1][key]) <= 0.01 * n for key, n in rows[0].items())
    nothing = growth.load_sketches(added.limit(0), 1)
    assert {r.n_distinct_approx for r in growth.distinct_by_load(nothing).collect()} == {0.0}
