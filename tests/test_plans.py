"""Plan shape: lookups are broadcast, scans are pruned, no Python and no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidewater.plans import publish, quality, reports

READ_ONLY_JOBS = [
    reports.rating_avg_by_activity, reports.rating_sum_by_activity, reports.monthly_avg_cost,
    reports.headline_totals, reports.payment_share, reports.preference_rank,
    reports.cost_bin_counts, reports.payment_share_for_activities,
    reports.activity_ratings_for_payment, reports.monthly_cost_for_selection,
    reports.column_cardinality_exact, reports.column_cardinality_approx,
    quality.quality_summary, quality.join_loss_report, quality.repeated_cost_reservations,
    quality.date_order_violations, quality.unknown_codes, quality.orphan_fact_rows,
    publish.masked_wide_table,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_has_no_python_or_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_lookups_are_broadcast_and_scans_pruned(spark, small_dir):
    plan = _plan(reports.rating_avg_by_activity(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    # the reservation scan reads only the three columns the report needs
    assert "ReadSchema: struct<ID_Reservasi:string,ID_Wisatawan:string,ID_Pembayaran:string>" in plan


def test_report_filter_reaches_the_lookup_scan(spark, small_dir):
    plan = _plan(reports.activity_ratings_for_payment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(jenis_pembayaran), EqualTo(jenis_pembayaran,Transfer Bank)" in plan


def test_sides_are_pre_aggregated_before_shuffling(spark, small_dir):
    plan = _plan(reports.rating_avg_by_activity(spark, small_dir))
    head = plan.split("\n\n")[0]
    lines = [line.strip(" :-+|") for line in head.splitlines()]
    # every Exchange that feeds the per-reservation aggregates sits on a partial HashAggregate
    for i, line in enumerate(lines):
        if line.startswith("Exchange") and i + 1 < len(lines) and "Sort" not in lines[i - 1]:
            assert lines[i + 1].startswith(("HashAggregate", "Project", "Filter")), lines[i:i + 2]


def test_load_judgement_has_no_python(spark, odd_dir):
    from pyspark.sql import functions as F

    from tidewater.operators import loads as ops
    from tidewater.sources.files import read_declared
    from tidewater.sources.tables import read_stored, table_path

    raw = read_declared(spark, table_path(odd_dir, "reservasi_wisata"), ops.RESERVATIONS.raw_schema,
                        with_order=True)
    inc = raw.select(*[F.col(c).alias(c.lower()) for c in raw.columns[:-1]], "_ord")
    j = ops.judge(inc, read_stored(spark, odd_dir, "reservasi_wisata"), ops.RESERVATIONS)
    plan = _plan(j.versions)
    for op in FORBIDDEN:
        assert op not in plan


def _simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Operator lines above ``index`` on its path to the root of a printed plan."""
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    chain, current = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if line.strip() and depth(line) < current:
            chain.append(line.strip(" :+-"))
            current = depth(line)
    return chain


def test_stored_side_of_a_load_is_not_shuffled(spark, odd_dir, scratch):
    import os

    from pyspark.sql import functions as F

    from tidewater.operators import loads as ops
    from tidewater.plans.loads import seed_targets
    from tidewater.sources.stored import StoredTable
    from tidewater.sources.tables import table_path

    base = os.path.join(scratch, "bucketed-plan")
    seed_targets(spark, odd_dir, base, [ops.RESERVATIONS])
    table = StoredTable(os.path.join(base, "reservasi_wisata"), ops.RESERVATIONS.schema)
    incoming = spark.read.parquet(table_path(odd_dir, "reservasi_wisata")) \
        .select(F.col("ID_Reservasi").alias("id_reservasi"))
    def check(expect_bucketed: bool) -> None:
        lines = _simple_plan(ops.restrict_to_batch(table.read(spark), incoming)).splitlines()
        scans = [i for i, line in enumerate(lines) if "tidewater_stored_" in line and "FileScan" in line]
        assert scans
        if expect_bucketed:
            assert any("Bucketed: true" in lines[i] for i in scans)
        for i in scans:
            path = _ancestors(lines, i)
            joins = [k for k, op in enumerate(path) if "Join" in op]
            above = path[:joins[0]] if joins else path
            assert not any(op.startswith("Exchange") for op in above), above

    check(expect_bucketed=False)  # small incoming ids are broadcast
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        check(expect_bucketed=True)  # large incoming ids: the stored side keeps its buckets
    finally:
        spark.conf.set(key, before)
