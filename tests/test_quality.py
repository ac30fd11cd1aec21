"""Quality checks and diagnostics match their SQL statement, clean and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tidewater.operators import quality as operators
from tidewater.plans import quality as plans

CASES = [
    ("null_phone_check", plans.NULL_PHONE_CHECK_SQL),
    ("bad_cost_check", plans.BAD_COST_CHECK_SQL),
    ("null_phone_rows", plans.NULL_PHONE_ROWS_SQL),
    ("bad_cost_rows", plans.BAD_COST_ROWS_SQL),
    ("column_limit_check", plans.COLUMN_LIMIT_CHECK_SQL),
    ("quality_summary", plans.QUALITY_SUMMARY_SQL),
    ("date_parse_failures", plans.DATE_PARSE_FAILURES_SQL),
    ("date_order_violations", plans.DATE_ORDER_VIOLATIONS_SQL),
    ("primary_key_violations", plans.PRIMARY_KEY_VIOLATIONS_SQL),
    ("reservation_conflicts", plans.RESERVATION_CONFLICTS_SQL),
    ("dedupe_reservations", plans.DEDUPE_RESERVATIONS_SQL),
    ("orphan_fact_rows", plans.ORPHAN_FACT_ROWS_SQL),
    ("unknown_codes", plans.UNKNOWN_CODES_SQL),
    ("join_loss_report", plans.JOIN_LOSS_REPORT_SQL),
    ("repeated_cost_reservations", plans.REPEATED_COST_RESERVATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_quality_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


def test_set_aside_rows_equal_check_counts(spark, odd_dir):
    rows = plans.null_phone_rows(spark, odd_dir).count()
    check = plans.null_phone_check(spark, odd_dir).collect()[0]
    assert rows == check.violations
    rows = plans.bad_cost_rows(spark, odd_dir).count()
    check = plans.bad_cost_check(spark, odd_dir).collect()[0]
    assert rows == check.violations and check.violations > 0 and not check.passed


def test_orphans_are_counted_in_parts_that_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(operators, "IDS_PER_PART", 20)
    reservations = spark.range(300).selectExpr("concat('R', id) id_reservasi")
    visits = spark.range(600).selectExpr("if(id % 100 = 0, null, concat('R', id div 2 + 10)) id_reservasi")
    out = operators.orphan_rows({"visits": visits, "none": visits.limit(0)}, reservations)
    assert out.rdd.getNumPartitions() > 900 // 20
    assert {tuple(row) for row in out.collect()} == {("visits", f"R{i}", 2) for i in range(300, 310)} | {("visits", None, 6)}
