"""Reports match their SQL statement over the raw tables, clean and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tidewater.plans import reports as plans

CASES = [
    ("rating_avg_by_activity", plans.RATING_AVG_BY_ACTIVITY_SQL),
    ("rating_sum_by_activity", plans.RATING_SUM_BY_ACTIVITY_SQL),
    ("monthly_avg_cost", plans.MONTHLY_AVG_COST_SQL),
    ("headline_totals", plans.HEADLINE_TOTALS_SQL),
    ("payment_counts", plans.PAYMENT_COUNTS_SQL),
    ("preference_counts", plans.PREFERENCE_COUNTS_SQL),
    ("payment_share", plans.PAYMENT_SHARE_SQL),
    ("preference_rank", plans.PREFERENCE_RANK_SQL),
    ("cost_bin_counts", plans.COST_BIN_COUNTS_SQL),
    ("payment_share_for_activities", plans.PAYMENT_SHARE_FOR_ACTIVITIES_SQL),
    ("activity_ratings_for_payment", plans.ACTIVITY_RATINGS_FOR_PAYMENT_SQL),
    ("monthly_cost_for_selection", plans.MONTHLY_COST_FOR_SELECTION_SQL),
    ("column_cardinality_exact", plans.COLUMN_CARDINALITY_EXACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_approx_cardinality_within_ten_percent(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    exact = {r.column_name: r.n_distinct for r in plans.column_cardinality_exact(spark, base_dir).collect()}
    approx = plans.column_cardinality_approx(spark, base_dir)
    assert approx.columns == ["column_name", "n_distinct_approx"]
    got = {r.column_name: r.n_distinct_approx for r in approx.collect()}
    assert set(got) == set(exact) and len(got) == 21
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.1 * n, (name, got[name], n)


def test_all_null_column_counts_zero(spark):
    from tidewater.operators.reports import column_cardinality
    df = spark.createDataFrame([(None, 1), (None, 2)], "a string, b int")
    for exact in (True, False):
        out = {r[0]: r[1] for r in column_cardinality(df, exact=exact).collect()}
        assert out == {"a": 0, "b": 2}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_monthly_cost_by_segment_matches_sql(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    assert_matches(plans.monthly_avg_cost_by_segment(spark, base_dir), base_dir,
                   plans.MONTHLY_AVG_COST_BY_SEGMENT_SQL)
