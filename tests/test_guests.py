"""Visits to plan for and comment words match their SQL; odd comments and days without visitors by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches
from tidewater import schemas
from tidewater.plans import guests as plans


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name, sql", [("daily_guests", plans.DAILY_GUESTS_SQL),
                                       ("comment_words_by_activity", plans.COMMENT_WORDS_BY_ACTIVITY_SQL)])
def test_matches_sql(spark, request, scale, name, sql):
    base_dir = request.getfixturevalue(scale)
    assert_matches(getattr(plans, name)(spark, base_dir), base_dir, sql)


def test_days_between_visits_are_filled_in(spark):
    reservations = spark.createDataFrame([("R1", 4), ("R2", None)], "id_reservasi string, jumlah_orang long")
    catalogue = spark.createDataFrame([("A", "Camping", "", ""), ("B", "BBQ", "", "")], schemas.CATALOGUE)
    taken = [("R1", "A", "01/02/24"), ("R1", "A", "01/02/24"), ("R2", "A", "03/02/24"), ("R1", "Z", "09/02/24"),
             ("R9", "A", "09/02/24"), ("R1", "B", "9/2/24"), ("R1", None, None)]
    activities = spark.createDataFrame(taken, schemas.ACTIVITIES)
    got = {(r.trip_date.day, r.id_aktivitas): (r.bookings, r.guests)
           for r in plans.guests_by_day(reservations, activities, catalogue).collect()}
    assert got == {(1, "A"): (1, 4), (2, "A"): (0, 0), (3, "A"): (1, 0), (1, "B"): (0, 0), (2, "B"): (0, 0), (3, "B"): (0, 0)}
    assert plans.guests_by_day(reservations, activities.limit(0), catalogue).count() == 0
    assert dt.date(2024, 2, 1) == plans.guests_by_day(reservations, activities, catalogue).agg({"trip_date": "min"}).first()[0]


def test_words_ignore_case_order_and_signs(spark):
    comments = spark.createDataFrame([("Seru, SERU-sekali 😀 2x",), ("é é́a",), ("...",), (None,)], "c string")
    assert [r[0] for r in comments.select(plans.distinct_words("c")).collect()] == [
        ["seru", "sekali", "2x"], ["é", "é́a"], [], None]
