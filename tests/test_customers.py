"""Customer history, sessions, rolling buyers and near stores, worked out by hand. All rows
are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from tillroll.plans.reports import stores_within_distance


def day(number: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=number)


@pytest.fixture()
def users(spark):
    rows = [  # index, id, joined, country, phone
        (1, "u1", None, "GB", "1"), (2, "u1", day(10), "GB", "1"), (3, "u1", day(20), "DE", "1"),
        (4, "u1", day(20), "US", None), (5, "u1", day(30), "US", None), (6, "u1", day(40), "GB", "1"),
        (7, "u2", day(5), "DE", "2")]
    return spark.createDataFrame(
        [(i, u, j, "A", "B", None, None, None, None, None, c, p) for i, u, j, c, p in rows],
        "index long, user_uuid string, join_date date, first_name string, last_name string, date_of_birth date, "
        "company string, email_address string, address string, country string, country_code string, phone_number string")


VERSIONS = {("u1", None, day(20), "GB"), ("u1", day(20), day(40), "US"), ("u1", day(40), None, "GB"),
            ("u2", day(5), None, "DE")}


def test_near_stores_across_the_date_line_and_at_the_pole(spark):
    stores = spark.createDataFrame(
        [(1, "a", 0.0, 179.95), (2, "b", 0.0, -179.95), (3, "c", 89.95, 10.0), (4, "d", 89.95, -170.0),
         (5, "e", 0.3, 179.95), (6, "f", 0.0, 180.0), (7, "g", 0.0, -180.0), (8, "h", None, 1.0), (9, "i", 91.0, 1.0)],
        "index long, store_code string, latitude double, longitude double")
    found = {(r.index_a, r.index_b): r.distance_km for r in stores_within_distance(stores).collect()}
    assert set(found) == {(1, 2), (1, 6), (1, 7), (2, 6), (2, 7), (3, 4), (6, 7)}
    assert found[6, 7] == pytest.approx(0, abs=1e-6) and found[1, 2] == pytest.approx(11.1195, abs=1e-4)
