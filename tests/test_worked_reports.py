"""Reports and checks worked out by hand on made-up tables with repeated keys, nulls and
keys that match nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll import schemas as S
from tillroll.functions.money import AMOUNT_PATTERN
from tillroll.functions.text import digits_or_null
from tillroll.operators import integrity
from tillroll.plans import reports as R


@pytest.fixture(scope="module")
def t(spark):
    make = spark.createDataFrame
    return {
        "stores": make(
            [(1, "S1", "Corner", "GB", 5, dt.date(2001, 5, 1)), (2, "S1", "Outlet", "DE", 3, dt.date(2001, 6, 1)),
             (3, "S2", None, "GB", None, None)],
            "index long, store_code string, store_type string, country_code string, staff_numbers smallint, "
            "opening_date date"),
        "products": make(
            [(0, "A", D("2.50"), "Apple", "food"), (1, "B", D("10.00"), "Bread", None)],
            "index long, product_code string, product_price decimal(12,2), product_name string, category string"),
        "dates": make(
            [(0, "t1", "2020", "12", "31", "22:00:00", "Evening"), (1, "t2", "2021", "1", "1", "01:00:00", "Night"),
             (2, "t3", "2020", "12", "31", "23:30:00", "Evening"), (3, "t4", "2021", "1", "1", "", "Night")],
            "index long, date_uuid string, year string, month string, day string, timestamp string, "
            "time_period string"),
        "users": make(
            [(0, "u1", "GB", dt.date(2019, 2, 3)), (1, "u1", "DE", dt.date(2020, 1, 1)), (2, "u2", "US", None),
             (3, "u3", "GB", dt.date(2019, 9, 9)), (4, None, "GB", None)],
            "index long, user_uuid string, country_code string, join_date date"),
        "cards": make([("c1", "VISA"), ("c1", "VISA"), ("c1", "Amex"), ("c2", None)],
                      "card_number string, card_provider string"),
        "orders": make(
            [(0, "t1", "u1", "c1", "S1", "A", 4), (1, "t2", "u2", "c2", "S2", "B", 2),
             (1, "t2", "u2", "c2", "S2", "B", 2), (2, "t2", None, "c9", "S9", "A", None),
             (3, "t9", "u9", "c1", "S2", "Z", 1)],
            "index long, date_uuid string, user_uuid string, card_number string, store_code string, "
            "product_code string, product_quantity smallint"),
        "payments": make(
            [(1, 0, "11/2020"), (2, 1, "01/2021"), (3, 1, "12/2020"), (4, 2, "13/2020"), (5, 77, "01/2020"),
             (6, 3, None)],
            "payment_id long, order_index long, expiry_date string"),
    }


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def test_revenue_reports(t):
    o, s, p, d = t["orders"], t["stores"], t["products"], t["dates"]
    total = ("total_sales",)
    assert rows(R.revenue_by_country(o, s, p), "country_code", *total) == [("GB", D(50)), ("DE", D(10))]
    assert rows(R.revenue_by_category(o, p), "category", *total) == [(None, D(40)), ("food", D(10))]
    assert sorted(rows(R.revenue_by_year(o, d, p), "year", *total)) == [("2020", D(10)), ("2021", D(40))] \
        or sorted(rows(R.revenue_by_year(o, d, p), "year", *total)) == [(2020, D(10)), (2021, D(40))]
    assert rows(R.revenue_by_time_period(o, d, p)) == [("Night", D(40), 3), ("Evening", D(10), 1)]
    assert rows(R.revenue_by_user_country(o, t["users"], p)) == [("US", 2, D(40)), ("GB", 1, D(10))]
    assert rows(R.top_products_by_revenue(o, p)) == [("B", "Bread", D(40), 4), ("A", "Apple", D(10), 4)]
    assert rows(R.sales_by_card_provider(o, t["cards"], p)) == [
        (None, 2, 4, D(40)), ("Amex", 1, 4, D(10)), ("VISA", 1, 4, D(10))]
    assert sorted(rows(R.user_spend_summary(o, p))) == [("u1", 1, 4, D(10)), ("u2", 2, 4, D(40))]
    assert rows(R.monthly_sales_by_store_type(o, d, s, p)) == [
        (2020, 12, "Corner", D(10)), (2020, 12, "Outlet", D(10)), (2021, 1, None, D(40))]
    # A code held by two stores is one row, placed where the first of them is.
    assert rows(R.store_revenue_ranking(o, s, p)) == [("S2", "GB", None, D(40), 1), ("S1", "GB", "Corner", D(20), 2)]


def test_new_revenue_reports(t):
    o, s, p, d = t["orders"], t["stores"], t["products"], t["dates"]
    assert sorted(rows(R.staff_productivity_by_store_type(o, s, p)), key=str) == [
        ("Corner", 5, D(10), D("2.00")), ("Outlet", 3, D(10), D("3.33")), (None, None, D(40), None)]
    # Line 1 was paid in January 2021 with a card that ended in December 2020, by its later payment.
    assert rows(R.card_expiry_profile(o, t["payments"], d, p)) == [
        (2020, 3, D(50), 3, D(50)), (None, 1, D(0), 0, D(0))]
    assert rows(R.late_sale_report(d)) == [
        (2, "t3", dt.datetime(2020, 12, 31, 23, 30), dt.datetime(2021, 1, 1, 1), 5_400_000_000)]


def test_customer_retention(spark):
    dates = spark.createDataFrame(
        [("d0", "2019"), ("d1", "2020"), ("d2", "2021"), ("d3", "21"), ("d4", None)], "date_uuid string, year string")
    orders = spark.createDataFrame(
        [("u1", "d0"), ("u1", "d0"), ("u1", "d2"), ("u2", "d0"), ("u3", "d1"), ("u3", "d3"), (None, "d0"),
         ("u4", "d4"), ("u5", "d9")], "user_uuid string, date_uuid string")
    assert rows(R.customer_retention(orders, dates)) == [
        (2019, 2019, 2, 1.0), (2019, 2021, 1, 0.5), (2020, 2020, 1, 1.0)]


def test_frequent_product_pairs(spark):
    orders = spark.createDataFrame(
        [("u1", "A"), ("u1", "B"), ("u1", "B"), ("u2", "B"), ("u2", "A"), ("u2", "a"), ("u3", "A"), ("u4", "C"),
         (None, "C"), ("u4", None)], "user_uuid string, product_code string")
    # Four customers; A has three buyers, B two, the others one each.
    assert rows(R.frequent_product_pairs(orders, one_in=2)) == [("A", "B", 2, 8 / 6)]
    assert rows(R.frequent_product_pairs(orders)) == [
        ("A", "B", 2, 8 / 6), ("A", "a", 1, 4 / 3), ("B", "a", 1, 2.0)]
    assert rows(R.frequent_product_pairs(orders.where("false"))) == []


def test_unsold_weight_class_keeps_its_row(spark):
    products = spark.createDataFrame([("A", "Light"), ("B", "Heavy"), ("B", "Heavy")],
                                     "product_code string, weight_class string")
    orders = spark.createDataFrame([("B", 2), ("B", None), ("Z", 1)], "product_code string, product_quantity smallint")
    assert rows(R.units_by_weight_class(orders, products)) == [("Heavy", 4, 4), ("Light", 0, 0)]


def test_other_reports(t):
    o, s, p, d, u = t["orders"], t["stores"], t["products"], t["dates"], t["users"]
    assert sorted(rows(R.users_without_orders(u, o)), key=str) == [(3, "u3", dt.date(2019, 9, 9)), (4, None, None)]
    assert {row[0]: row[1] for row in rows(R.new_users_by_year(u)) if row[0]} == {2019: 2, 2020: 1}
    assert [row for row in rows(R.stores_opened_by_year(s)) if row[0]] == [(2001, "Corner", 1), (2001, "Outlet", 1)]
    assert rows(R.hourly_sales_profile(o, d)) == [(1, 3, 4), (22, 1, 4)]
    assert rows(R.weekday_sales_profile(o, d)) == [(4, 1), (5, 3)]
    assert sorted(rows(R.order_line_revenue(o, p)), key=str) == [
        (0, "A", 4, D("2.50"), D(10)), (1, "B", 2, D(10), D(20)), (1, "B", 2, D(10), D(20)),
        (2, "A", None, D("2.50"), None)]
    wide = rows(R.denormalize_sales(o, d, s, p), "index", "sale_time", "country_code", "line_total")
    assert sorted(wide) == [
        (0, dt.datetime(2020, 12, 31, 22), "DE", D(10)), (0, dt.datetime(2020, 12, 31, 22), "GB", D(10)),
        (1, dt.datetime(2021, 1, 1, 1), "GB", D(20)), (1, dt.datetime(2021, 1, 1, 1), "GB", D(20))]


def test_key_checks_and_profile(t, spark):
    assert sorted(rows(integrity.key_violations(t["users"], "dim_users", "user_uuid")), key=str) == [
        ("dim_users", "u1", 2), ("dim_users", None, 1)]
    assert sorted(rows(integrity.orphan_keys(t["orders"], "store_code", t["stores"]))) == [("store_code", "S9", 1)]
    uuid = "0123abcd-0000-1111-2222-333344445555"
    people = spark.createDataFrame(
        [(1, "x" * 256, uuid), (2, None, uuid + "\n"), (3, "ok", uuid.upper()), (4, "ok", None)],
        "index long, first_name string, user_uuid string")
    assert sorted(rows(integrity.cell_violations(people, S.DIM_USERS))) == [
        ("dim_users", 1, "first_name", "too_long"), ("dim_users", 2, "user_uuid", "not_uuid"),
        ("dim_users", 3, "user_uuid", "not_uuid")]


def test_exact_values(spark):
    texts = spark.createDataFrame([("123",), ("123\n",), ("12a",), ("",)], "v string")
    assert rows(texts.select(digits_or_null("v"))) == [("123",), (None,), (None,), (None,)]
    prices = spark.createDataFrame([("9.99",), ("9.990",), ("9.999",), (".5",), ("9.",), (".",)], "v string")
    assert [row[0] for row in rows(prices.select(prices.v.rlike(AMOUNT_PATTERN)))] == [
        True, True, False, True, True, False]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_gaps_do_not_depend_on_the_time_zone(spark, zone):
    # Clocks in London went forward at 01:00 on this day.
    times = ["00:10:00", "01:30:00", "01:45:00", "02:30:00", "02:30:00"]
    dates = spark.createDataFrame(
        [(k, f"d{k}", "2021", "3", "28", time) for k, time in enumerate(times)],
        "index long, date_uuid string, year string, month string, day string, timestamp string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        gaps = dict(rows(R.time_between_sales(dates), "index", "gap_us"))
        assert gaps == {0: None, 1: 4_800_000_000, 2: 900_000_000, 3: 2_700_000_000, 4: 0}
        assert rows(R.mean_gap_by_year_all(dates)) == [("2021", 4, 2_100_000_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
