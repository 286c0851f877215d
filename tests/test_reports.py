"""Reports on a small hand-traced star: four stores, two products, four sale
times and five order lines, one of them for an unknown product. All of it is
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import reports as R


@pytest.fixture(scope="module")
def star(spark):
    stores = spark.createDataFrame(
        [(0, "W", None, "Web Portal", "GB", 30), (1, "GB1", "Leeds", "Corner", "GB", 5),
         (2, "DE1", "Bonn", "Corner", "DE", 7), (3, "DE2", "Bonn", "Mall", "DE", 11)],
        "index bigint, store_code string, locality string, store_type string, country_code string, "
        "staff_numbers smallint")
    products = spark.createDataFrame(
        [(0, "A", Decimal("2.50"), "Apple", "food", "small", True),
         (1, "B", Decimal("10.00"), "Bread", "food", "medium", False)],
        "index bigint, product_code string, product_price decimal(12,2), product_name string, "
        "category string, weight_class string, still_available boolean")
    dates = spark.createDataFrame(
        [(0, "t1", "2020", "12", "31", "22:00:00", "Evening"),
         (1, "t2", "2020", "12", "31", "23:00:00", "Evening"),
         (2, "t3", "2021", "1", "1", "01:00:00", "Night"),
         (3, "t4", "2021", "1", "1", "02:00:01", "Night")],
        "index bigint, date_uuid string, year string, month string, day string, "
        "timestamp string, time_period string")
    orders = spark.createDataFrame(
        [(0, "t1", "u1", "c1", "W", "A", 4), (1, "t2", "u2", "c2", "GB1", "B", 2),
         (2, "t3", "u1", "c1", "DE1", "A", 2), (3, "t4", "u3", "c3", "DE2", "B", 6),
         (4, "t4", "u3", "c3", "DE2", "Z", 1)],
        "index bigint, date_uuid string, user_uuid string, card_number string, "
        "store_code string, product_code string, product_quantity smallint")
    return dict(stores=stores, products=products, dates=dates, orders=orders)


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(text):
    return Decimal(text)


def test_store_reports(star):
    assert rows(R.stores_by_country(star["stores"])) == [("DE", 2), ("GB", 1)]
    assert rows(R.top_localities(star["stores"])) == []
    assert rows(R.top_localities(star["stores"], threshold=2)) == [("Bonn", 2)]
    assert rows(R.staff_by_country(star["stores"])) == [(35, "GB"), (18, "DE")]


def test_revenue_reports(star):
    o, d, s, p = star["orders"], star["dates"], star["stores"], star["products"]
    assert rows(R.sales_by_month(o, d, p)) == [(D("65.00"), "1"), (D("30.00"), "12")]
    assert rows(R.online_vs_offline(o, s)) == [(1, 4, "Web"), (4, 11, "Offline")]
    assert rows(R.sales_share_by_store_type(o, s, p)) == [
        ("Mall", D("60.00"), D("63.16")), ("Corner", D("25.00"), D("26.32")),
        ("Web Portal", D("10.00"), D("10.53"))]
    assert rows(R.top_year_months(o, d, p)) == [(D("65.00"), "2021", "1"),
                                                (D("30.00"), "2020", "12")]
    assert rows(R.country_store_type_sales(o, s, p)) == [(D("5.00"), "Corner", "DE"),
                                                         (D("60.00"), "Mall", "DE")]
    assert rows(R.sales_by_month(o, d, p, limit=1)) == [(D("65.00"), "1")]


def test_time_reports(star):
    assert rows(R.avg_time_between_sales(star["dates"])) == [
        ("2021", '"hours": 1, "minutes": 30 , "seconds": 0 , "milliseconds": 500'),
        ("2020", '"hours": 1, "minutes": 0 , "seconds": 0 , "milliseconds": 0')]
    assert rows(R.mean_gap_by_year_all(star["dates"])) == [
        ("2020", 1, 3_600_000_000), ("2021", 2, 5_400_500_000)]
    gaps = {r["index"]: r["gap_us"] for r in R.time_between_sales(star["dates"]).collect()}
    assert gaps == {0: None, 1: 3_600_000_000, 2: 7_200_000_000, 3: 3_601_000_000}


def test_other_reports(star):
    o, d, s, p = star["orders"], star["dates"], star["stores"], star["products"]
    assert rows(R.staff_and_revenue_by_store_type(o, s, p)) == [
        ("Mall", 1, 11, D("60.00")), ("Corner", 2, 12, D("25.00")),
        ("Web Portal", 1, 30, D("10.00"))]
    assert rows(R.removed_products_sold(o, p)) == [("B", "Bread", 2, 8)]
    assert rows(R.units_by_weight_class(o, p)) == [("medium", 2, 8), ("small", 2, 6)]
    ranks = {r.store_code: r.country_rank for r in R.store_revenue_ranking(o, s, p).collect()}
    assert ranks == {"DE2": 1, "DE1": 2, "GB1": 1, "W": 2}
    assert rows(R.busiest_sale_days(o, d, limit=1)) == [(dt.date(2021, 1, 1), 3)]
    share = {(r.year, r.location): r.line_share for r in R.channel_share_by_year(o, d, s).collect()}
    assert share == {(2020, "Web"): 0.5, (2020, "Offline"): 0.5, (2021, "Offline"): 1.0}


def test_zero_grand_total_gives_null_share(spark, star):
    free = star["products"].withColumn("product_price", star["products"]["product_price"] * 0)
    out = rows(R.sales_share_by_store_type(star["orders"], star["stores"], free))
    assert all(r[2] is None for r in out)
