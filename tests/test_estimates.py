"""Estimates against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tillroll.plans import jobs
from tillroll.plans.sql_statements import sql_for
from tillroll.schemas import RAW_TABLES


def _duck(folder):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_within_five_percent(spark, folder):
    con = _duck(folder)
    sql = (f"WITH clean_orders AS ({sql_for('clean_orders')}), "
           f"clean_dates AS ({sql_for('clean_dates')}) "
           "SELECT TRY_CAST(d.year AS INTEGER), TRY_CAST(d.month AS INTEGER), "
           "COUNT(DISTINCT o.user_uuid) FROM clean_orders o JOIN clean_dates d "
           "ON o.date_uuid = d.date_uuid GROUP BY ALL")
    exact = {(y, m): n for y, m, n in con.execute(sql).fetchall()}
    got = {(r.year, r.month): r.buyers for r in
           jobs.approx_distinct_buyers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_line_value_quantiles_within_one_percent_rank(spark, folder):
    con = _duck(folder)
    lines = sql_for("order_line_revenue").replace(
        "SELECT o.\"index\", o.product_code, o.product_quantity, p.product_price,",
        "SELECT o.\"index\", o.store_code, o.product_code, o.product_quantity, p.product_price,")
    stores = sql_for("clean_stores")
    rows = con.execute(
        f"WITH l AS ({lines}), s AS ({stores}) SELECT s.store_type, "
        f"list(CAST(l.line_total AS DOUBLE) ORDER BY l.line_total) "
        f"FILTER (WHERE l.line_total IS NOT NULL) FROM l "
        f"JOIN s ON l.store_code = s.store_code GROUP BY s.store_type").fetchall()
    exact = {t: v for t, v in rows}
    got = {r.store_type: r for r in jobs.approx_line_revenue_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for store_type, values in exact.items():
        n = len(values)
        if n == 0:
            assert got[store_type]["p50"] is None
            continue
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[store_type][name] <= hi, (store_type, name)


def test_frequent_products_bounds(spark, folder):
    con = _duck(folder)
    rows = con.execute(
        "SELECT product_code, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM orders_table "
        "WHERE product_code IS NOT NULL GROUP BY product_code").fetchall()
    share = dict(rows)
    got = {r.product_code: r.share_estimate for r in jobs.approx_top_products(spark, folder).collect()}
    for code, s in share.items():
        if s >= 0.015:
            assert code in got
        if s < 0.005:
            assert code not in got
    for code, estimate in got.items():
        assert abs(estimate - float(share[code])) <= 0.005
