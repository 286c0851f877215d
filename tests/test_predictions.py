"""Store forecasts, account groups, names of one person and published reports. All rows are
made up."""

from __future__ import annotations

import itertools
import random

import numpy as np

from compare import spark_rows
from tillroll.plans import accounts, jobs, predictions, warehouse
from tillroll.plans.accounts import linked_customers, possible_duplicate_customers
from tillroll.plans.predictions import forecast_store_units, recommend_products


def sales(spark, units: dict[str, dict[int, int]]):
    """Order lines and sale times with these units, by store and month number."""
    months = sorted({at for held in units.values() for at in held})
    dates = spark.createDataFrame([(str(at), str(at // 12), str(at % 12 + 1)) for at in months]
                                  + [("x", "20x1", "1"), ("y", "2030", "13"), ("z", "2030", None)],
                                  "date_uuid string, year string, month string")
    lines = [(store, str(at), n) for store, held in units.items() for at, n in held.items()]
    lines += [("a", "x", 5), ("b", "y", 5), ("c", "z", 5), (None, str(months[0]), 5)]
    return spark.createDataFrame(lines, "store_code string, date_uuid string, product_quantity long"), dates


def forecasts(spark, units):
    found = forecast_store_units(*sales(spark, units)).collect()
    assert len({(r.store_code, r.month_start) for r in found}) == len(found) == 24 * len(units)
    return {(r.store_code, r.month_start.year * 12 + r.month_start.month - 1): r for r in found}


def test_forecasts_are_the_least_squares_fit_and_beat_last_year(spark):
    drawn, start, end = np.random.default_rng(3), 2015 * 12, 2015 * 12 + 60
    season = 40 * np.sin(np.arange(12))
    units = {store: {at: int(100 + growth * (at - start) + season[at % 12] + drawn.normal(0, 9)) for at in range(start, end)}
             for store, growth in ((f"s{k}", k % 3) for k in range(20))}
    units["new"] = {end - 1: 7}
    found = forecasts(spark, units)
    error = last_year = 0
    for store in (f"s{k}" for k in range(20)):
        for last in (end - 13, end - 1):
            at = np.arange(start, last + 1)
            known = np.column_stack([at, *(at % 12 == m for m in range(12))]).astype(float)
            fit = np.linalg.lstsq(known, np.array([units[store][t] for t in at]), rcond=None)[0]
            for t in range(last + 1, last + 13):
                assert abs(found[store, t].forecast - max(0, fit[0] * t + fit[1 + t % 12])) < 1e-6
        tested = range(end - 12, end)
        assert all(found[store, t].units == units[store][t] for t in tested)
        error += sum((found[store, t].forecast - units[store][t]) ** 2 for t in tested)
        last_year += sum((units[store][t - 12] - units[store][t]) ** 2 for t in tested)
    assert error < 0.9 * last_year
    assert found["new", end - 1].forecast == 0 and found["new", end - 1].units == 7
    assert found["new", end].units is None and found["new", end].forecast == 7
    changed = {s: {at: n * (9 if at >= end - 12 else 1) for at, n in held.items()} for s, held in units.items()}
    again = forecasts(spark, changed)
    assert all(again[key].forecast == row.forecast for key, row in found.items() if key[1] < end)


def test_no_sales_give_no_forecasts(spark):
    orders, dates = sales(spark, {"a": {24000: 1}})
    assert forecast_store_units(orders.limit(0), dates).count() == 0


def test_accounts_are_grouped_through_long_chains(spark):
    people = [(f"u{k:02}", f" Mail{k // 2}@X ", f"{(k + 1) // 2}") for k in range(20)]
    people += [("v1", " ", ""), ("v2", " ", ""), ("w1", "w1", "w1"), ("w2", "w2", "w2"), ("w2", "w3", None)]
    users = spark.createDataFrame(people, "user_uuid string, email_address string, phone_number string")
    orders = spark.createDataFrame([("w1", "9"), ("w2", "9"), ("v1", "8"), ("gone", "8"), ("gone", "9"), (None, "8")],
                                   "user_uuid string, card_number string")
    found = set(map(tuple, linked_customers(users, orders).collect()))
    assert found == {(f"u{k:02}", "u00", 20) for k in range(20)} | {
        ("v1", "v1", 1), ("v2", "v2", 1), ("w1", "w1", 2), ("w2", "w1", 2)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_of_one_person_equal_all_pairs(spark):
    drawn = random.Random(5)
    rows = [(k, f"u{drawn.randrange(250)}", "".join(drawn.choices("aBé", k=drawn.randrange(4))),
             "".join(drawn.choices("ab😀", k=drawn.randrange(7))), drawn.choice(["2000-01-01", "2000-01-02", None]),
             drawn.choice([" A@x", "a@X ", "b@x", " ", None])) for k in range(300)]
    users = spark.createDataFrame(rows, "index long, user_uuid string, first_name string, last_name string, "
                                        "date_of_birth string, email_address string")
    expected = set()
    for a, b in itertools.combinations(rows, 2):
        mails = [(row[5] or "").strip().lower() for row in (a, b)]
        apart = edits(f"{a[2]} {a[3]}".lower(), f"{b[2]} {b[3]}".lower())
        if a[1] != b[1] and apart <= 2 and ((a[4] and a[4] == b[4]) or (mails[0] and mails[0] == mails[1])):
            expected.add((a[0], b[0], a[1], b[1], apart))
    found = list(map(tuple, possible_duplicate_customers(users).collect()))
    assert len(found) == len(set(found)) and set(found) == expected


def test_places_of_names_are_not_sent_to_every_task(spark, scratch_dir):
    names = spark.range(1000).selectExpr("id", "'born' as shared", "concat('name ', id) as name")
    names.write.parquet(f"{scratch_dir}/names")
    near = accounts._near_names(spark.read.parquet(f"{scratch_dir}/names"))
    assert near.count() >= 1000
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_recommendations_equal_all_pairs_and_look_at_few(spark, monkeypatch):
    drawn = random.Random(8)
    held = {f"u{k}": set(drawn.choices([f"p{p:02}" for p in range(60)], range(1, 61), k=drawn.choice([1, 3, 12, 25]))) for k in range(80)}
    held["alone"] = {"q"}
    lines = [(u, p) for u, bought in held.items() for p in sorted(bought) for _ in range(2)] + [(None, "p01"), ("u1", None)]
    orders = spark.createDataFrame(lines, "user_uuid string, product_code string")
    products = spark.createDataFrame([(f"p{p:02}", p % 7 > 0) for p in range(60)] + [("q", True), ("p01", False), (None, True)],
                                     "product_code string, still_available boolean")
    buyers = {p: {u for u, bought in held.items() if p in bought} for p in set().union(*held.values())}
    expected = set()
    for user, bought in held.items():
        scores = {p: max(len(buyers[p] & buyers[b]) / len(buyers[p] | buyers[b]) for b in bought)
                  for p in buyers.keys() - bought if p == "q" or int(p[1:]) % 7}
        best = sorted((-score, p) for p, score in scores.items() if score)[:10]
        expected |= {(user, at, p, -score) for at, (score, p) in enumerate(best, 1)}
    looked_at = []
    likely = predictions._likely_products
    monkeypatch.setattr(predictions, "_likely_products", lambda *a: looked_at.append(likely(*a)) or looked_at[0])
    monkeypatch.setattr(predictions, "PIECE", 7)
    found = list(map(tuple, recommend_products(orders, products).collect()))
    assert len(found) == len(expected) and set(found) == expected
    # All places that a customer may need would be n * (n + 9) for n products.
    assert looked_at[0].count() < sum(len(bought) * (len(bought) + 9) for bought in held.values()) * 2 / 3


def test_published_reports_equal_the_single_reports(spark, odd, scratch_dir):
    for _ in range(2):
        counts = dict(map(tuple, warehouse.publish_sales_reports(spark, odd, scratch_dir).collect()))
        assert len(counts) == 9
        for name, count in counts.items():
            rows = spark_rows(spark.table(name))
            assert sorted(rows, key=repr) == sorted(spark_rows(getattr(jobs, name)(spark, odd)), key=repr)
            assert len(rows) == count
