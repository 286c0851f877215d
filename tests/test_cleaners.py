"""Table cleaners on small hand-built rows, one change per row.

Every name, address, phone number, card number and piece of junk text here
is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tillroll import schemas as S
from tillroll.plans import cleaners as C

USER_OK = dict(first_name="Ann", last_name="Lee", date_of_birth="1990-01-02", company="Acme",
               email_address="a@x.example", address="1 Road", country="United Kingdom",
               country_code="GB", phone_number="020 7946 0123", join_date="2010-05-06",
               user_uuid="00000000-0000-4000-8000-000000000001")


def _users(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(USER_OK, user_uuid=f"00000000-0000-4000-8000-{i:012d}")
        row.update(change)
        rows.append(tuple([i] + [row[c] for c in S.USER_COLUMNS]))
    return spark.createDataFrame(rows, S.RAW_SCHEMAS[S.USERS])


def test_clean_users_rules(spark):
    changes = [
        {},                                                    # 0 kept
        {c: "NULL" for c in S.USER_COLUMNS},                   # 1 empty
        {"date_of_birth": "QX7Z0PLM2A"},                       # 2 incomplete (junk birth date)
        {"company": "NULL"},                                   # 3 incomplete
        {"join_date": "NULL"},                                 # 4 incomplete
        {"join_date": "not a date"},                           # 5 kept, join date null
        {"country_code": "GGB", "phone_number": "12345"},      # 6 kept as GB
        {"country_code": "DE", "phone_number": "12345"},       # 7 kept
        {"company": " NULL"},                                  # 8 near-sentinel is text
        {"date_of_birth": "2001-02-30"},                       # 9 impossible date
        {"phone_number": None},                                # 10 real null
    ]
    raw = _users(spark, changes)
    out = {r["index"]: r for r in C.clean_users(raw).collect()}
    assert sorted(out) == [0, 5, 6, 7, 8]
    assert out[0]["date_of_birth"] == dt.date(1990, 1, 2)
    assert out[0]["join_date"] == dt.date(2010, 5, 6)
    assert out[5]["join_date"] is None
    assert out[6]["country_code"] == "GB" and out[6]["phone_number"] == "12345"
    assert out[8]["company"] == " NULL"

    checked = {r["index"]: r for r in C.clean_users(raw, validate_phone=True).collect()}
    assert checked[6]["phone_number"] is None
    assert checked[7]["phone_number"] == "12345"
    assert checked[0]["phone_number"] == "020 7946 0123"

    reasons = {(r.row_id, r.reason) for r in C.rejected_rows(
        raw, _cards(spark, []), _stores(spark, []), _products(spark, []),
        _dates(spark, [])).collect()}
    assert reasons == {(1, "empty"), (2, "incomplete"), (3, "incomplete"), (4, "incomplete"),
                       (9, "incomplete"), (10, "incomplete")}


CARD_OK = dict(card_number="4000000000000002", expiry_date="09/27", card_provider="VISA",
               date_payment_confirmed="2020-01-02", card_number_expiry_date=None, unnamed_0=None)


def _cards(spark, rows):
    out = []
    for page, line, change in rows:
        row = dict(CARD_OK)
        row.update(change)
        out.append(tuple([page, line] + [row[c] for c in S.CARD_COLUMNS]))
    return spark.createDataFrame(out, S.RAW_SCHEMAS[S.CARDS])


def test_clean_cards_rules(spark):
    rows = [
        (2, 1, {}),                                                          # index 2
        (1, 2, {"card_number": None, "expiry_date": None,
                "card_number_expiry_date": "4000000000000002 09/27"}),       # index 1
        (1, 1, {"card_number": "??4000000000000000123"}),                    # index 0
        (2, 2, {"card_number": "QX7Z0PLM2A"}),                               # index 3 dropped
        (3, 1, {"card_provider": "NULL"}),                                   # index 4 dropped
        (3, 2, {"date_payment_confirmed": "junk"}),                          # index 5 kept
        (3, 3, {c: "NULL" for c in S.CARD_COLUMNS[:4]} |
         {"card_number_expiry_date": "NULL NULL"}),                          # index 6 empty
        (4, 1, {}),                                                          # index 7 repeat
    ]
    out = {r["index"]: r for r in C.clean_cards(_cards(spark, rows)).collect()}
    assert sorted(out) == [0, 1, 2, 5, 7]
    assert out[0]["card_number"] == "4000000000000000123"
    assert (out[1]["card_number"], out[1]["expiry_date"]) == ("4000000000000002", "09/27")
    assert out[5]["date_payment_confirmed"] is None
    assert out[2]["date_payment_confirmed"] == dt.date(2020, 1, 2)
    assert out[7]["card_number"] == out[2]["card_number"]


STORE_OK = dict(address="1 High St", longitude="-1.5", lat=None, locality="Leeds",
                store_code="LE-0000AAAA", staff_numbers="12", opening_date="2001-02-03",
                store_type="Corner", latitude="53.8", country_code="GB", continent="Europe")


def _stores(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(STORE_OK, store_code=f"LE-{i:08d}")
        row.update(change)
        rows.append(tuple([i] + [row[c] for c in S.STORE_COLUMNS]))
    return spark.createDataFrame(rows, S.RAW_SCHEMAS[S.STORES])


def test_clean_stores_rules(spark):
    changes = [
        {},                                                                      # 0
        {"address": "N/A", "longitude": "N/A", "latitude": "N/A", "locality": "N/A",
         "store_type": "Web Portal"},                                            # 1 web store
        {c: "NULL" for c in S.STORE_COLUMNS},                                    # 2 empty
        {"lat": "XK2P0QZ7LM"},                                                   # 3 junk marker
        {"staff_numbers": "3n9", "continent": "eeEurope"},                       # 4
        {"continent": "eeAmerica", "opening_date": "July 2001"},                 # 5
    ]
    raw = _stores(spark, changes)
    out = {r["index"]: r for r in C.clean_stores(raw).collect()}
    assert sorted(out) == [0, 1, 4, 5]
    assert out[0]["latitude"] == 53.8 and out[0]["longitude"] == -1.5
    assert out[1]["locality"] is None and out[1]["latitude"] is None
    assert out[4]["staff_numbers"] == 39 and out[4]["continent"] == "Europe"
    assert out[5]["continent"] == "America" and out[5]["opening_date"] is None
    assert C.clean_stores(raw).columns == S.DIM_STORES.columns
    reasons = {(r.row_id, r.reason) for r in C.rejected_rows(
        _users(spark, []), _cards(spark, []), raw, _products(spark, []),
        _dates(spark, [])).collect()}
    assert reasons == {(2, "empty"), (3, "junk_marker")}


def test_clean_stores_bad_staff_fails_unless_lenient(spark):
    raw = _stores(spark, [{}, {"staff_numbers": "abc"}])
    with pytest.raises((PySparkException, Py4JJavaError)):
        C.clean_stores(raw).collect()
    out = {r["index"]: r["staff_numbers"] for r in C.clean_stores(raw, lenient=True).collect()}
    assert out == {0: 12, 1: None}


PRODUCT_OK = dict(product_name="Tea", product_price="£9.99", weight="500g", category="food",
                  ean="1234567890123", date_added="2020-01-02",
                  uuid="00000000-0000-4000-8000-000000000000", availability="available",
                  product_code="a1-2345678B")


def _products(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(PRODUCT_OK, product_code=f"a1-{i:07d}B")
        row.update(change)
        rows.append(tuple([i] + [row[c] for c in S.PRODUCT_COLUMNS]))
    return spark.createDataFrame(rows, S.RAW_SCHEMAS[S.PRODUCTS])


def test_clean_products_rules(spark):
    changes = [
        {},                                          # 0 small
        {"weight": "5mg"},                           # 1 dropped
        {"category": None},                          # 2 dropped
        {"weight": "2 x 6 x 330ml", "availability": "removed"},   # 3 medium (3.96 kg)
        {c: None for c in S.PRODUCT_COLUMNS},        # 4 fully null
        {"date_added": "junk", "availability": "unknown", "weight": "45kg"},  # 5
    ]
    raw = _products(spark, changes)
    out = {r["index"]: r for r in C.clean_products(raw).collect()}
    assert sorted(out) == [0, 3, 5]
    assert str(out[0]["product_price"]) == "9.99"
    assert out[0]["weight"] == pytest.approx(0.5) and out[0]["weight_class"] == "small"
    assert out[3]["weight"] == pytest.approx(3.96) and out[3]["still_available"] is False
    assert out[3]["weight_class"] == "medium"
    assert out[5]["date_added"] is None and out[5]["still_available"] is None
    assert out[5]["weight_class"] == "freight"
    reasons = {(r.row_id, r.reason) for r in C.rejected_rows(
        _users(spark, []), _cards(spark, []), _stores(spark, []), raw,
        _dates(spark, [])).collect()}
    assert reasons == {(1, "incomplete"), (2, "incomplete"), (4, "incomplete")}


def test_clean_orders_keeps_every_row(spark):
    row = (1, 1, "d", None, None, "u", "4000", "ST-1", "P-1", None, 3)
    raw = spark.createDataFrame([row, row, (2, 2, None, "x", "y", None, None, None, None, 1.0, 2)],
                                S.RAW_SCHEMAS[S.ORDERS])
    out = C.clean_orders(raw)
    assert out.columns == S.FACT.columns
    assert out.schema["product_quantity"].dataType.simpleString() == "smallint"
    assert sorted(out.collect()) == sorted([
        (1, "d", "u", "4000", "ST-1", "P-1", 3), (1, "d", "u", "4000", "ST-1", "P-1", 3),
        (2, None, None, None, None, None, 2)])


def test_clean_orders_quantity_out_of_range_fails(spark):
    raw = spark.createDataFrame([(1, 1, "d", None, None, "u", "4", "S", "P", None, 40000)],
                                S.RAW_SCHEMAS[S.ORDERS])
    with pytest.raises((PySparkException, Py4JJavaError)):
        C.clean_orders(raw).collect()


def _dates(spark, ids):
    rows = [(i, "10:00:00", "1", "2001", "2", "Morning", d) for i, d in enumerate(ids)]
    return spark.createDataFrame(rows, S.RAW_SCHEMAS[S.DATES])


def test_clean_dates_keeps_36_character_ids(spark):
    ids = ["a" * 36, "NULL", None, "b" * 35, "c" * 37, "D" * 36]
    raw = _dates(spark, ids)
    assert sorted(r["index"] for r in C.clean_dates(raw).collect()) == [0, 5]
    reasons = {(r.row_id, r.reason) for r in C.rejected_rows(
        _users(spark, []), _cards(spark, []), _stores(spark, []), _products(spark, []),
        raw).collect()}
    assert reasons == {(1, "bad_id"), (2, "bad_id"), (3, "bad_id"), (4, "bad_id")}
