"""Column expressions on hand-traced values (phone numbers and junk text are
made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    calendar_date, format_duration, is_uk_phone, parse_date, sale_timestamp,
    strip_ascii_letters, to_flag, weight_class, weight_to_kg,
)


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


WEIGHTS = [
    ("1.6kg", 1.6), ("1 kg", 1.0), ("500g", 0.5), ("250ml", 0.25), ("16oz", 0.4536),
    ("77g .", 0.077), ("12 x 100g", 1.2), ("2 x 1.5kg", 3.0), ("2 x 3 x 50ml", 0.3),
    ("2x100g", None), ("5mg", None), ("1dg", None), ("1l", None), ("1KG", None),
    ("100", None), ("kg", None), ("", None), (None, None), ("1.5 kg ", None),
    ("1e3g", None), ("inf g", None), ("-2 x 3g", -0.006), ("+.5kg", 0.5),
]


@pytest.mark.parametrize("text,kg", WEIGHTS)
def test_weight_to_kg(spark, text, kg):
    (got,) = _eval(spark, [text], weight_to_kg)
    if kg is None:
        assert got is None
    else:
        assert got == pytest.approx(kg, rel=1e-12)


def test_weight_class_bands(spark):
    got = _eval(spark, [0.2, 1.0, 9.99, 10.0, 39.9, 40.0, 500.0, None], weight_class,
                "v double")
    assert got == ["small", "medium", "medium", "large", "large", "freight", "freight", None]


def test_weight_class_needs_matching_labels():
    with pytest.raises(ValueError):
        weight_class("w", edges=(1.0,), labels=("a",))


FEB_3 = dt.date(2001, 2, 3)
DATES = [
    ("2001-02-03", FEB_3), ("2001/02/03", FEB_3), ("2001 February 03", FEB_3),
    ("february 2001 03", FEB_3), ("3 Feb 2001", FEB_3), ("February 3, 2001", FEB_3),
    ("02/03/2001", FEB_3), ("20010203", FEB_3), ("2001-02-03 04:05:06", FEB_3),
    ("2001-02-03T04:05:06", FEB_3), (" 2001-2-3 ", FEB_3), ("FEB 3, 2001", FEB_3),
    ("13/02/2001", dt.date(2001, 2, 13)),
    ("2001-02-30", None), ("QX7Z0PLM2A", None), ("", None), (None, None),
    ("March 2001", None), ("2001", None), ("201-02-03", None), ("12001-02-03", None),
    ("NULL", None),
]


@pytest.mark.parametrize("text,date", DATES)
def test_parse_date(spark, text, date):
    assert _eval(spark, [text], parse_date) == [date]


PHONES = [
    ("020 7946 0123", True), ("+44(0)1632 960123", True), ("(0161) 496 0123", True),
    ("01632 960123 x123", True), ("00 44 0663 469767", True), ("0161-496-0123", True),
    ("12345", False), ("NULL", False), ("020 7946 0123\n", False), (None, None),
]


@pytest.mark.parametrize("phone,ok", PHONES)
def test_uk_phone_pattern(spark, phone, ok):
    assert _eval(spark, [phone], is_uk_phone) == [ok]


def test_strip_letters_and_flags(spark):
    assert _eval(spark, ["3n9", "abc", None, "12"], strip_ascii_letters) == ["39", "", None, "12"]
    assert _eval(spark, ["available", "removed", "Available", " removed", None], to_flag) == \
        [True, False, None, None, None]


def test_sale_timestamp_and_calendar_date(spark):
    df = spark.createDataFrame(
        [("2001", "2", "3", "04:05:06"), ("2001", "2", "30", "04:05:06"),
         ("2001", None, "3", "04:05:06"), ("2001", "12", "31", "23:59:59")],
        "y string, m string, d string, t string")
    got = df.select(sale_timestamp("y", "m", "d", "t").alias("ts"),
                    calendar_date("y", "m", "d").alias("day")).collect()
    assert [r.ts for r in got] == [dt.datetime(2001, 2, 3, 4, 5, 6), None, None,
                                   dt.datetime(2001, 12, 31, 23, 59, 59)]
    assert [r.day for r in got] == [FEB_3, None, None, dt.date(2001, 12, 31)]


def test_calendar_date_rejects_partial_text(spark):
    df = spark.createDataFrame([("2010", "7", None), ("2010", "7", "1 junk")],
                               "y string, m string, d string")
    assert [r[0] for r in df.select(calendar_date("y", "m", "d")).collect()] == [None, None]


def test_format_duration(spark):
    cases = [
        (5_400_500_000, '"hours": 1, "minutes": 30 , "seconds": 0 , "milliseconds": 500'),
        (3_600_000_000, '"hours": 1, "minutes": 0 , "seconds": 0 , "milliseconds": 0'),
        (90_061_050_999, '"hours": 25, "minutes": 1 , "seconds": 1 , "milliseconds": 50'),
        (None, None),
    ]
    got = _eval(spark, [c[0] for c in cases], format_duration, "v long")
    assert got == [c[1] for c in cases]
