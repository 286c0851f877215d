"""Streams over small batches of files, stopped and restarted in between."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest

from tillroll import schemas as S
from tillroll.schemas import RAW_SCHEMAS
from tillroll.sources.raw import read_raw
from tillroll.streaming import loads


def _orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["orders_table"])


def _line(i, store, product, qty, date="d1"):
    return (i, i, date, None, None, f"u{i}", "4000", store, product, None, qty)


def test_fact_stream_restarts_without_loss_or_repeats(spark, scratch_dir):
    incoming, fact, progress = (f"{scratch_dir}/{n}" for n in ("in", "fact", "progress"))
    wave1 = [_line(i, "S1", "P1", 1) for i in range(5)] + [_line(2, "S1", "P1", 1)]
    wave2 = [_line(i, "S2", None, 2) for i in range(5, 9)]
    _orders(spark, wave1).repartition(3).write.mode("append").parquet(incoming)
    loads.load_fact_stream(spark, incoming, fact, progress, files_per_batch=1)
    _orders(spark, wave2).repartition(2).write.mode("append").parquet(incoming)
    out = loads.load_fact_stream(spark, incoming, fact, progress, files_per_batch=1)
    assert sorted(r["index"] for r in out.collect()) == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    # A third run with nothing new adds nothing.
    again = loads.load_fact_stream(spark, incoming, fact, progress)
    assert again.count() == 10


def test_running_totals_count_each_line_once(spark, scratch_dir):
    stores = spark.createDataFrame([("S1", "Corner"), ("S2", "Web Portal")],
                                   "store_code string, store_type string")
    products = spark.createDataFrame([("P1", Decimal("2.50"))],
                                     "product_code string, product_price decimal(12,2)")
    incoming, totals, progress = (f"{scratch_dir}/{n}" for n in ("in", "totals", "progress"))
    name = f"totals_{uuid.uuid4().hex}"
    _orders(spark, [_line(0, "S1", "P1", 2), _line(1, "S2", "P1", 1)]) \
        .write.mode("append").parquet(incoming)
    loads.revenue_by_store_type_stream(spark, incoming, stores, products, name, totals, progress)
    _orders(spark, [_line(2, "S1", "P1", 4), _line(3, "S9", "P1", 4)]) \
        .write.mode("append").parquet(incoming)
    out = loads.revenue_by_store_type_stream(spark, incoming, stores, products, name, totals, progress)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Corner", Decimal("15.00"), 2), ("Web Portal", Decimal("2.50"), 1)]


def test_totals_survive_a_write_that_breaks_off(spark, scratch_dir, monkeypatch):
    dates = spark.createDataFrame([("d1", "2020", "1"), ("d2", "2020", "2")],
                                  "date_uuid string, year string, month string")
    products = spark.createDataFrame([("P1", Decimal("2.50"))],
                                     "product_code string, product_price decimal(12,2)")
    incoming, totals, progress = (f"{scratch_dir}/{n}" for n in ("in", "totals", "progress"))
    name = f"totals_{uuid.uuid4().hex}"

    def run():
        return sorted(map(tuple, loads.monthly_revenue_stream(
            spark, incoming, dates, products, name, totals, progress).collect()))

    _orders(spark, [_line(0, "S1", "P1", 2)]).write.mode("append").parquet(incoming)
    first = [("2020", "1", Decimal("5.00"), 1)]
    assert run() == first
    _orders(spark, [_line(1, "S1", "P1", 4, "d2"), _line(2, "S1", "P1", 1), _line(3, "S1", "P1", 1, "d9")]) \
        .write.mode("append").parquet(incoming)

    def broken(df, table, base_dir):
        df.limit(1).write.parquet(f"{base_dir}/{table}/part-way")
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "replace_table", broken)
        with pytest.raises(Exception, match="disk is gone"):
            run()
    assert sorted(map(tuple, spark.table(name).collect())) == first
    assert run() == [("2020", "1", Decimal("7.50"), 2), ("2020", "2", Decimal("10.00"), 1)]


def test_date_stream_drops_bad_ids(spark, scratch_dir):
    incoming, target, progress = (f"{scratch_dir}/{n}" for n in ("in", "dates", "progress"))
    good = "0" * 36
    rows = [(0, "10:00:00", "1", "2020", "2", "Morning", good), (1, None, None, None, None, None, "AB12"),
            (2, "11:00:00", "1", "2020", "2", "Morning", None), (0, "10:00:00", "1", "2020", "2", "Morning", good)]
    schema = RAW_SCHEMAS["date_details"]
    names = ["index", "timestamp", "month", "year", "day", "time_period", "date_uuid"]
    spark.createDataFrame([tuple(dict(zip(names, row, strict=True))[f] for f in schema.names) for row in rows],
                          schema).write.parquet(incoming)
    found = loads.load_dates_stream(spark, incoming, target, progress)
    assert [row["date_uuid"] for row in found.collect()] == [good, good]


def test_lines_delivered_twice_count_once_across_restarts(spark, tiny, scratch_dir):
    raw = read_raw(spark, tiny, S.ORDERS)
    first, again = raw.where("index % 3 != 0"), raw.where("index % 2 = 0")
    for wave in (first.unionByName(first.limit(50)), again, raw):
        wave.write.mode("append").parquet(f"{scratch_dir}/in")
        found = loads.load_distinct_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/fact", f"{scratch_dir}/progress")
    assert found.count() == found.select("index").distinct().count() == raw.select("index").distinct().count()


def test_lines_and_sale_times_meet_across_restarts(spark, tiny, scratch_dir):
    orders, dates = read_raw(spark, tiny, S.ORDERS), read_raw(spark, tiny, S.DATES)
    for wave in (0, 1):
        orders.where(f"index % 2 = {wave}").write.mode("append").parquet(f"{scratch_dir}/orders")
        dates.where(f"index % 2 = {1 - wave}").write.mode("append").parquet(f"{scratch_dir}/dates")
        found = loads.load_dated_lines_stream(spark, f"{scratch_dir}/orders", f"{scratch_dir}/dates",
                                              f"{scratch_dir}/lines", f"{scratch_dir}/progress")
    expected = orders.join(dates.where("length(date_uuid) = 36"), "date_uuid").select(orders["index"])
    assert found.select("index").exceptAll(expected).count() == 0
    assert expected.exceptAll(found.select("index")).count() == 0
