"""Readers and the table sink on small files the tests write themselves; card
numbers, stores and products in them are made up."""

from __future__ import annotations

import io
import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tillroll.schemas import RAW_SCHEMAS, STORES
from tillroll.sources.files import read_column_json, read_csv_table
from tillroll.sources.paged import fixed_width_text_pages, read_paged_tables
from tillroll.sources.rest import FetchError, http_fetch, read_rest_records
from tillroll.sources.tables import jdbc_ddl, replace_table


def test_fixed_width_pages_keep_inner_spaces_and_blank_cells():
    doc = ("card_number        expiry_date  card_provider\n"
           "4000000000000002   09/27        VISA 16 digit\n"
           "30000000000004                  Diners Club\n"
           "\f"
           "card_number_expiry_date  card_provider\n"
           "4000000000000010 01/30   Maestro\n").encode()
    pages = list(fixed_width_text_pages(doc))
    assert pages[0] == [
        {"card_number": "4000000000000002", "expiry_date": "09/27",
         "card_provider": "VISA 16 digit"},
        {"card_number": "30000000000004", "expiry_date": None, "card_provider": "Diners Club"}]
    assert pages[1] == [{"card_number_expiry_date": "4000000000000010 01/30",
                         "card_provider": "Maestro"}]


def test_paged_tables_stack_by_name_across_documents(spark, scratch_dir):
    # Two made-up documents; page numbers run on from the first to the second.
    first = ("card_number  card_provider\n"
             "111          VISA\n"
             "222          Amex\n\f"
             "card_provider  card_number\n"
             "Maestro        333\n")
    second = ("card_number_expiry_date  unnamed_0\n"
              "444 01/30                x\n")
    os.makedirs(f"{scratch_dir}/docs")
    with open(f"{scratch_dir}/docs/a.txt", "w") as fh:
        fh.write(first)
    with open(f"{scratch_dir}/docs/b.txt", "w") as fh:
        fh.write(second)
    cols = ["card_number", "card_provider", "card_number_expiry_date", "unnamed_0"]
    got = [tuple(r) for r in read_paged_tables(spark, f"{scratch_dir}/docs", cols)
           .orderBy("index").collect()]
    assert got == [
        (0, 1, 1, "111", "VISA", None, None),
        (1, 1, 2, "222", "Amex", None, None),
        (2, 2, 1, "333", "Maestro", None, None),
        (3, 3, 1, None, None, "444 01/30", "x"),
    ]


def test_column_json_documents_and_record_lists(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/json")
    column_doc = {"timestamp": {"0": "10:00:00", "1": None, "7": "11:00:00"},
                  "year": {"0": "2001", "1": "2002"}}
    with open(f"{scratch_dir}/json/a.json", "w") as fh:
        json.dump(column_doc, fh)
    # Same row id 0 in a second document: rows of different documents stay apart.
    with open(f"{scratch_dir}/json/b.json", "w") as fh:
        json.dump([{"index": 0, "timestamp": "12:00:00", "year": "2003"}], fh)
    got = sorted(tuple(r) for r in read_column_json(
        spark, f"{scratch_dir}/json", ["timestamp", "year"]).collect())
    assert got == [(0, "10:00:00", "2001"), (0, "12:00:00", "2003"), (1, None, "2002"),
                   (7, "11:00:00", None)]


def test_csv_reader_nulls_tokens_and_keeps_other_text(spark, scratch_dir):
    path = f"{scratch_dir}/p.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(',product_name,product_price,weight,category,ean,date_added,uuid,'
                 'availability,product_code\n'
                 '0,"Crème, brûlée",£1.50, 1kg ,N/A,,NULL,nan,available,a1\n'
                 '1,"two\nlines",£2.00,2g,food,123,2001-01-01,u,removed,b2\n')
    got = read_csv_table(spark, path, RAW_SCHEMAS["products"]).orderBy("unnamed_0").collect()
    assert tuple(got[0]) == (0, "Crème, brûlée", "£1.50", " 1kg ", None, None, None, None,
                             "available", "a1")
    assert got[1]["product_name"] == "two\nlines"


def _fake_service(records):
    calls = []

    def fetch(url, headers):
        calls.append((url, dict(headers)))
        if url.endswith("/count"):
            return json.dumps({"number_stores": len(records)}).encode()
        return json.dumps(records[int(url.rsplit("/", 1)[1])]).encode()
    return fetch, calls


def test_rest_reader_fetches_each_record_once_with_header(spark):
    records = [{"index": i, "address": f"{i} Road", "lat": None, "store_code": f"S{i}"}
               for i in range(5)]
    fetch, _ = _fake_service(records)
    # Made-up key for the test.
    df = read_rest_records(spark, "svc/count", "svc/store/{i}", RAW_SCHEMAS[STORES],
                           headers={"x-api-key": "made-up"}, fetch=fetch, max_tasks=2)
    got = sorted((r["index"], r["address"], r["store_code"], r["locality"]) for r in df.collect())
    assert got == [(i, f"{i} Road", f"S{i}", None) for i in range(5)]
    assert "x-api-key" not in df.columns


def test_rest_reader_with_no_records_gives_typed_empty_table(spark):
    fetch, _ = _fake_service([])
    df = read_rest_records(spark, "svc/count", "svc/store/{i}", RAW_SCHEMAS[STORES], fetch=fetch)
    assert df.count() == 0 and df.schema == RAW_SCHEMAS[STORES]


def test_rest_reader_fails_on_a_request_that_keeps_failing(spark):
    def fetch(url, headers):
        if url.endswith("/count"):
            return b'{"number_stores": 2}'
        raise FetchError(f"{url} failed after 4 attempts")
    with pytest.raises((PySparkException, Py4JJavaError, FetchError)):
        read_rest_records(spark, "svc/count", "svc/store/{i}", RAW_SCHEMAS[STORES],
                          fetch=fetch).collect()


def test_replace_table_twice_keeps_one_copy_and_types(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2), (1, 2), (3, None)], "a bigint, b smallint")
    replace_table(df, "replace_probe", scratch_dir)
    back = replace_table(df, "replace_probe", scratch_dir)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.schema == df.schema
    assert sorted(spark.table("replace_probe").collect(), key=str) == sorted(df.collect(), key=str)


def test_jdbc_schema_declares_every_column():
    assert jdbc_ddl(RAW_SCHEMAS["orders_table"]).startswith("`index` BIGINT, `level_0` BIGINT")


def test_pages_keep_blank_lines(spark):
    page = b"card_number  provider\n\n111          VISA\n\n\f\n\n\f"
    pages = list(fixed_width_text_pages(page))
    blank = {"card_number": None, "provider": None}
    assert pages == [[blank, {"card_number": "111", "provider": "VISA"}, blank], [{}], []]
    with pytest.raises(ValueError, match="blank header"):
        list(fixed_width_text_pages(b"\nlost text\n"))


@pytest.mark.parametrize("text", ['{"timestamp": {"0": "10:00', "<html>", " \n"])
def test_broken_json_documents_fail(spark, scratch_dir, text):
    for name, content in (("a", '\n [{"index": 1, "timestamp": "x"}]'), ("b", text)):
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/doc.json", "w") as fh:
            fh.write(content)
    rows = read_column_json(spark, f"{scratch_dir}/a", ["timestamp"]).collect()
    assert [tuple(row) for row in rows] == [(1, "x")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_column_json(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b"], ["timestamp"]).collect()


def test_rest_reader_sends_the_header_and_refuses_other_answers(spark, scratch_dir):
    asked = f"{scratch_dir}/asked"

    def fetch(url, headers):
        if url == "count":
            return b'{"number_stores": 3}'
        with open(asked, "a") as fh:
            fh.write(f"{url} {headers['x-api-key']}\n")
        return b'{"index": 1}'

    schema = RAW_SCHEMAS[STORES]
    # Made-up key for the test.
    read_rest_records(spark, "count", "s/{i}", schema, {"x-api-key": "made-up"}, fetch=fetch).collect()
    with open(asked) as fh:
        assert sorted(fh) == ["s/0 made-up\n", "s/1 made-up\n", "s/2 made-up\n"]

    def page(url, headers):
        return b'{"number_stores": 1}' if url == "count" else b"<html>Log in</html>"

    with pytest.raises((PySparkException, Py4JJavaError)):
        read_rest_records(spark, "count", "s/{i}", schema, fetch=page).collect()


def test_http_fetch_retries_and_hides_headers(monkeypatch):
    calls = []

    class Answer(io.BytesIO):
        status = 200

        def getcode(self):
            return self.status

    def urlopen(request, timeout):
        calls.append(request.get_header("X-api-key"))
        if len(calls) < 3:
            raise OSError("reset")
        return Answer(b"body")

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    assert http_fetch("http://x", {"x-api-key": "made-up"}, backoff=0) == b"body"
    assert calls == ["made-up"] * 3
    monkeypatch.setattr(Answer, "status", 500)
    with pytest.raises(FetchError) as error:
        http_fetch("http://x", {"x-api-key": "made-up"}, retries=1, backoff=0)
    assert len(calls) == 5 and "made-up" not in str(error.value)


def test_a_table_stays_readable_while_it_is_replaced(spark, scratch_dir, monkeypatch):
    replace_table(spark.range(3), "steady_probe", scratch_dir)
    seen, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: (
        seen.append(text), sql(self, text, *args, **kw), seen.append(spark.table("steady_probe").count()))[1])
    replace_table(spark.range(5), "steady_probe", scratch_dir)
    assert seen[0].startswith("ALTER TABLE") and len(seen) == 2
    monkeypatch.undo()
    assert spark.table("steady_probe").count() == 5
    changed = replace_table(spark.range(2).withColumnRenamed("id", "other"), "steady_probe", scratch_dir)
    assert changed.columns == ["other"] and changed.count() == 2
    kept = [x.name for x in spark.catalog.listTables() if x.name.startswith("steady_probe_before_")]
    assert [spark.table(name).count() for name in kept] == [5]
