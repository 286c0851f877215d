"""Helpers that compare a Spark result with a DuckDB statement's result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tillroll.schemas import RAW_TABLES


def normalize(value):
    """A comparable form of one cell: floats to 9 significant digits,
    decimals and times to text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = [tuple(normalize(v) for v in row) for row in cur.fetchall()]
    con.close()
    return columns, rows


def differences(df, folder: str, sql: str, ordered: bool = False) -> str | None:
    """None when the Spark frame and the statement agree, else a description."""
    got_cols = df.columns
    want_cols, want = duckdb_rows(folder, sql)
    if got_cols != want_cols:
        return f"columns differ: {got_cols} != {want_cols}"
    got = spark_rows(df)
    if ordered:
        if got != want:
            return f"order or rows differ: first got {got[:3]} want {want[:3]}"
        return None
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
    return None
