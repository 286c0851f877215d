"""Positional ids and previous-row lookups against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from tillroll.operators.ordering import position_index, previous_in_time


def test_position_index_matches_sorted_positions(spark):
    rng = random.Random(7)
    pairs = {(rng.randint(1, 30), rng.randint(1, 60)) for _ in range(800)}
    rows = [(p, l, f"{p}-{l}") for p, l in pairs]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "page int, line int, tag string").repartition(7)
    want = {f"{p}-{l}": i for i, (p, l) in enumerate(sorted(pairs))}
    for block in (4096, 4, 1):
        got = {r.tag: r["index"] for r in
               position_index(df, "page", ["line"], groups_per_block=block).collect()}
        assert got == want


@pytest.mark.parametrize("unit,fine", [(3600, 1), (86_400, 60), (31_536_000, 3600), (60, 1)])
def test_previous_in_time_matches_global_lag(spark, unit, fine):
    rng = random.Random(11)
    base = dt.datetime(1999, 12, 31, 20, 0, 0)
    rows = []
    for i in range(600):
        # Some exact repeats of a time, some far apart, some across a new year.
        offset = rng.choice([rng.randint(0, 40) * 60, rng.randint(0, 10**7), 0])
        rows.append((i, base + dt.timedelta(seconds=offset)))
    df = spark.createDataFrame(rows, "idx long, t timestamp_ntz").repartition(5)
    got = {r.idx: r.previous_time for r in
           previous_in_time(df, "t", "idx", bucket_seconds=unit, fine_seconds=fine).collect()}
    pdf = pd.DataFrame(rows, columns=["idx", "t"]).sort_values(["t", "idx"])
    pdf["prev"] = pdf["t"].shift(1)
    want = {int(i): (None if pd.isna(p) else p.to_pydatetime()) for i, p in zip(pdf.idx, pdf.prev)}
    assert got == want


def test_repeated_rows_match_full_grouping(spark):
    from tillroll.operators.profiling import repeated_rows
    rows = [(1, "a", 0.0), (1, "a", -0.0), (2, None, None), (2, None, None), (2, None, None),
            (3, "b", float("nan")), (3, "b", float("nan")), (4, "c", 1.0), (4, "c", 2.0)]
    df = spark.createDataFrame(rows, "index long, s string, x double").repartition(3)
    assert sorted(tuple(r) for r in repeated_rows(df).collect()) == [(1, 2), (2, 3), (3, 2)]
