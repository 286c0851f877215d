"""Shard runs along the Hilbert curve."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tillroll.llm.shards import hilbert_index, shard_documents


def test_consecutive_cells_on_the_curve_are_neighbours(spark):
    for n, bits in ((2, 3), (3, 3), (3, 4)):
        cells = spark.createDataFrame(
            list(product(range(1 << bits), repeat=n)), [f"c{k}" for k in range(n)])
        index = hilbert_index([F.col(f"c{k}") for k in range(n)], bits)
        rows = sorted(cells.select(index.alias("at"), *cells.columns).collect())
        assert [row.at for row in rows] == list(range(1 << bits * n))
        for one, two in zip(rows, rows[1:], strict=False):
            assert sum(abs(a - b) for a, b in zip(one[1:], two[1:], strict=True)) == 1


def test_shards_differ_by_one_row_and_slots_have_no_gap(documents):
    rows = [(k, "the same text", "en", "hot") for k in range(70)]
    rows += [(100 + k, "x" * k * k, ["de", None, "fr"][k % 3], f"s{k % 5}") for k in range(31)]
    rows += [(700, None, None, None), (700, None, None, None), (500, "", "en", "web")]
    found = shard_documents(documents(rows).withColumn("curve", F.lit("clash")))
    assert "PythonUDF" not in found._jdf.queryExecution().toString()
    found = found.collect()
    assert Counter(row.doc_id for row in found) == Counter(row[0] for row in rows)
    counts = Counter(row.shard for row in found)
    assert set(counts) == set(range(8))
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(count))
    # A later shard holds later parts of the curve.
    ends = [(min(r.curve for r in found if r.shard == k), max(r.curve for r in found if r.shard == k))
            for k in range(8)]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:], strict=False))
    assert {row.size for row in found if row.doc_id == 700} == {1}


def test_fewer_rows_than_shards_and_none(documents):
    assert sorted(r.slot for r in shard_documents(documents([(1, "a"), (2, "b")])).collect()) == [0, 0]
    assert shard_documents(documents([])).count() == 0


def test_filters_skip_shards(documents):
    langs = ["de", "en", "es", "fr"]
    rows = [(k, "x" * (k * 37 % 900), langs[k % 4], f"s{k // 4 % 20:02}") for k in range(4000)]
    docs = documents(rows)
    shards = shard_documents(docs).join(docs.select("doc_id", "lang", "source"), "doc_id")
    ranges = shards.groupBy("shard").agg(*[
        F.struct(F.min(name), F.max(name)).alias(name) for name in ("lang", "source", "size")]).collect()

    def skipped(name, value):
        return sum(not row[name][0] <= value <= row[name][1] for row in ranges)

    assert min(skipped("lang", value) for value in langs) >= 4
    assert sum(skipped("source", f"s{k:02}") for k in range(20)) / 20 >= 3
