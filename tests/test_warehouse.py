"""The star-schema build publishes typed tables and gives the same tables
when run again."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators import integrity
from tillroll.plans import warehouse
from tillroll.plans.star import Star


def test_build_twice_gives_identical_tables(spark, tiny, scratch_dir):
    first = {r.table_name: r.row_count for r in
             warehouse.build_warehouse(spark, tiny, scratch_dir).collect()}
    snapshot = {s.name: sorted(map(tuple, spark.table(s.name).collect()), key=repr)
                for s in S.STAR_TABLES}
    second = {r.table_name: r.row_count for r in
              warehouse.build_warehouse(spark, tiny, scratch_dir).collect()}
    assert first == second and set(first) == {s.name for s in S.STAR_TABLES}
    for spec in S.STAR_TABLES:
        table = spark.table(spec.name)
        assert table.schema.simpleString() == spec.schema.simpleString()
        assert sorted(map(tuple, table.collect()), key=repr) == snapshot[spec.name]
    for name in warehouse.FINDING_TABLES:
        spark.table(name).collect()


def test_landing_keeps_every_row(spark, tiny, scratch_dir):
    from tillroll.sources.raw import read_raw
    sources = {name: read_raw(spark, tiny, name) for name in S.RAW_TABLES}
    counts = {r.table_name: r.row_count for r in
              warehouse.land_raw(spark, sources, scratch_dir).collect()}
    assert counts == {warehouse.LANDED_TABLES[n]: sources[n].count() for n in S.RAW_TABLES}


def test_keyed_load_holds_its_keys(spark, odd, scratch_dir):
    def load():
        outcomes = warehouse.load_keyed_star(spark, Star(spark, odd), scratch_dir)
        return sorted(map(tuple, outcomes.groupBy("table_name", "outcome").count().collect()))

    counts = load()
    snapshot = {spec.name: spark.table(spec.name).count() for spec in S.STAR_TABLES}
    fact = spark.table(S.FACT.name)
    for key, spec in S.FOREIGN_KEYS:
        dimension = spark.table(spec.name)
        assert dimension.columns == spec.columns
        assert dimension.where(f"{key} is null").isEmpty()
        assert dimension.select(key).distinct().count() == dimension.count()
        assert fact.where(f"{key} is not null").join(dimension, key, "left_anti").isEmpty()
    for name, outcome, count in counts:
        where = name if outcome == "loaded" else f"{name}_set_aside"
        rows = spark.table(where)
        assert count == (rows if outcome == "loaded" else rows.where(f"outcome = '{outcome}'")).count()
    assert load() == counts
    assert {spec.name: spark.table(spec.name).count() for spec in S.STAR_TABLES} == snapshot


def test_whole_order_lines_are_joined_once(spark):
    keys = ["a", "b", "c"]
    fact = spark.createDataFrame([(1, "x", "x", "x"), (2, "x", "y", None), (3, "y", "y", "y"), (3, "y", "y", "y"), (4, None, None, None)],
                                 "index long, a string, b string, c string")
    held = {key: spark.createDataFrame([("x",), ("z",), (None,)], f"{key} string") for key in keys}
    judged = integrity.reference_outcomes(fact, held)
    assert sorted((row["index"], row.outcome) for row in judged.collect()) == [
        (1, "loaded"), (2, "orphan"), (3, "orphan"), (3, "orphan"), (4, "loaded")]
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_tables_without_loaded_rows_are_published_empty(spark, tiny, scratch_dir):
    star = Star(spark, tiny)
    star.stores = star.stores.limit(0)
    star.products = star.products.withColumn("product_code", F.lit(None).cast("string"))
    outcomes = warehouse.load_keyed_star(spark, star, scratch_dir)
    assert outcomes.where("table_name = 'dim_products' and outcome != 'no_key'").isEmpty()
    for spec in (S.DIM_STORES, S.DIM_PRODUCTS):
        assert spark.table(spec.name).isEmpty() and spark.table(spec.name).columns == spec.columns
    assert spark.table("dim_products_set_aside").count() == star.products.count()
