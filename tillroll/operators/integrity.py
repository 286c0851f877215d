"""Star-schema checks: declared lengths and identifier shapes, primary keys,
foreign keys.

Checks report problems as rows; they never drop or change data. Length and
shape checks are map-only; key checks aggregate by key first so that only one
row per distinct key value is shuffled into a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import TableSpec
from tillroll.session import materialize

# A canonical identifier: 8-4-4-4-12 lower-case hexadecimal digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

VIOLATION_COLUMNS = ("table_name", "row_id", "column_name", "rule")


def cell_violations(df: DataFrame, spec: TableSpec, id_col: str = "index") -> DataFrame:
    """One row per cell that is longer than its declared limit ('too_long') or
    is not a canonical identifier ('not_uuid'). Null cells break nothing."""
    checks = []
    for column, limit in spec.max_lengths.items():
        if column in df.columns:
            checks.append(F.when(F.length(column) > limit,
                                 F.struct(F.lit(column).alias("c"), F.lit("too_long").alias("r"))))
    for column in spec.uuid_columns:
        if column in df.columns:
            checks.append(F.when(~F.col(column).rlike(UUID_PATTERN),
                                 F.struct(F.lit(column).alias("c"), F.lit("not_uuid").alias("r"))))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_id bigint, column_name string, rule string")
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return (df.select(F.col(id_col).alias("row_id"), F.explode(found).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "row_id",
                    F.col("v.c").alias("column_name"), F.col("v.r").alias("rule")))


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row per key value that is null or held by more than one row."""
    return (df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count"))


def orphan_keys(fact: DataFrame, key: str, dimension: DataFrame,
                dimension_key: str | None = None) -> DataFrame:
    """Non-null fact key values with no dimension row, with their fact row counts.

    The fact is reduced to one row per key value (a partial aggregate, so a
    hot key costs nothing extra) before the anti-join.
    """
    per_value = (fact.where(F.col(key).isNotNull())
                 .groupBy(F.col(key).alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("order_lines")))
    keys = dimension.select(F.col(dimension_key or key).alias("key_value")) \
        .where(F.col("key_value").isNotNull())
    return (per_value.join(keys, on="key_value", how="left_anti")
            .select(F.lit(key).alias("key_column"), "key_value", "order_lines"))


def key_outcomes(df: DataFrame, key: str, id_col: str = "index") -> DataFrame:
    """The rows with an ``outcome``: 'no_key' without a key, 'superseded' where another row
    of the same key has a greater id, else 'loaded'.

    Only keys held by several rows are joined back. They are written first, which tells Spark
    how few they are, so that the table is not shuffled whole.
    """
    repeated = materialize(
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
        .agg(F.max(id_col).alias("_latest"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1).drop("_rows"), "repeated")
    outcome = (F.when(F.col(key).isNull(), "no_key")
               .when(F.col(id_col) < F.col("_latest"), "superseded").otherwise("loaded"))
    return (df.join(repeated, on=F.col(key) == F.col("_key"), how="left")
            .select(*df.columns, outcome.alias("outcome")))


def reference_outcomes(fact: DataFrame, dimensions: dict[str, DataFrame], id_col: str = "index") -> DataFrame:
    """The fact rows with an ``outcome``: 'orphan' where a key is not null and not in its
    dimension, else 'loaded'. ``dimensions`` maps key columns to tables that hold them.
    Rows of one id must be copies.

    Each key is looked up with nothing but the row's id beside it. The whole rows are joined
    once, with the ids of the orphans.
    """
    orphans = materialize(union_all(
        fact.select(F.col(id_col).alias("_orphan"), key).where(F.col(key).isNotNull())
        .join(dimension.select(key), key, "left_anti").select("_orphan")
        for key, dimension in dimensions.items()).distinct(), "orphans")
    outcome = F.when(F.col("_orphan").isNotNull(), "orphan").otherwise("loaded")
    return (fact.join(orphans, on=F.col(id_col) == F.col("_orphan"), how="left")
            .select(*fact.columns, outcome.alias("outcome")))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name} is missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def star_checks(tables: dict[str, DataFrame], specs: Sequence[TableSpec],
                foreign_keys: Sequence[tuple[str, TableSpec]], fact_name: str
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cell, primary-key and foreign-key findings for a set of star tables."""
    cells = union_all(cell_violations(tables[s.name], s) for s in specs)
    keys = union_all(key_violations(tables[s.name], s.name, s.key) for s in specs if s.key)
    orphans = union_all(orphan_keys(tables[fact_name], column, tables[dim.name], dim.key)
                        for column, dim in foreign_keys)
    return cells, keys, orphans
