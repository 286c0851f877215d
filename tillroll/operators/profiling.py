"""Data profiling of raw tables: placeholder text, distinct values, repeats."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder text the sources use for a missing value.
SENTINELS: tuple[str, ...] = ("NULL", "NULL NULL", "N/A")

# Empty, or nothing but white space.
_BLANK = r"^\s*$"


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str],
                 sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """One row per column: rows, null cells, sentinel cells and blank cells.

    The whole table is profiled in one aggregation pass; partial aggregates
    mean only one small row per task is shuffled. The per-column counters are
    then turned into rows with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"_n{i}"),
            F.count_if(col.isin(*sentinels)).alias(f"_s{i}"),
            F.count_if(col.rlike(_BLANK)).alias(f"_b{i}"),
        ]
    totals = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', _n{i}, _s{i}, _b{i}" for i, c in enumerate(columns))
    stacked = totals.selectExpr(
        "_rows",
        f"stack({len(columns)}, {pieces}) as (column_name, null_cells, sentinel_cells, blank_cells)",
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("column_name").cast("string"),
        F.col("_rows").alias("row_count"),
        F.col("null_cells").cast("long"),
        F.col("sentinel_cells").cast("long"),
        F.col("blank_cells").cast("long"),
    )


def distinct_values(df: DataFrame, table_name: str, columns: Sequence[str],
                    reader: Callable[[Column], Column], value_name: str,
                    read_name: str) -> DataFrame:
    """One row per column and distinct non-null value, with its cell count and
    ``reader`` applied to it. The value is read once per distinct text, not
    once per cell."""
    parts = []
    for c in columns:
        counted = (df.where(F.col(c).isNotNull())
                   .groupBy(F.col(c).alias(value_name))
                   .agg(F.count(F.lit(1)).alias("cells")))
        parts.append(counted.select(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            value_name, "cells", reader(F.col(value_name)).alias(read_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows(df: DataFrame, id_col: str = "index") -> DataFrame:
    """One row per distinct row that occurs more than once: its id and copies.

    Rows are equal when every column is equal, nulls counting as equal.

    A first pass shuffles only an 8-byte hash of each row and keeps the
    hashes seen more than once. Rows with such a hash are then grouped by
    their full values, which makes the answer exact. The candidate hashes
    are few when repeats are rare; adaptive execution broadcasts them when
    their measured size allows and shuffle-joins them otherwise.
    """
    # Grouping treats 0.0 and -0.0 as equal; hash them alike too.
    parts = [F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name))
             if f.dataType.typeName() in ("double", "float") else F.col(f.name)
             for f in df.schema.fields]
    hashed = df.withColumn("_row_hash", F.xxhash64(*parts))
    candidates = (hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("_row_hash"))
    repeated = hashed.join(candidates, on="_row_hash", how="left_semi").drop("_row_hash")
    return (repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.col(id_col), "copies"))
