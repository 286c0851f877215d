"""Positions of rows in an order over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def number_in_order(rows: DataFrame, group: str, by: list[str]) -> DataFrame:
    """Add ``position``, each row's place from 0 among the rows of its ``group`` in the
    order of ``by``, and ``total``, the number of rows of that group.

    The table is sorted by ranges, so a group of any size is shared out among tasks.
    Each task's rows are numbered where they are and moved up by those of the tasks
    before it; there is one row for each task and group in that sum.
    """
    numbered = materialize(
        rows.repartitionByRange(group, *by).sortWithinPartitions(group, *by)
        .withColumn("_at", F.monotonically_increasing_id()), "ordered",
    ).withColumn("_task", F.shiftright("_at", 33))
    tasks = numbered.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tasks.select(
        group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("total"))
    return numbered.join(shifts, [group, "_task"]) \
        .withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
