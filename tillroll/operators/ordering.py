"""Positional row ids and previous-row lookups without a single-partition sort.

A global ``row_number()`` or ``lag()`` with no ``partitionBy`` moves every row
into one task. Both operators here split the work instead: rows are windowed
inside small groups in parallel, and the hand-over between groups is worked
out on tables with one row per group, in two levels so that even those
tables are never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import micros_between

# Pages per block when running page offsets are summed in two levels.
PAGES_PER_BLOCK = 4096


def position_index(df: DataFrame, group_col: str, order_cols: Sequence[str],
                   name: str = "index", groups_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Add ``name``: each row's zero-based position in (group, order) order.

    ``group_col`` is a whole-number grouping (a page number) and
    ``order_cols`` order rows inside a group (the line on the page); together
    they must identify a row, or rows sharing them must be full copies.

    Rows are numbered within their group by a window partitioned by group. A
    group's offset is the number of rows in all earlier groups: groups are
    gathered into blocks of ``groups_per_block``, offsets of blocks come from a
    running total over one row per block, and offsets inside a block from a
    running total partitioned by block.
    """
    within = Window.partitionBy(group_col).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = df.withColumn("_pos_in_group", F.row_number().over(within) - F.lit(1))

    block = F.floor(F.col(group_col) / F.lit(groups_per_block))
    sizes = (df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_block", block))
    block_sizes = sizes.groupBy("_block").agg(F.sum("_rows").alias("_block_rows"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = block_sizes.select(
        "_block", F.coalesce(F.sum("_block_rows").over(earlier_blocks), F.lit(0))
        .alias("_block_start"))
    earlier_in_block = Window.partitionBy("_block").orderBy(F.col(group_col).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.select(group_col, "_block",
                            F.coalesce(F.sum("_rows").over(earlier_in_block), F.lit(0))
                            .alias("_in_block"))
               .join(block_start, on="_block", how="inner")
               .select(group_col, (F.col("_block_start") + F.col("_in_block")).alias("_start")))

    joined = numbered.join(offsets, on=group_col, how="inner")
    return joined.withColumn(name, (F.col("_start") + F.col("_pos_in_group")).cast("long")) \
        .drop("_start", "_pos_in_group")


def previous_in_time(df: DataFrame, time_col: str, tie_col: str,
                     bucket_seconds: int = 3600, fine_seconds: int = 1,
                     previous_col: str = "previous_time") -> DataFrame:
    """Add ``previous_col``: the time of the row before each row in
    (``time_col``, ``tie_col``) order over the whole table; null for the first.

    ``time_col`` has no time zone; buckets count whole seconds from a fixed time, so
    the session's zone changes nothing. Rows with a null time are expected to be
    filtered out beforehand.

    Three levels, each a window partitioned by a coarser one:

    * rows are windowed by bucket of ``fine_seconds`` (a second): ``lag`` gives the
      previous time inside the bucket, so even a burst of sales in one hour
      is spread over many tasks;
    * the first row of a fine bucket takes the latest time of the nearest
      earlier fine bucket in the same bucket of ``bucket_seconds`` (an hour), from a
      window over one row per fine bucket, partitioned by hour;
    * the first fine bucket of an hour takes the latest time of the nearest
      earlier non-empty hour, from a lag over one row per hour -- a table
      bounded by the time span, not by the number of rows.
    """
    t = F.col(time_col)
    seconds = micros_between(t, F.lit("1970-01-01").cast("timestamp_ntz")) / 1_000_000
    rows = df.withColumn("_fine", F.floor(seconds / fine_seconds))
    inside = Window.partitionBy("_fine").orderBy(t, F.col(tie_col))
    lagged = rows.withColumn("_prev_inside", F.lag(time_col).over(inside))

    fine = (rows.groupBy("_fine").agg(F.max(time_col).alias("_fine_last"))
            .withColumn("_coarse", F.floor(F.col("_fine") * fine_seconds / bucket_seconds)))
    in_coarse = Window.partitionBy("_coarse").orderBy("_fine")
    fine = fine.withColumn("_prev_fine_last", F.lag("_fine_last").over(in_coarse))

    coarse = fine.groupBy("_coarse").agg(F.max("_fine_last").alias("_coarse_last"))
    coarse = coarse.select("_coarse", F.lag("_coarse_last").over(Window.orderBy("_coarse"))
                           .alias("_prev_coarse_last"))
    fine_prev = fine.join(coarse, on="_coarse", how="inner").select(
        "_fine", F.coalesce(F.col("_prev_fine_last"), F.col("_prev_coarse_last"))
        .alias("_prev_bucket_last"))

    joined = lagged.join(fine_prev, on="_fine", how="inner")
    return joined.withColumn(
        previous_col, F.coalesce(F.col("_prev_inside"), F.col("_prev_bucket_last"))
    ).drop("_fine", "_prev_inside", "_prev_bucket_last")


def latest_before(df: DataFrame, order_col: str, value_col: str, name: str,
                  rows_per_block: int = 100_000) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows with a smaller ``order_col``
    (whole numbers, not null); null where there is none.

    Rows are windowed inside blocks of ``order_col``; what earlier blocks reach comes
    from a running maximum over one row per block.
    """
    rows = df.withColumn("_block", F.floor(F.col(order_col) / rows_per_block))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (rows.groupBy("_block").agg(F.max(value_col).alias("_last"))
               .select("_block", F.max("_last").over(earlier_blocks).alias("_before")))
    inside = Window.partitionBy("_block").orderBy(order_col) \
        .rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.max(value_col).over(inside))
            .join(reached, on="_block", how="inner")
            .withColumn(name, F.greatest("_inside", "_before"))
            .drop("_block", "_inside", "_before"))
