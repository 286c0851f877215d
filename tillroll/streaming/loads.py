"""Incremental loads and running totals with Structured Streaming.

Raw batches arrive as files in a folder. Each stream cleans every micro-batch
with the same cleaner as the batch load, and keeps its progress (which files
were read, and any aggregation state) in a checkpoint folder, so a stopped
job restarts where it left off without losing or repeating rows.

* Appends (fact lines, sale times) go to a file sink, which commits each
  micro-batch exactly once.
* Running totals keep their sums in the stream's state store. After every
  micro-batch the complete totals are written as a new version of a named table,
  which points at it only once the write has finished. Nothing is overwritten.

No watermark is set: a late sale still adds to its month, and the state is
bounded by the number of groups (store types, or months), not by the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas as S
from tillroll.functions.money import line_total, money_total
from tillroll.plans import cleaners as C
from tillroll.plans.reports import sale_timestamps
from tillroll.sources.tables import replace_table


def read_batches(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, typed by the
    raw table's declared schema."""
    reader = spark.readStream.schema(S.RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_cleaned(spark: SparkSession, source_dir: str, table: str,
                   cleaner: Callable[[DataFrame], DataFrame], target_dir: str,
                   checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Clean every arriving batch of ``table`` and append it to ``target_dir``.

    Processes everything available now, in micro-batches, then stops; run
    it again later (or after a failure) to pick up newer files.
    """
    stream = cleaner(read_batches(spark, source_dir, table, files_per_batch))
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(target_dir))
    _run(query)


def load_fact_stream(spark: SparkSession, source_dir: str, target_dir: str,
                     checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving raw order lines, cleaned, to the fact table; return it."""
    append_cleaned(spark, source_dir, S.ORDERS, C.clean_orders, target_dir, checkpoint_dir,
                   files_per_batch)
    return spark.read.parquet(target_dir)


def load_dates_stream(spark: SparkSession, source_dir: str, target_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving sale-time rows with valid ids to the date dimension."""
    append_cleaned(spark, source_dir, S.DATES, C.clean_dates, target_dir, checkpoint_dir,
                   files_per_batch)
    return spark.read.parquet(target_dir)


def load_distinct_stream(spark: SparkSession, source_dir: str, target_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving order lines to the fact table, each index once, however often and
    however late a line is delivered again.

    The indexes seen so far are the stream's state. They never expire, since a copy may
    come at any time; on a cluster, keep them in the RocksDB state store.
    """
    append_cleaned(spark, source_dir, S.ORDERS, lambda raw: C.clean_orders(raw).dropDuplicates(["index"]),
                   target_dir, checkpoint_dir, files_per_batch)
    return spark.read.parquet(target_dir)


def load_dated_lines_stream(spark: SparkSession, orders_dir: str, dates_dir: str, target_dir: str,
                            checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append order lines with their sale times while both arrive, whichever comes first.

    Rows of both sides wait in the stream's state for partners, without a limit of time,
    so no pair is lost for arriving late.
    """
    lines = C.clean_orders(read_batches(spark, orders_dir, S.ORDERS, files_per_batch))
    dates = C.clean_dates(read_batches(spark, dates_dir, S.DATES, files_per_batch))
    times = sale_timestamps(dates).select("date_uuid", "sale_time")
    dated = lines.join(times, "date_uuid").select(
        "index", "date_uuid", "user_uuid", "store_code", "product_code", "product_quantity", "sale_time")
    _run(dated.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(target_dir))
    return spark.read.parquet(target_dir)


def _once(spark: SparkSession, df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """``df`` as it was when the stream first started, kept as a named table."""
    return spark.table(name) if spark.catalog.tableExists(name) else replace_table(df, name, base_dir)


def running_totals(spark: SparkSession, lines: DataFrame, keys: list[str],
                   table: str, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep revenue and line counts per ``keys`` over a stream of joined
    lines; publish the complete totals as ``table`` after each micro-batch."""
    totals = (lines.groupBy(*keys)
              .agg(F.sum(line_total("product_quantity", "product_price")).alias("_sales"),
                   F.count(F.lit(1)).alias("order_lines"))
              .select(*keys, money_total(F.col("_sales")).alias("total_sales"), "order_lines"))
    query = (totals.writeStream.outputMode("complete")
             .foreachBatch(lambda totals, _: replace_table(totals, table, target_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    _run(query)
    spark.catalog.refreshTable(table)  # the stream wrote it in a session of its own
    return spark.table(table)


def revenue_by_store_type_stream(spark: SparkSession, source_dir: str, stores: DataFrame,
                                 products: DataFrame, table: str, target_dir: str,
                                 checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running revenue and lines per store type as order lines arrive.

    ``stores`` and ``products`` are the cleaned dimensions. They are written when the
    stream first starts, and restarts go on with them. ``table`` names the totals; the
    session's catalog has to outlive a restart.
    """
    store_types = _once(spark, stores.select("store_code", "store_type"), f"{table}_stores", target_dir)
    prices = _once(spark, products.select("product_code", "product_price"), f"{table}_prices", target_dir)
    lines = (C.clean_orders(read_batches(spark, source_dir, S.ORDERS, files_per_batch))
             .join(store_types, on="store_code", how="inner")
             .join(prices, on="product_code", how="inner"))
    return running_totals(spark, lines, ["store_type"], table, target_dir, checkpoint_dir)


def monthly_revenue_stream(spark: SparkSession, source_dir: str, dates: DataFrame,
                           products: DataFrame, table: str, target_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running revenue and lines per sale year and month as order lines
    arrive, however late a line comes."""
    months = _once(spark, dates.select("date_uuid", "year", "month"), f"{table}_dates", target_dir)
    prices = _once(spark, products.select("product_code", "product_price"), f"{table}_prices", target_dir)
    lines = (C.clean_orders(read_batches(spark, source_dir, S.ORDERS, files_per_batch))
             .join(months, on="date_uuid", how="inner")
             .join(prices, on="product_code", how="inner"))
    return running_totals(spark, lines, ["year", "month"], table, target_dir, checkpoint_dir)
