"""Shards ordered along a Hilbert curve over several columns.

Rows that are alike in all the columns lie close together on the curve, so runs of
it make files whose minimum and maximum values let readers skip most of them.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import read_table
from tillroll.llm.ordering import number_in_order
from tillroll.session import materialize

#: Bits for each column on the curve; with three columns it has 4,096 cells.
BITS = 4
#: Parts that the rows of each cell are dealt to, so that a full cell is no one task's work.
PARTS = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point of whole numbers below 2**bits.

    From the highest bit down, the lower bits of the first coordinate are inverted or
    exchanged with another's, which turns each part of the curve the right way; a
    Gray code over the coordinates' bits then gives the index.
    """
    n = len(coordinates)

    def turned(point: Column, step: Column) -> Column:
        axis, low = step["axis"], step["high"] - 1
        own = F.element_at(point, axis + 1)
        changed = F.when(own.bitwiseAND(step["high"]) != 0, F.array(low, F.lit(0))).otherwise(
            F.transform(F.array(F.lit(1), F.lit(1)),
                        lambda _: point[0].bitwiseXOR(own).bitwiseAND(low)))
        return _bound(changed, lambda change: F.transform(point, lambda value, at: F.when(
            at == 0, value.bitwiseXOR(change[0]),
        ).when(at == axis, value.bitwiseXOR(change[1])).otherwise(value)))

    steps = F.array(*[
        F.struct(F.lit(1 << bit).alias("high"), F.lit(axis).alias("axis"))
        for bit in range(bits - 1, 0, -1) for axis in range(n)
    ])
    point = F.aggregate(steps, F.array(*[c.cast("int") for c in coordinates]), turned)

    def index(point: Column) -> Column:
        gray = [point[0]]
        for axis in range(1, n):
            gray.append(gray[-1].bitwiseXOR(point[axis]))
        return _bound(F.array(*gray), lambda coded: _interleaved(coded, n, bits))

    return _bound(point, index)


def _interleaved(gray: Column, n: int, bits: int) -> Column:
    """The coordinates' bits in turn, highest first, with the code's end undone."""
    mask = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        high = gray[n - 1].bitwiseAND(F.lit(1 << bit)) != 0
        mask = mask.bitwiseXOR(F.when(high, (1 << bit) - 1).otherwise(0))
    return _bound(mask, lambda mask: sum(
        F.shiftleft(F.shiftright(gray[axis].bitwiseXOR(mask), bit).bitwiseAND(F.lit(1)),
                    bit * n + n - 1 - axis)
        for bit in range(bits) for axis in range(n)
    ))


def _level(column: Column, bits: int = BITS) -> Column:
    """A level below 2**bits for the size of a number: two for each power of two."""
    level = F.floor(F.log2(F.greatest(column, F.lit(1))) * 2) - 8
    return F.least(F.greatest(level, F.lit(0)), F.lit((1 << bits) - 1)).cast("int")


def _with_levels(rows: DataFrame, name: str, bits: int = BITS) -> DataFrame:
    """Replace a column of names by levels below 2**bits that rise with the names' order, so
    that neighbouring names share files. Null comes first."""
    names = number_in_order(rows.select(name, F.lit(0).alias("_all")).distinct(), "_all", [name])
    level = F.expr(f"cast((position << {bits}) div total as int)")
    levels = names.select(F.col(name).alias("_name"), level.alias("_level"))
    return rows.join(levels, F.col(name).eqNullSafe(F.col("_name"))) \
        .withColumn(name, F.col("_level")).drop("_name", "_level")


def shard_in_order(rows: DataFrame, cell: str, tie: list[str], shards: int) -> DataFrame:
    """Number all rows along ``cell``, then cut the order into ``shards`` runs whose
    row counts differ by one at most; adds ``shard`` and ``slot``, both from 0.

    Each cell's rows are dealt to parts by a hash of the tie columns, numbered inside
    their part, and moved up by the rows before it. There is one row for each part of
    a cell in that sum, whatever the size of the table.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*tie), F.lit(PARTS)))
    parts = rows.groupBy(cell, "_part").agg(F.count("*").alias("_n"))
    every = Window.orderBy(cell)
    before = (Window.unboundedPreceding, -1)
    cells = parts.groupBy(cell).agg(F.sum("_n").alias("_n")).select(
        cell, F.coalesce(F.sum("_n").over(every.rowsBetween(*before)), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy(cell).orderBy("_part").rowsBetween(*before)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(inside), F.lit(0))) \
        .join(cells.withColumnRenamed(cell, "_cell"), F.col(cell) == F.col("_cell")) \
        .select(cell, "_part", (F.col("_first") + F.col("_start")).alias("_start"), "_total")
    order = Window.partitionBy(cell, "_part").orderBy(*tie)
    # Shard k begins at the whole part of k * total / shards.
    return rows.withColumn("_row", F.row_number().over(order)).join(starts, [cell, "_part"]) \
        .withColumn("shard", F.expr(f"((_start + _row) * {shards} - 1) div _total").cast("int")) \
        .withColumn("slot", F.expr(f"_start + _row - 1 - (shard * _total) div {shards}")) \
        .drop("_part", "_row", "_start", "_total")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents to shards of equal row counts along a Hilbert curve over
    source, language and size.

    ``size`` is the UTF-8 bytes of the text plus 1; a null text counts as empty, and
    null names as names before all others. Rows equal in all columns are told apart by an
    arbitrary but gapless numbering; an empty table gives an empty result. Other
    columns are not read.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "source", "lang",
    )
    # Written once, so that the texts are read once and counts and places agree.
    keyed = _with_levels(_with_levels(materialize(keyed, "shards"), "source"), "lang").withColumn(
        "curve", hilbert_index([F.col("lang"), F.col("source"), _level(F.col("size"))]))
    keyed = materialize(keyed.drop("source", "lang"), "shards")
    return shard_in_order(keyed, "curve", ["text_crc32", "doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(read_table(spark, folder, "documents"))
