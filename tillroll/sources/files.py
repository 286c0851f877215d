"""Headed CSV files and JSON documents with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import nullify_sentinels

# Text that a CSV reader takes as a missing value (besides an empty field).
CSV_NULL_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv_table(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   null_tokens: Sequence[str] = CSV_NULL_TOKENS,
                   multi_line: bool = True) -> DataFrame:
    """Read headed UTF-8 CSV files with a declared schema.

    Columns are taken by position, so a blank first header (a leading id
    column) is fine. Empty fields and ``null_tokens`` in text columns become
    null; other text, surrounding spaces included, stays as it is.
    ``multi_line`` allows quoted fields with line breaks; it reads each file
    in one task, so turn it off for large files without such fields.
    """
    reader = (spark.read.schema(schema)
              .option("header", True).option("encoding", "UTF-8")
              .option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line)
              .option("mode", "FAILFAST"))
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return nullify_sentinels(df, list(null_tokens) + [""], text)


def parse_json(column: str, schema: T.DataType | str) -> Column:
    """The column's JSON text by ``schema``; text that is not such JSON fails the job."""
    return F.coalesce(F.from_json(column, schema, {"mode": "FAILFAST"}),
                      F.raise_error(F.lit(f"{column} holds no JSON value")))


def read_column_json(spark: SparkSession, paths: str | Sequence[str],
                     columns: Sequence[str], id_col: str = "index") -> DataFrame:
    """Read JSON documents mapping each column name to {row id: value}.

    A document holding a list of row objects is also accepted. Returns one
    row per (document, row id) with ``id_col`` (the row id as a number) and
    the named columns as text; a row id missing under a column is null
    there. Rows of different documents never merge, even with the same id.

    Each document is parsed by one task; the cells are then regrouped by
    (document, row id) with one shuffle. A document that is blank, cut off or
    otherwise not JSON of either form fails the job; a file of no bytes holds none.
    """
    docs = (spark.read.text(list(paths) if not isinstance(paths, str) else paths,
                            wholetext=True)
            .select(F.col("_metadata.file_path").alias("_doc"), F.col("value")))
    is_records = F.col("value").rlike(r"\A\s*\[")

    by_column = (docs.where(~is_records)
                 .select("_doc", F.explode(parse_json(
                     "value", "map<string, map<string, string>>")).alias("_column", "_cells"))
                 .select("_doc", "_column", F.explode("_cells").alias("_row", "_value")))
    cells = (by_column.groupBy("_doc", "_row")
             .pivot("_column", list(columns))
             .agg(F.first("_value")))
    from_columns = cells.select(F.col("_row").cast("long").alias(id_col),
                                *[F.col(c).cast("string").alias(c) for c in columns])

    records = (docs.where(is_records)
               .select(F.explode(parse_json("value", "array<map<string, string>>")).alias("r"))
               .select(F.col("r")[id_col].cast("long").alias(id_col),
                       *[F.col("r")[c].alias(c) for c in columns]))
    return from_columns.unionByName(records)
