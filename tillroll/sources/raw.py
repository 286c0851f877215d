"""Reading landed raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where a landed table lives below a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from Parquet with its declared schema (no inference).

    Column pruning and filters reach the Parquet scan as usual.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))
