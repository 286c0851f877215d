"""Shared helpers: reading corpus tables and mapping Python code over batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows converted at once.
ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<name>.parquet`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_rows(
    rows: DataFrame, columns: list[str], schema: str,
    convert: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Apply ``convert`` to the named columns only, a few rows at a time, so that no
    other column is read or sent to Python and results stay small in memory."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                yield convert(batch.iloc[start:start + ROWS].reset_index(drop=True))

    return rows.select(*[F.col(f"`{name}`") for name in columns]).mapInPandas(run, schema)


def text_or_empty(texts: pd.Series) -> list[str]:
    """The texts as a list, with nulls as empty text."""
    return [text if isinstance(text, str) else "" for text in texts]
