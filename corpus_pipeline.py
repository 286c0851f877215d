"""Corpus preparation from raw documents to tokens, as five stages over stored tables.

Each stage reads what the one before it kept, and its result is written before the next
one starts, so a lost executor never sends the run back to the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.batches import read_table
from tillroll.llm.decontamination import drop_leaks
from tillroll.llm.languages import keep_identified
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.llm.repeated_strings import keep_first_strings
from tillroll.llm.token_codec import encode_checked
from tillroll.session import materialize


#: Rows sent to Python at once. Stages carry whole texts, so this bounds a worker's memory.
ROWS_AT_ONCE = "1000"


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language; fill in missing languages."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return keep_one_of_each(docs)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings that an earlier document, or the same one, already has."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return keep_first_strings(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts and check that they decode to the same bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return encode_checked(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-string removal", drop_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
