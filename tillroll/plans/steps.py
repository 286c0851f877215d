"""Single cleaning steps as jobs: a raw table as it stands after one step.

The cleaners chain many steps; these jobs expose one step at a time over a
whole raw table, which is how a data team checks what a step does to real
data before changing it. Each takes a session and the raw-table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.dates import parse_date
from tillroll.functions.text import digits_or_null, remap, strip_ascii_letters, strip_chars
from tillroll.operators.cleaning import (
    drop_empty_rows, drop_incomplete_rows, nullify_sentinels, split_fused,
)
from tillroll.operators.ordering import position_index
from tillroll.plans import cleaners as C
from tillroll.plans.star import RawTables


def nullify_store_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Store records with every 'NULL' or 'N/A' cell turned into a null."""
    stores = RawTables(spark, folder).stores
    return nullify_sentinels(stores, C.STORE_SENTINELS, S.STORE_COLUMNS)


def users_without_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows left once 'NULL' cells are nulled and rows with no data go."""
    users = nullify_sentinels(RawTables(spark, folder).users, C.USER_SENTINELS, S.USER_COLUMNS)
    return drop_empty_rows(users, S.USER_COLUMNS)


def users_with_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with a readable birth date and no null in any column."""
    users = nullify_sentinels(RawTables(spark, folder).users, C.USER_SENTINELS, S.USER_COLUMNS)
    users = users.withColumn("date_of_birth", parse_date("date_of_birth"))
    return drop_incomplete_rows(users, S.USER_COLUMNS)


def fixed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes and continents before and after the whole-value fixes."""
    users = RawTables(spark, folder).users.select(
        F.lit(S.USERS).alias("table_name"), "index", F.col("country_code").alias("before"),
        remap("country_code", C.COUNTRY_CODE_FIXES).alias("after"))
    stores = RawTables(spark, folder).stores.select(
        F.lit(S.STORES).alias("table_name"), "index", F.col("continent").alias("before"),
        remap("continent", C.CONTINENT_FIXES).alias("after"))
    return users.unionByName(stores)


def split_card_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows with fused number-and-expiry text split into its two columns."""
    cards = nullify_sentinels(RawTables(spark, folder).cards, C.CARD_SENTINELS, S.CARD_COLUMNS)
    return split_fused(cards, "card_number_expiry_date", "card_number", "expiry_date", 5)


def unmarked_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store records whose stray ``lat`` column is empty (junk rows set it)."""
    stores = nullify_sentinels(RawTables(spark, folder).stores, C.STORE_SENTINELS,
                               S.STORE_COLUMNS)
    return stores.where(F.col("lat").isNull()).drop("lat")


def numbered_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows with their zero-based position in page-then-line order."""
    return position_index(RawTables(spark, folder).cards, "page", ["line"], name="index")


def stripped_text(spark: SparkSession, folder: str) -> DataFrame:
    """Card numbers without '?', prices without '£' and staff counts without
    letters, next to the text they came from."""
    raw = RawTables(spark, folder)
    cards = raw.cards.select(F.lit("card_number").alias("column_name"),
                             F.col("card_number").alias("before"),
                             strip_chars("card_number", "?").alias("after"))
    prices = raw.products.select(F.lit("product_price").alias("column_name"),
                                 F.col("product_price").alias("before"),
                                 strip_chars("product_price", "£").alias("after"))
    staff = raw.stores.select(F.lit("staff_numbers").alias("column_name"),
                              F.col("staff_numbers").alias("before"),
                              strip_ascii_letters("staff_numbers").alias("after"))
    return cards.unionByName(prices).unionByName(staff)


def numeric_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Card numbers kept only when, with '?' removed and trimmed, they are all
    digits; anything else becomes null."""
    cards = RawTables(spark, folder).cards
    return cards.select("page", "line", "card_number",
                        digits_or_null(F.trim(strip_chars("card_number", "?")))
                        .alias("digits"))
