"""Table cleaners: raw source tables to star-schema tables.

Step order is part of the meaning: a value nulled before a drop step removes
its row, one nulled after it stays. Every cleaner is therefore written as a
*screen* -- the raw rows with their transformed values and the first step, if
any, that removes them (``_reason``) -- followed by a *finish* that keeps the
unremoved rows and applies the final typed conversions. The quarantine list
(``rejected_rows``) is the other half of the same screen, so each raw row ends
up in exactly one of the two.

All steps are row-local column expressions: cleaning a table is one map-only
stage with no shuffle (the card cleaner's positional ids aside).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.dates import parse_date
from tillroll.functions.money import AMOUNT_PATTERN, PRICE_TYPE
from tillroll.functions.text import (
    digits_or_null, is_uk_phone, remap, strip_ascii_letters, strip_chars, to_flag,
)
from tillroll.functions.weights import weight_class, weight_to_kg
from tillroll.operators.cleaning import (
    all_null, any_null, drop_present, nullify_sentinels, split_fused, strict_cast,
)
from tillroll.operators.ordering import position_index

REASON = "_reason"

# Placeholder text per source, nulled before anything else.
USER_SENTINELS = ("NULL",)
CARD_SENTINELS = ("NULL", "NULL NULL")
STORE_SENTINELS = ("NULL", "N/A")

# Whole-value typo fixes.
COUNTRY_CODE_FIXES = {"GGB": "GB"}
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}

# Numeric text accepted for coordinates and staff counts.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _reason(*steps: tuple) -> F.Column:
    expr = None
    for cond, label in steps:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _finish(screened: DataFrame, columns: list) -> DataFrame:
    return screened.where(F.col(REASON).isNull()).select(*columns)


# ---------------------------------------------------------------- users

def screen_users(raw: DataFrame) -> DataFrame:
    """Customer rows with parsed dates and the step that would remove them:
    'empty' (every data column null after placeholder nulling) or
    'incomplete' (any data column null once the birth date is read)."""
    data = list(S.USER_COLUMNS)
    s = nullify_sentinels(raw, USER_SENTINELS, data)
    s = s.withColumn("_empty", all_null(data))
    s = s.withColumn("date_of_birth", parse_date("date_of_birth"))
    s = s.withColumn(REASON, _reason((F.col("_empty"), "empty"), (any_null(data), "incomplete")))
    s = s.withColumn("join_date", parse_date("join_date"))
    return s.withColumn("country_code", remap("country_code", COUNTRY_CODE_FIXES)).drop("_empty")


def clean_users(raw: DataFrame, validate_phone: bool = False) -> DataFrame:
    """The customer dimension from the raw customer table.

    Nulls 'NULL' cells, drops empty rows, reads the birth date, drops rows with
    any null, reads the join date (failures stay null) and fixes 'GGB'. With
    ``validate_phone``, GB phone numbers that do not fit the UK pattern become
    null; the row stays.
    """
    out = _finish(screen_users(raw), S.DIM_USERS.columns)
    if validate_phone:
        bad = (F.col("country_code") == "GB") & ~is_uk_phone("phone_number")
        out = out.withColumn("phone_number",
                             F.when(bad, F.lit(None).cast("string")).otherwise(F.col("phone_number")))
    return out


def uk_phone_flags(raw: DataFrame) -> DataFrame:
    """For raw customers coded 'GB' or 'GGB': index, phone as stored and
    whether it fits the UK pattern (null for a null phone)."""
    return (raw.where(F.col("country_code").isin("GB", "GGB"))
            .select("index", "phone_number", is_uk_phone("phone_number").alias("valid")))


# ---------------------------------------------------------------- cards

def screen_cards(raw: DataFrame, numbered: bool = True) -> DataFrame:
    """Card rows with their positional id (if ``numbered``) and removal step ('empty'
    or 'incomplete'); fused number-and-expiry text is split first."""
    data = list(S.CARD_COLUMNS)
    s = position_index(raw, "page", ["line"], name="index") if numbered else raw
    s = nullify_sentinels(s, CARD_SENTINELS, data)
    s = s.withColumn("_empty", all_null(data))
    s = drop_present(s, ["unnamed_0"])
    s = split_fused(s, "card_number_expiry_date", "card_number", "expiry_date", 5)
    s = s.withColumn("card_number", digits_or_null(F.trim(strip_chars("card_number", "?"))))
    required = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
    s = s.withColumn(REASON, _reason((F.col("_empty"), "empty"), (any_null(required), "incomplete")))
    s = s.withColumn("date_payment_confirmed", parse_date("date_payment_confirmed"))
    return s.drop("_empty")


def clean_cards(raw: DataFrame, numbered: bool = True) -> DataFrame:
    """The card dimension from the extracted card rows.

    ``index`` is each row's zero-based position in page-then-line order. Card
    numbers stay text, so long numbers keep every digit; a number listed twice
    stays twice. Without ``numbered`` there is no index and no shuffle.
    """
    columns = [c for c in S.DIM_CARDS.columns if numbered or c != "index"]
    return _finish(screen_cards(raw, numbered), columns)


# ---------------------------------------------------------------- stores

def screen_stores(raw: DataFrame) -> DataFrame:
    """Store rows with their removal step: 'empty', or 'junk_marker' when the
    stray ``lat`` column is set (it only is on junk rows)."""
    data = list(S.STORE_COLUMNS)
    s = nullify_sentinels(raw, STORE_SENTINELS, data)
    s = s.withColumn(REASON, _reason((all_null(data), "empty"),
                                     (F.col("lat").isNotNull(), "junk_marker")))
    s = s.drop("lat")
    s = s.withColumn("continent", remap("continent", CONTINENT_FIXES))
    return s.withColumn("staff_numbers", strip_ascii_letters("staff_numbers"))


def clean_stores(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """The store dimension from the store records.

    Staff counts, latitude and longitude must be numbers once letters are
    stripped from the staff count; anything else fails the job (or becomes
    null when ``lenient``). Stores without a location, such as the web store,
    stay.
    """
    kept = screen_stores(raw).where(F.col(REASON).isNull())
    return kept.select(
        "index", "address",
        strict_cast("latitude", "double", "latitude", DECIMAL_PATTERN, lenient).alias("latitude"),
        strict_cast("longitude", "double", "longitude", DECIMAL_PATTERN, lenient).alias("longitude"),
        "locality", "store_code",
        strict_cast("staff_numbers", "smallint", "staff_numbers", INTEGER_PATTERN,
                    lenient).alias("staff_numbers"),
        parse_date("opening_date").alias("opening_date"),
        "store_type", "country_code", "continent",
    )


# ---------------------------------------------------------------- products

def screen_products(raw: DataFrame) -> DataFrame:
    """Product rows with weights in kilograms and their removal step
    ('incomplete': any data column null, which covers invalid weights)."""
    s = raw.withColumn("weight", weight_to_kg("weight"))
    return s.withColumn(REASON, _reason((any_null(S.PRODUCT_COLUMNS), "incomplete")))


def clean_products(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """The product dimension from the product file.

    Prices lose their '£' and become exact two-place decimals (other text
    fails the job unless ``lenient``); ``availability`` becomes the
    ``still_available`` flag and each product gets its weight class.
    """
    kept = screen_products(raw).where(F.col(REASON).isNull())
    return kept.select(
        F.col("unnamed_0").alias("index"),
        "product_name",
        strict_cast(strip_chars("product_price", "£"), PRICE_TYPE, "product_price",
                    AMOUNT_PATTERN, lenient).alias("product_price"),
        "weight", "category", "ean",
        parse_date("date_added").alias("date_added"),
        "uuid",
        to_flag("availability").alias("still_available"),
        "product_code",
        weight_class("weight").alias("weight_class"),
    )


# ---------------------------------------------------------------- orders

def clean_orders(raw: DataFrame) -> DataFrame:
    """The fact table from the raw order lines: surplus columns go, the
    quantity becomes a small whole number, and no row is removed."""
    return raw.select(
        "index", "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
        strict_cast("product_quantity", "smallint", "product_quantity").alias("product_quantity"),
    )


# ---------------------------------------------------------------- dates

def screen_dates(raw: DataFrame) -> DataFrame:
    """Sale-time rows with their removal step ('bad_id': the date id is not
    exactly 36 characters long, or is null)."""
    ok = F.coalesce(F.length("date_uuid") == 36, F.lit(False))
    return raw.withColumn(REASON, F.when(~ok, F.lit("bad_id")))


def clean_dates(raw: DataFrame) -> DataFrame:
    """The date dimension: sale-time rows whose id is exactly 36 characters.
    Nothing else changes."""
    return _finish(screen_dates(raw), S.DIM_DATES.columns)


# ---------------------------------------------------------------- quarantine

def rejected_rows(users: DataFrame, cards: DataFrame, stores: DataFrame,
                  products: DataFrame, dates: DataFrame) -> DataFrame:
    """Every raw row a cleaner removes: table_name, row_id and the first step
    that removed it."""
    parts = [
        (S.USERS, screen_users(users), "index"),
        (S.CARDS, screen_cards(cards), "index"),
        (S.STORES, screen_stores(stores), "index"),
        (S.PRODUCTS, screen_products(products), "unnamed_0"),
        (S.DATES, screen_dates(dates), "index"),
    ]
    out = None
    for table, screened, id_col in parts:
        rows = screened.where(F.col(REASON).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"),
            F.col(REASON).alias("reason"))
        out = rows if out is None else out.unionByName(rows)
    return out
