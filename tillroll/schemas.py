"""Declared schemas of the raw sources and of the star schema.

Raw tables arrive as text (plus row ids and two numbers); the star schema is
typed, with length limits, identifier shapes and keys that the loads check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw table names, as the sources land them.
USERS = "legacy_users"
CARDS = "card_details"
STORES = "store_details"
PRODUCTS = "products"
ORDERS = "orders_table"
DATES = "date_details"

RAW_TABLES = (USERS, CARDS, STORES, PRODUCTS, ORDERS, DATES)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


USER_COLUMNS = (
    "first_name", "last_name", "date_of_birth", "company", "email_address",
    "address", "country", "country_code", "phone_number", "join_date", "user_uuid",
)
CARD_COLUMNS = (
    "card_number", "expiry_date", "card_provider", "date_payment_confirmed",
    "card_number_expiry_date", "unnamed_0",
)
STORE_COLUMNS = (
    "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
    "opening_date", "store_type", "latitude", "country_code", "continent",
)
PRODUCT_COLUMNS = (
    "product_name", "product_price", "weight", "category", "ean", "date_added",
    "uuid", "availability", "product_code",
)
DATE_COLUMNS = ("timestamp", "month", "year", "day", "time_period", "date_uuid")

RAW_SCHEMAS: dict[str, T.StructType] = {
    USERS: T.StructType([T.StructField("index", T.LongType(), True), *_strings(*USER_COLUMNS)]),
    CARDS: T.StructType([
        T.StructField("page", T.IntegerType(), True),
        T.StructField("line", T.IntegerType(), True),
        *_strings(*CARD_COLUMNS),
    ]),
    STORES: T.StructType([T.StructField("index", T.LongType(), True), *_strings(*STORE_COLUMNS)]),
    PRODUCTS: T.StructType([
        T.StructField("unnamed_0", T.LongType(), True), *_strings(*PRODUCT_COLUMNS)
    ]),
    ORDERS: T.StructType([
        T.StructField("index", T.LongType(), True),
        T.StructField("level_0", T.LongType(), True),
        *_strings("date_uuid", "first_name", "last_name", "user_uuid", "card_number",
                  "store_code", "product_code"),
        T.StructField("col_1", T.DoubleType(), True),
        T.StructField("product_quantity", T.LongType(), True),
    ]),
    DATES: T.StructType([T.StructField("index", T.LongType(), True), *_strings(*DATE_COLUMNS)]),
}


@dataclass(frozen=True)
class TableSpec:
    """A star-schema table: its columns and types in order, limits and key."""

    name: str
    schema: T.StructType
    max_lengths: dict[str, int] = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "smallint": T.ShortType(),
    "boolean": T.BooleanType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}


def _schema(*columns: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


FACT = TableSpec(
    "orders_table",
    _schema(("index", "bigint"), ("date_uuid", "string"), ("user_uuid", "string"), ("card_number", "string"), ("store_code", "string"), ("product_code", "string"), ("product_quantity", "smallint")),
    {"card_number": 19, "store_code": 12, "product_code": 11},
    ("date_uuid", "user_uuid"),
)
DIM_USERS = TableSpec(
    "dim_users",
    _schema(("index", "bigint"), ("first_name", "string"), ("last_name", "string"), ("date_of_birth", "date"), ("company", "string"), ("email_address", "string"), ("address", "string"), ("country", "string"), ("country_code", "string"), ("phone_number", "string"), ("join_date", "date"), ("user_uuid", "string")),
    {"first_name": 255, "last_name": 255, "country_code": 2},
    ("user_uuid",),
    "user_uuid",
)
DIM_CARDS = TableSpec(
    "dim_card_details",
    _schema(("index", "bigint"), ("card_number", "string"), ("expiry_date", "string"), ("card_provider", "string"), ("date_payment_confirmed", "date")),
    {"card_number": 19, "expiry_date": 5},
    (),
    "card_number",
)
DIM_STORES = TableSpec(
    "dim_store_details",
    _schema(("index", "bigint"), ("address", "string"), ("latitude", "double"), ("longitude", "double"), ("locality", "string"), ("store_code", "string"), ("staff_numbers", "smallint"), ("opening_date", "date"), ("store_type", "string"), ("country_code", "string"), ("continent", "string")),
    {"locality": 255, "store_code": 12, "store_type": 255, "country_code": 2,
     "continent": 255},
    (),
    "store_code",
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    _schema(("index", "bigint"), ("product_name", "string"), ("product_price", "decimal(12,2)"), ("weight", "double"), ("category", "string"), ("ean", "string"), ("date_added", "date"), ("uuid", "string"), ("still_available", "boolean"), ("product_code", "string"), ("weight_class", "string")),
    {"ean": 17, "product_code": 11, "weight_class": 14},
    ("uuid",),
    "product_code",
)
DIM_DATES = TableSpec(
    "dim_date_times",
    _schema(("index", "bigint"), ("timestamp", "string"), ("month", "string"), ("year", "string"), ("day", "string"), ("time_period", "string"), ("date_uuid", "string")),
    {"month": 2, "year": 4, "day": 2, "time_period": 10},
    ("date_uuid",),
    "date_uuid",
)

STAR_TABLES: tuple[TableSpec, ...] = (
    DIM_USERS, DIM_CARDS, DIM_STORES, DIM_PRODUCTS, FACT, DIM_DATES
)
DIMENSIONS: tuple[TableSpec, ...] = (DIM_USERS, DIM_CARDS, DIM_STORES, DIM_PRODUCTS, DIM_DATES)

# Fact columns that refer to a dimension key of the same name.
FOREIGN_KEYS: tuple[tuple[str, TableSpec], ...] = (
    ("date_uuid", DIM_DATES),
    ("user_uuid", DIM_USERS),
    ("card_number", DIM_CARDS),
    ("store_code", DIM_STORES),
    ("product_code", DIM_PRODUCTS),
)
