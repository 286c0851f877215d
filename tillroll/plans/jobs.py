"""Runnable jobs: each takes a session and the folder holding the six raw
retail tables (as Parquet) and returns the job's result as a DataFrame.

These are the library's entry points; they compose the cleaners, checks and
reports and add nothing of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.dates import parse_date
from tillroll.functions.text import to_flag
from tillroll.functions.weights import weight_class, weight_to_kg
from tillroll.operators import integrity, profiling
from tillroll.plans import accounts
from tillroll.plans import cleaners as C
from tillroll.plans import customers, predictions
from tillroll.plans import reports as R
from tillroll.plans import warehouse
from tillroll.plans.star import RawTables, Star
from tillroll.session import materialize

# ---------------------------------------------------------------- cleaners


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension (phone check off)."""
    return Star(spark, folder).users


def clean_users_with_phone_check(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with non-UK-pattern GB phones nulled."""
    return C.clean_users(RawTables(spark, folder).users, validate_phone=True)


def clean_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card dimension."""
    return Star(spark, folder).cards


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension."""
    return Star(spark, folder).stores


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension."""
    return Star(spark, folder).products


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table."""
    return Star(spark, folder).orders


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension."""
    return Star(spark, folder).dates


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of the raw rows the cleaners remove, with the reason."""
    raw = RawTables(spark, folder)
    return C.rejected_rows(raw.users, raw.cards, raw.stores, raw.products, raw.dates)


def validate_uk_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each UK customer's phone number fits the UK pattern."""
    return C.uk_phone_flags(RawTables(spark, folder).users)


def normalize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's weight text converted to kilograms."""
    products = RawTables(spark, folder).products
    return products.select(F.col("unnamed_0").alias("product_row"), "weight",
                           weight_to_kg("weight").alias("weight_kg"))


def derive_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's weight band, before any cleaning drop."""
    products = RawTables(spark, folder).products
    kg = products.select(F.col("unnamed_0").alias("product_row"),
                         weight_to_kg("weight").alias("weight_kg"))
    return kg.withColumn("weight_class", weight_class("weight_kg"))


def derive_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's availability text as a true/false flag."""
    products = RawTables(spark, folder).products
    return products.select(F.col("unnamed_0").alias("product_row"), "availability",
                           to_flag("availability").alias("still_available"))


# ---------------------------------------------------------------- profiling and checks


def raw_sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, placeholder text and blank cells per text column of each raw table."""
    raw = RawTables(spark, folder)
    parts = []
    for name in S.RAW_TABLES:
        df = raw.read(name)
        text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        parts.append(profiling.null_profile(df, name, text_cols))
    return integrity.union_all(parts)


# The raw date columns, by table.
DATE_TEXT_COLUMNS = (
    (S.USERS, ("date_of_birth", "join_date")),
    (S.CARDS, ("date_payment_confirmed",)),
    (S.STORES, ("opening_date",)),
    (S.PRODUCTS, ("date_added",)),
)


def parse_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text of the date columns, read as a date."""
    raw = RawTables(spark, folder)
    return integrity.union_all(
        profiling.distinct_values(raw.read(t), t, list(cols), parse_date, "raw_text",
                                  "parsed_date")
        for t, cols in DATE_TEXT_COLUMNS)


def repeated_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines occurring more than once, with their copies."""
    return profiling.repeated_rows(RawTables(spark, folder).orders)


def conform_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the cleaned star tables breaking a length limit or id shape."""
    tables = Star(spark, folder).tables()
    return integrity.union_all(integrity.cell_violations(tables[s.name], s)
                               for s in S.STAR_TABLES)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys of the five cleaned dimensions."""
    tables = Star(spark, folder).keyed_tables()
    return integrity.union_all(integrity.key_violations(tables[s.name], s.name, s.key)
                               for s in S.DIMENSIONS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values with no row in their dimension."""
    tables = Star(spark, folder).keyed_tables()
    fact = tables[S.FACT.name]
    return integrity.union_all(integrity.orphan_keys(fact, column, tables[dim.name], dim.key)
                               for column, dim in S.FOREIGN_KEYS)


# ---------------------------------------------------------------- reports


def stores_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.stores_by_country(Star(spark, folder).stores)


def top_localities(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_localities(Star(spark, folder).stores)


def staff_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.staff_by_country(Star(spark, folder).stores)


def stores_opened_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.stores_opened_by_year(Star(spark, folder).stores)


def new_users_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.new_users_by_year(Star(spark, folder).users)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.sales_by_month(s.orders, s.dates, s.products)


def top_year_months(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.top_year_months(s.orders, s.dates, s.products)


def online_vs_offline(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.online_vs_offline(s.orders, s.stores)


def sales_share_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.sales_share_by_store_type(s.orders, s.stores, s.products)


def country_store_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.country_store_type_sales(s.orders, s.stores, s.products)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_country(s.orders, s.stores, s.products)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_category(s.orders, s.products)


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_year(s.orders, s.dates, s.products)


def revenue_by_time_period(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_time_period(s.orders, s.dates, s.products)


def revenue_by_user_country(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_user_country(s.orders, s.users, s.products)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.top_products_by_revenue(s.orders, s.products)


def store_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.store_revenue_ranking(s.orders, s.stores, s.products)


def sales_by_card_provider(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.sales_by_card_provider(s.orders, s.unnumbered_cards, s.products)


def user_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.user_spend_summary(s.orders, s.products)


def users_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.users_without_orders(s.users, s.orders)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.customer_retention(s.orders, s.dates)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the customers' details, from one load into an empty history."""
    return customers.customer_history(customers.merge_load(None, Star(spark, folder).users))


def sales_by_country_at_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.sales_by_country_at_sale_date(
        s.orders, R.sale_timestamps(s.dates), s.products, customer_history(spark, folder))


def purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.purchase_sessions(s.orders, R.sale_timestamps(s.dates))


def rolling_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for the 30 days up to each sale day, from daily sketches written first."""
    s = Star(spark, folder)
    return customers.rolling_distinct_buyers(materialize(customers.daily_buyers(s.orders, s.dates), "buyers"))


def stores_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    return R.stores_within_distance(Star(spark, folder).stores)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return customers.revenue_cube(s.orders, s.dates, s.stores, s.products)


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.frequent_product_pairs(Star(spark, folder).orders)


def units_by_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.units_by_weight_class(s.orders, s.products)


def removed_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.removed_products_sold(s.orders, s.products)


def staff_and_revenue_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.staff_and_revenue_by_store_type(s.orders, s.stores, s.products)


def staff_productivity_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.staff_productivity_by_store_type(s.orders, s.stores, s.products)


def card_expiry_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    payments = spark.read.parquet(f"{folder}/card_payments.parquet")
    return R.card_expiry_profile(s.orders, payments, s.dates, s.products)


def monthly_sales_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.monthly_sales_by_store_type(s.orders, s.dates, s.stores, s.products)


def channel_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.channel_share_by_year(s.orders, s.dates, s.stores)


def sale_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return R.sale_timestamps(Star(spark, folder).dates)


def time_between_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.time_between_sales(Star(spark, folder).dates)


def late_sale_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_sale_report(Star(spark, folder).dates)


def mean_gap_by_year_all(spark: SparkSession, folder: str) -> DataFrame:
    return R.mean_gap_by_year_all(Star(spark, folder).dates)


def avg_time_between_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_time_between_sales(Star(spark, folder).dates)


def busiest_sale_days(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.busiest_sale_days(s.orders, s.dates)


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.hourly_sales_profile(s.orders, s.dates)


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.weekday_sales_profile(s.orders, s.dates)


def order_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.order_line_revenue(s.orders, s.products)


def denormalize_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.denormalize_sales(s.orders, s.dates, s.stores, s.products)


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.approx_distinct_buyers_by_month(s.orders, s.dates)


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.approx_line_revenue_quantiles(s.orders, s.stores, s.products)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.frequent_products(Star(spark, folder).orders)


def revenue_by_store_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_store_type_totals(s.orders, s.stores, s.products)


def revenue_by_year_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return R.revenue_by_year_month_totals(s.orders, s.dates, s.products)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, conform, check and publish the six star tables; rows per table."""
    return warehouse.build_warehouse(spark, folder)


def load_keyed_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star tables with valid keys only; the outcome of every cleaned row."""
    return warehouse.load_keyed_star(spark, Star(spark, folder))


def publish_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star tables and the nine sales reports; rows per report."""
    return warehouse.publish_sales_reports(spark, folder)


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that share an email address, phone number or card, by group."""
    s = Star(spark, folder)
    return accounts.linked_customers(s.users, s.orders)


def possible_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that are probably one person's."""
    return accounts.possible_duplicate_customers(Star(spark, folder).users)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer, by what buyers of the same products bought."""
    s = Star(spark, folder)
    return predictions.recommend_products(s.orders, s.products)


def forecast_store_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each store in the next twelve months, and tested on the last twelve."""
    s = Star(spark, folder)
    return predictions.forecast_store_units(s.orders, s.dates)
