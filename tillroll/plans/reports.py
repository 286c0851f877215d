"""Sales reports over the cleaned star tables.

Each report takes cleaned DataFrames and returns a DataFrame; parameters such
as thresholds, limits and the country default to the business's usual
values. Joins are plain inner equi-joins on exact text keys, so Catalyst picks
the strategy: a size-checked broadcast for the small store and product
dimensions, a shuffle join for the date dimension, which grows with the
sales. Every aggregate is split into partial and final steps, so a hot key
(the web store, a best-selling product) is pre-aggregated on each task before
anything is shuffled.

*Revenue* is the exact decimal sum of quantity times price, rounded half away
from zero to two places only after summing. Sort orders follow SQL defaults:
nulls last when ascending, first when descending; group keys break ties so
that limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    calendar_date, format_duration, micros_between, sale_timestamp,
)
from tillroll.functions.money import line_total, money_total
from tillroll.functions.text import channel
from tillroll.operators.ordering import latest_before, previous_in_time

SALES = "_sales"


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def _lines(orders: DataFrame, *dims: tuple[DataFrame, str, list[str]]) -> DataFrame:
    """Order lines inner-joined to dimensions on exact keys, keeping only the
    columns each report needs (projected before the join)."""
    out = orders
    for dim, key, columns in dims:
        wanted = [key] + [c for c in columns if c != key]
        out = out.join(dim.select(*wanted), on=key, how="inner")
    return out


def _with_sales(df: DataFrame) -> DataFrame:
    return df.withColumn(SALES, line_total("product_quantity", "product_price"))


def _units() -> Column:
    return F.sum("product_quantity").cast("long")


def _sums_by(orders: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """Order lines, units and revenue per value of an order-line key, so that a large
    dimension is joined to one row per value instead of to every line."""
    return (_with_sales(_lines(orders, (products, "product_code", ["product_price"])))
            .where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("order_lines"), _units().alias("units"),
                 F.sum(SALES).alias(SALES)))


# ---------------------------------------------------------------- store reports

def stores_by_country(stores: DataFrame) -> DataFrame:
    """Stores per country, most first; stores without a locality are left out."""
    return (stores.where(F.col("locality").isNotNull())
            .groupBy("country_code")
            .agg(F.count("country_code").alias("total_no_stores"))
            .orderBy(_desc("total_no_stores"), _asc("country_code")))


def top_localities(stores: DataFrame, threshold: int = 10) -> DataFrame:
    """Localities holding at least ``threshold`` stores, most first."""
    return (stores.where(F.col("locality").isNotNull())
            .groupBy("locality")
            .agg(F.count("locality").alias("total_no_stores"))
            .where(F.col("total_no_stores") >= threshold)
            .orderBy(_desc("total_no_stores"), _asc("locality")))


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per country, highest first, counting every store."""
    return (stores.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("long").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(_desc("total_staff_numbers"), _asc("country_code")))


def stores_within_distance(stores: DataFrame, km: float = 25.0, radius: float = 6371.0) -> DataFrame:
    """Pairs of stores at most ``km`` apart on a sphere, with their distance.

    Stores are put into cubes of that width in space, so that poles and the 180th meridian
    need no special care, and compared with those in the same and the neighbouring cubes.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = (stores.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .select("index", "store_code", lat.alias("lat"), lon.alias("lon"),
                      *[F.floor(axis * radius / km).alias(name) for axis, name in zip(axes, "xyz", strict=True)]))
    near = placed.select(*[F.col(c).alias(f"{c}_b") for c in ("index", "store_code", "lat", "lon")], "x", "y", "z")
    for name in "xyz":
        near = near.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    half = F.pow(F.sin((F.col("lat") - F.col("lat_b")) / 2), 2) + \
        F.cos("lat") * F.cos("lat_b") * F.pow(F.sin((F.col("lon") - F.col("lon_b")) / 2), 2)
    distance = 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (placed.join(near, ["x", "y", "z"]).where(F.col("index") < F.col("index_b"))
            .select(F.col("index").alias("index_a"), "index_b", F.col("store_code").alias("store_code_a"),
                    "store_code_b", distance.alias("distance_km")).where(F.col("distance_km") <= km))


def stores_opened_by_year(stores: DataFrame) -> DataFrame:
    """Stores opened per year and store type (null dates form a null year)."""
    return (stores.groupBy(F.year("opening_date").alias("opening_year"), "store_type")
            .agg(F.count(F.lit(1)).alias("stores"))
            .orderBy(_asc("opening_year"), _asc("store_type")))


def new_users_by_year(users: DataFrame) -> DataFrame:
    """Customers who joined in each year (null join dates form a null year)."""
    return (users.groupBy(F.year("join_date").alias("join_year"))
            .agg(F.count(F.lit(1)).alias("new_users"))
            .orderBy(_asc("join_year")))


# ---------------------------------------------------------------- revenue reports

def sales_by_month(orders: DataFrame, dates: DataFrame, products: DataFrame,
                   limit: int = 6) -> DataFrame:
    """The ``limit`` calendar months with the highest revenue, years pooled."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["month"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("month").agg(F.sum(SALES).alias(SALES))
            .orderBy(_desc(SALES), _asc("month")).limit(limit)
            .select(money_total(F.col(SALES)).alias("total_sales"), "month"))


def top_year_months(orders: DataFrame, dates: DataFrame, products: DataFrame,
                    limit: int = 10) -> DataFrame:
    """The ``limit`` (year, month) pairs with the highest revenue overall."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["year", "month"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("year", "month").agg(F.sum(SALES).alias(SALES))
            .orderBy(_desc(SALES), _asc("year"), _asc("month")).limit(limit)
            .select(money_total(F.col(SALES)).alias("total_sales"), "year", "month"))


def online_vs_offline(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order lines (with a product code) and units through the web store
    versus physical stores. Products are not joined, so unknown codes count."""
    lines = _lines(orders, (stores, "store_code", ["store_type"]))
    return (lines.groupBy(channel("store_type").alias("location"))
            .agg(F.count("product_code").alias("number_of_sales"),
                 _units().alias("product_quantity_count"))
            .select("number_of_sales", "product_quantity_count", "location")
            .orderBy(_desc("location")))


def sales_share_by_store_type(orders: DataFrame, stores: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, highest first.

    The percentage uses unrounded sums; a zero grand total gives null. The
    grand total is a window over the per-type rows, one row per store type.
    """
    lines = _with_sales(_lines(orders, (stores, "store_code", ["store_type"]),
                               (products, "product_code", ["product_price"])))
    per_type = lines.groupBy("store_type").agg(F.sum(SALES).alias(SALES))
    grand = F.sum(SALES).over(Window.partitionBy())
    share = F.try_divide(F.col(SALES).cast("decimal(38,6)") * F.lit(100), grand)
    return (per_type.select(
                "store_type",
                money_total(F.col(SALES)).alias("total_sales"),
                F.round(share, 2).cast("decimal(38,2)").alias("percentage_total(%)"),
                F.col(SALES))
            .orderBy(_desc(SALES), _asc("store_type")).drop(SALES))


def country_store_type_sales(orders: DataFrame, stores: DataFrame, products: DataFrame,
                             country: str = "DE") -> DataFrame:
    """Revenue per store type within one country, lowest first."""
    local = stores.where(F.col("country_code") == country)
    lines = _with_sales(_lines(orders, (local, "store_code", ["store_type", "country_code"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("store_type")
            .agg(F.sum(SALES).alias(SALES), F.max("country_code").alias("country_code"))
            .orderBy(F.col(SALES).asc_nulls_last(), _asc("store_type"))
            .select(money_total(F.col(SALES)).alias("total_sales"), "store_type", "country_code"))


def revenue_by_country(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and order lines per store country."""
    lines = _with_sales(_lines(orders, (stores, "store_code", ["country_code"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("country_code")
            .agg(F.sum(SALES).alias(SALES), F.count(F.lit(1)).alias("order_lines"))
            .orderBy(_desc(SALES), _asc("country_code"))
            .select("country_code", money_total(F.col(SALES)).alias("total_sales"), "order_lines"))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product category."""
    lines = _with_sales(_lines(orders, (products, "product_code", ["product_price", "category"])))
    return (lines.groupBy("category")
            .agg(F.sum(SALES).alias(SALES), _units().alias("units"))
            .orderBy(_desc(SALES), _asc("category"))
            .select("category", money_total(F.col(SALES)).alias("total_sales"), "units"))


def revenue_by_year(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and order lines per sale year text."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["year"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("year")
            .agg(F.sum(SALES).alias(SALES), F.count(F.lit(1)).alias("order_lines"))
            .orderBy(_asc("year"))
            .select("year", money_total(F.col(SALES)).alias("total_sales"), "order_lines"))


def revenue_by_time_period(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and order lines per part of the day of the sale."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["time_period"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("time_period")
            .agg(F.sum(SALES).alias(SALES), F.count(F.lit(1)).alias("order_lines"))
            .orderBy(_desc(SALES), _asc("time_period"))
            .select("time_period", money_total(F.col(SALES)).alias("total_sales"), "order_lines"))


def revenue_by_user_country(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and order lines per customer country.

    A customer id listed more than once takes the country of its row with the
    smallest index, so each id has exactly one country and no line is doubled.
    """
    country = (users.where(F.col("user_uuid").isNotNull())
               .groupBy("user_uuid")
               .agg(F.min_by("country_code", "index").alias("country_code")))
    per_user = _sums_by(orders, products, "user_uuid").join(country, on="user_uuid", how="inner")
    return (per_user.groupBy("country_code")
            .agg(F.sum("order_lines").alias("order_lines"), F.sum(SALES).alias(SALES))
            .orderBy(_desc(SALES), _asc("country_code"))
            .select("country_code", "order_lines", money_total(F.col(SALES)).alias("total_sales")))


def top_products_by_revenue(orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the highest revenue; a code listed twice
    takes the name of its row with the smallest index."""
    named = products.select("product_code", "product_price", "product_name",
                            F.col("index").alias("_product_row"))
    lines = _with_sales(orders.join(named, on="product_code", how="inner"))
    return (lines.groupBy("product_code")
            .agg(F.min_by("product_name", "_product_row").alias("product_name"),
                 F.sum(SALES).alias(SALES), _units().alias("units"))
            .orderBy(_desc(SALES), _asc("product_code")).limit(limit)
            .select("product_code", "product_name",
                    money_total(F.col(SALES)).alias("total_sales"), "units"))


def store_revenue_ranking(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of every selling store and its rank within its country
    (equal sums share a rank). A code listed twice takes country and type of its row
    with the smallest index. The rank window runs over one row per store."""
    placed = stores.select("store_code", "country_code", "store_type",
                           F.col("index").alias("_store_row"))
    lines = _with_sales(_lines(orders, (placed, "store_code", placed.columns),
                               (products, "product_code", ["product_price"])))
    per_store = lines.groupBy("store_code").agg(
        F.min_by("country_code", "_store_row").alias("country_code"),
        F.min_by("store_type", "_store_row").alias("store_type"), F.sum(SALES).alias(SALES))
    rank = F.rank().over(Window.partitionBy("country_code").orderBy(_desc(SALES)))
    return (per_store.select("store_code", "country_code", "store_type",
                             money_total(F.col(SALES)).alias("total_sales"),
                             rank.cast("int").alias("country_rank"))
            .orderBy(_asc("country_code"), "country_rank", _asc("store_code")))


def sales_by_card_provider(orders: DataFrame, cards: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, units and revenue per card provider. A number listed
    twice with the same provider counts once."""
    pairs = cards.select("card_number", "card_provider").distinct()
    per_card = _sums_by(orders, products, "card_number").join(pairs, on="card_number", how="inner")
    return (per_card.groupBy("card_provider")
            .agg(F.sum("order_lines").alias("order_lines"), F.sum("units").alias("units"),
                 F.sum(SALES).alias(SALES))
            .orderBy(_desc(SALES), _asc("card_provider"))
            .select("card_provider", "order_lines", "units",
                    money_total(F.col(SALES)).alias("total_sales")))


def user_spend_summary(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, units and spending per customer id."""
    lines = _with_sales(_lines(orders.where(F.col("user_uuid").isNotNull()),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("user_uuid")
            .agg(F.count(F.lit(1)).alias("order_lines"), _units().alias("units"),
                 F.sum(SALES).alias(SALES))
            .select("user_uuid", "order_lines", "units",
                    money_total(F.col(SALES)).alias("total_spent")))


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order line."""
    buyers = orders.where(F.col("user_uuid").isNotNull()).select("user_uuid").distinct()
    return (users.join(buyers, on="user_uuid", how="left_anti")
            .select("index", "user_uuid", "join_date"))


def customer_retention(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """How many of the customers who first bought in one year bought in each later year.

    Lines without a customer or a four-digit year are left out. Each customer is reduced
    to the set of their years on every task, so repeated lines cost nothing to shuffle.
    """
    lines = _lines(orders.where(F.col("user_uuid").isNotNull()), (dates, "date_uuid", ["year"]))
    years = (lines.where(F.col("year").rlike(r"^[0-9]{4}\z"))
             .groupBy("user_uuid").agg(F.collect_set(F.col("year").cast("int")).alias("_years")))
    per = (years.select(F.array_min("_years").alias("cohort_year"),
                        F.explode("_years").alias("sale_year"))
           .groupBy("cohort_year", "sale_year").agg(F.count(F.lit(1)).alias("customers")))
    # Everyone in a cohort bought in its first year, which therefore has the most customers.
    cohort = F.max("customers").over(Window.partitionBy("cohort_year"))
    return (per.withColumn("retention", F.col("customers") / cohort)
            .orderBy("cohort_year", "sale_year"))


def frequent_product_pairs(orders: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` customers bought both of, and their
    lift: how many times more customers that is than if the two sold independently.

    A pair can only be that frequent if both products are. Rarer products are taken out
    first, which leaves at most ``one_in`` times the mean number of products per customer,
    however many products or customers there are. Pairs are counted on each task before
    the counts are shuffled.
    """
    baskets = (orders.where(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull())
               .groupBy("user_uuid").agg(F.collect_set("product_code").alias("_basket")))
    everyone = baskets.agg(F.count(F.lit(1))).scalar()
    bought = baskets.select("user_uuid", F.explode("_basket").alias("product_code"))
    buyers = (bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("_buyers"))
              .where(F.col("_buyers") * one_in >= everyone))
    frequent = (bought.join(buyers.select("product_code"), on="product_code", how="left_semi")
                .groupBy("user_uuid").agg(F.array_sort(F.collect_list("product_code")).alias("_basket")))
    firsts = frequent.select("_basket", F.posexplode("_basket").alias("_place", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("_basket", F.col("_place") + 2, F.size("_basket")))
                           .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
             .where(F.col("customers") * one_in >= everyone))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product_code").alias(f"product_{side}"),
                                         F.col("_buyers").alias(f"_{side}")), on=f"product_{side}")
    lift = F.col("customers").cast("double") * everyone / (F.col("_a").cast("double") * F.col("_b"))
    return (pairs.select("product_a", "product_b", "customers", lift.alias("lift"))
            .orderBy(_desc("customers"), "product_a", "product_b"))


def units_by_weight_class(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines and units sold per product weight class; 0 for a class never sold."""
    sold = (orders.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("order_lines"), _units().alias("units")))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return (products.select("product_code", "weight_class").join(sold, on="product_code", how="left")
            .groupBy("weight_class").agg(total("order_lines"), total("units"))
            .orderBy(_asc("weight_class")))


def removed_products_sold(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines and units of products marked as no longer available."""
    removed = products.where(F.col("still_available") == F.lit(False)) \
        .select("product_code", "product_name", F.col("index").alias("_product_row"))
    lines = orders.join(removed, on="product_code", how="inner")
    return (lines.groupBy("product_code")
            .agg(F.min_by("product_name", "_product_row").alias("product_name"),
                 F.count(F.lit(1)).alias("order_lines"), _units().alias("units"))
            .orderBy(_desc("order_lines"), _asc("product_code")))


def staff_and_revenue_by_store_type(orders: DataFrame, stores: DataFrame,
                                    products: DataFrame) -> DataFrame:
    """Stores, staff and revenue per store type; 0.00 for a type without lines."""
    per_type = stores.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("staff_numbers").cast("long").alias("total_staff"))
    lines = _with_sales(_lines(orders, (stores, "store_code", ["store_type"]),
                               (products, "product_code", ["product_price"])))
    revenue = lines.groupBy(F.col("store_type").alias("_type")).agg(F.sum(SALES).alias(SALES))
    joined = per_type.join(revenue, per_type["store_type"].eqNullSafe(revenue["_type"]), "left")
    return (joined.select(
                "store_type", "stores", "total_staff",
                money_total(F.coalesce(F.col(SALES), F.lit(0).cast("decimal(28,2)")))
                .alias("total_sales"))
            .orderBy(_desc("total_sales"), _asc("store_type")))


def staff_productivity_by_store_type(orders: DataFrame, stores: DataFrame,
                                     products: DataFrame) -> DataFrame:
    """Revenue per staff member for each store type; null for a type without staff."""
    per_type = staff_and_revenue_by_store_type(orders, stores, products)
    return per_type.select(
        "store_type", "total_staff", "total_sales",
        F.round(F.try_divide("total_sales", F.col("total_staff").cast("decimal(12,0)")), 2)
        .cast("decimal(38,2)").alias("sales_per_staff"))


def card_expiry_profile(orders: DataFrame, payments: DataFrame, dates: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Order lines and revenue by expiry year of the card paid with, and how many of these
    were paid after the card's last month.

    Of several payments of one order line the one with the greatest id counts. Expiry
    dates that are not ``MM/YYYY`` form a null year; such cards count as valid, as do
    lines without a readable sale time.
    """
    expiry = F.col("expiry_date")
    readable = expiry.rlike(r"^(0[1-9]|1[0-2])/[0-9]{4}\z")
    paid = (payments.groupBy(F.col("order_index").alias("index"))
            .agg(F.max_by("expiry_date", "payment_id").alias("expiry_date"))
            .select("index", F.when(readable, F.substring(expiry, 4, 4).cast("int")).alias("expiry_year"),
                    F.when(readable, F.substring(expiry, 1, 2).cast("int")).alias("_month")))
    sold = sale_timestamps(dates).select("date_uuid", "sale_time")
    lines = _with_sales(_lines(orders, (products, "product_code", ["product_price"]))
                        .join(sold, on="date_uuid", how="inner").join(paid, on="index", how="inner"))
    last_month = F.col("expiry_year") * 12 + F.col("_month")
    expired = F.year("sale_time") * 12 + F.month("sale_time") > last_month

    def total(sales: Column) -> Column:
        return money_total(F.coalesce(F.sum(sales), F.lit(0).cast("decimal(28,2)")))

    return (lines.groupBy("expiry_year")
            .agg(F.count(F.lit(1)).alias("order_lines"), total(F.col(SALES)).alias("total_sales"),
                 F.count_if(expired).alias("expired_lines"),
                 total(F.when(expired, F.col(SALES))).alias("expired_sales"))
            .orderBy(_asc("expiry_year")))


def monthly_sales_by_store_type(orders: DataFrame, dates: DataFrame, stores: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Revenue per sale year, month (as numbers) and store type."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["year", "month"]),
                               (stores, "store_code", ["store_type"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy(F.col("year").try_cast("int").alias("year"),
                          F.col("month").try_cast("int").alias("month"), "store_type")
            .agg(F.sum(SALES).alias(SALES))
            .select("year", "month", "store_type", money_total(F.col(SALES)).alias("total_sales"))
            .orderBy(_asc("year"), _asc("month"), _asc("store_type")))


def channel_share_by_year(orders: DataFrame, dates: DataFrame, stores: DataFrame) -> DataFrame:
    """Web versus physical-store lines and units per sale year, with each
    channel's share of the year's lines (a window over the per-year rows)."""
    lines = _lines(orders, (dates, "date_uuid", ["year"]), (stores, "store_code", ["store_type"]))
    per = (lines.groupBy(F.col("year").try_cast("int").alias("year"),
                         channel("store_type").alias("location"))
           .agg(F.count(F.lit(1)).alias("order_lines"), _units().alias("units")))
    year_lines = F.sum("order_lines").over(Window.partitionBy("year"))
    return (per.withColumn("line_share", (F.col("order_lines") / year_lines).cast("double"))
            .orderBy(_asc("year"), _desc("location")))


# ---------------------------------------------------------------- time reports

def sale_timestamps(dates: DataFrame) -> DataFrame:
    """Each sale's timestamp assembled from its year, month, day and time text."""
    return dates.select("index", "date_uuid",
                        sale_timestamp("year", "month", "day", "timestamp").alias("sale_time"))


def time_between_sales(dates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For every sale with a valid time: the previous sale's time over the
    whole history (ordered by time, then index) and the gap in microseconds."""
    timed = sale_timestamps(dates).where(F.col("sale_time").isNotNull())
    prev = previous_in_time(timed, "sale_time", "index", bucket_seconds=bucket_seconds)
    return prev.select(
        "index", "date_uuid", "sale_time", "previous_time",
        micros_between(F.col("sale_time"), F.col("previous_time")).alias("gap_us"))


def late_sale_report(dates: DataFrame) -> DataFrame:
    """Sale-time rows that arrived, in row-id order, after a later sale: the latest time
    seen before each, and by how many microseconds it is late."""
    timed = sale_timestamps(dates).where(F.col("sale_time").isNotNull())
    late = latest_before(timed, "index", "sale_time", "latest_time") \
        .where(F.col("latest_time") > F.col("sale_time"))
    return late.select("index", "date_uuid", "sale_time", "latest_time",
                       micros_between(F.col("latest_time"), F.col("sale_time")).alias("late_us"))


def _gaps_by_year(dates: DataFrame, bucket_seconds: int) -> DataFrame:
    timed = dates.select("index", "year",
                         sale_timestamp("year", "month", "day", "timestamp").alias("sale_time")) \
        .where(F.col("sale_time").isNotNull())
    # Equal times add gaps of zero, so one row per time and year text is enough.
    times = timed.groupBy("sale_time", "year").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("index").alias("index"))
    prev = previous_in_time(times, "sale_time", "index", bucket_seconds=bucket_seconds)
    gap = micros_between(F.col("sale_time"), F.col("previous_time"))
    # The very first sale has no gap.
    rows = F.col("_rows") - F.when(gap.isNull(), 1).otherwise(0)
    return (prev.select("year", rows.alias("_rows"), F.coalesce(gap, F.lit(0)).alias("gap_us"))
            .where(F.col("_rows") > 0)
            .groupBy("year")
            .agg(F.sum("_rows").alias("gaps"), F.sum("gap_us").alias("_total_us")))


def mean_gap_by_year_all(dates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Mean gap between consecutive sales per year text, in whole
    microseconds (truncated), with the number of gaps. A gap belongs to the
    later sale's year, so gaps cross New Year."""
    per_year = _gaps_by_year(dates, bucket_seconds)
    return (per_year.select("year", "gaps",
                            F.expr("_total_us div gaps").alias("mean_gap_us"))
            .orderBy(_asc("year")))


def avg_time_between_sales(dates: DataFrame, limit: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """The ``limit`` years with the longest mean gap between consecutive sales,
    the mean written as labelled hours, minutes, seconds and milliseconds."""
    per_year = _gaps_by_year(dates, bucket_seconds)
    exact_mean = F.col("_total_us").cast("decimal(38,0)") / F.col("gaps")
    return (per_year.withColumn("_mean", exact_mean)
            .orderBy(_desc("_mean"), _asc("year")).limit(limit)
            .select("year", format_duration(F.expr("_total_us div gaps"))
                    .alias("actual_time_taken")))


def busiest_sale_days(orders: DataFrame, dates: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` calendar days with the most order lines, earlier first on ties."""
    lines = _lines(orders, (dates, "date_uuid", ["year", "month", "day"]))
    days = lines.select(calendar_date("year", "month", "day").alias("sale_date")) \
        .where(F.col("sale_date").isNotNull())
    return (days.groupBy("sale_date").agg(F.count(F.lit(1)).alias("order_lines"))
            .orderBy(_desc("order_lines"), _asc("sale_date")).limit(limit))


def hourly_sales_profile(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order lines and units per hour of the day (0 to 23)."""
    lines = _lines(orders, (dates, "date_uuid", ["timestamp"]))
    hour = F.when(F.col("timestamp").contains(":"),
                  F.substring_index("timestamp", ":", 1).try_cast("int"))
    return (lines.withColumn("hour", hour)
            .where(F.col("hour").between(0, 23))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("order_lines"), _units().alias("units"))
            .orderBy("hour"))


def weekday_sales_profile(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order lines per day of the week, 1 Monday to 7 Sunday."""
    lines = _lines(orders, (dates, "date_uuid", ["year", "month", "day"]))
    day = calendar_date("year", "month", "day")
    return (lines.select((F.weekday(day) + F.lit(1)).cast("int").alias("weekday"))
            .where(F.col("weekday").isNotNull())
            .groupBy("weekday").agg(F.count(F.lit(1)).alias("order_lines"))
            .orderBy("weekday"))


# ---------------------------------------------------------------- line-level outputs

def order_line_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product's price and its exact line total."""
    lines = _lines(orders, (products, "product_code", ["product_price"]))
    return lines.select("index", "product_code", "product_quantity", "product_price",
                        line_total("product_quantity", "product_price").alias("line_total"))


def denormalize_sales(orders: DataFrame, dates: DataFrame, stores: DataFrame,
                      products: DataFrame) -> DataFrame:
    """One wide row per sold line with its sale time, store and product."""
    lines = _lines(orders,
                   (dates, "date_uuid", ["year", "month", "day", "timestamp"]),
                   (stores, "store_code", ["store_type", "country_code"]),
                   (products, "product_code", ["category", "product_price"]))
    return lines.select(
        "index", "date_uuid",
        sale_timestamp("year", "month", "day", "timestamp").alias("sale_time"),
        "year", "month", "store_code", "store_type", "country_code", "product_code",
        "category", "product_quantity",
        line_total("product_quantity", "product_price").alias("line_total"))


# ---------------------------------------------------------------- estimates

def approx_distinct_buyers_by_month(orders: DataFrame, dates: DataFrame,
                                    relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per sale year and month
    (HyperLogLog++ sketches, merged across tasks)."""
    lines = _lines(orders, (dates, "date_uuid", ["year", "month"]))
    return (lines.groupBy(F.col("year").try_cast("int").alias("year"),
                          F.col("month").try_cast("int").alias("month"))
            .agg(F.approx_count_distinct("user_uuid", relative_error).cast("double")
                 .alias("buyers"))
            .orderBy(_asc("year"), _asc("month")))


def approx_line_revenue_quantiles(orders: DataFrame, stores: DataFrame, products: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per store
    type, from mergeable quantile sketches (rank error about 1/accuracy)."""
    lines = _lines(orders, (stores, "store_code", ["store_type"]),
                   (products, "product_code", ["product_price"]))
    values = lines.select("store_type",
                          line_total("product_quantity", "product_price").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("store_type").agg(q.alias("q"))
            .select("store_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy(_asc("store_type")))


def frequent_products(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products whose share of order lines (with a product code) is at least
    ``min_share``, with that share. Counts are pre-aggregated per task, so a
    product sold everywhere costs one row per task to shuffle; the total is a
    scalar subquery over the per-product counts (its exchange is reused)."""
    per = (orders.where(F.col("product_code").isNotNull())
           .groupBy("product_code").agg(F.count(F.lit(1)).alias("_n")))
    total = per.agg(F.sum("_n")).scalar()
    share = F.col("_n") / total
    return (per.select("product_code", share.cast("double").alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share)
            .orderBy(_desc("share_estimate"), _asc("product_code")))


# ---------------------------------------------------------------- batch forms of streamed totals

def revenue_by_store_type_totals(orders: DataFrame, stores: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Revenue and order lines per store type: the totals the order-line
    stream keeps, computed in one batch."""
    lines = _with_sales(_lines(orders, (stores, "store_code", ["store_type"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("store_type")
            .agg(F.sum(SALES).alias(SALES), F.count(F.lit(1)).alias("order_lines"))
            .select("store_type", money_total(F.col(SALES)).alias("total_sales"), "order_lines"))


def revenue_by_year_month_totals(orders: DataFrame, dates: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Revenue and order lines per sale year and month text: the totals the
    order-line stream keeps, computed in one batch."""
    lines = _with_sales(_lines(orders, (dates, "date_uuid", ["year", "month"]),
                               (products, "product_code", ["product_price"])))
    return (lines.groupBy("year", "month")
            .agg(F.sum(SALES).alias(SALES), F.count(F.lit(1)).alias("order_lines"))
            .select("year", "month", money_total(F.col(SALES)).alias("total_sales"),
                    "order_lines"))
