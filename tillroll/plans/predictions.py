"""What is likely to sell: products for each customer, and units for each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


#: Products of a basket that are paired with the whole basket by one task.
PIECE = 500


def _likely_products(held: DataFrame, rankings: DataFrame) -> DataFrame:
    """The products in the rankings of what a customer holds that may be among its best ones."""
    least = held.join(rankings, "product").groupBy("customer") \
        .agg(F.coalesce(F.max(F.expr("get(ranking, needed - 1).score")), F.lit(0.0)).alias("least"))
    return held.join(least, "customer").join(rankings, "product").select("customer", F.explode(F.expr(
        "filter(slice(ranking, 1, needed), r -> r.score >= least)")).alias("r")) \
        .select("customer", F.col("r.other").alias("product"), "r.score")


def recommend_products(orders: DataFrame, products: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` available products for each customer that are most similar to one the
    customer bought. Two products are as similar as the share of their buyers who bought both.

    Similar products are ranked once for each product. Of a customer's n products, n - 1 at
    most are in the ranking of another one, so its first n - 1 + ``most`` places hold enough
    for the customer, and the score at the last of them is a least score: whatever is below
    it in any ranking is not looked at. Customers and products are numbered, products in the
    order of their codes, so that the rows in between are small.
    """
    bought = orders.where("user_uuid is not null and product_code is not null").select("user_uuid", "product_code")
    codes = materialize(bought.select("product_code").distinct().orderBy("product_code")
                        .withColumn("product", F.monotonically_increasing_id()), "codes")
    baskets = materialize(
        bought.join(codes, "product_code").groupBy("user_uuid").agg(F.collect_set("product").alias("basket"))
        .withColumn("customer", F.monotonically_increasing_id()), "baskets")
    held = baskets.select("customer", (F.size("basket") - 1 + most).alias("needed"), F.explode("basket").alias("product"))
    # One row for each product.
    buyers = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    available = products.where("still_available").select("product_code").distinct()
    offered = codes.join(available, "product_code", "left_semi").join(buyers, "product") \
        .select(F.col("product").alias("other"), F.col("n").alias("m"))

    # Large baskets are dealt out in pieces, each paired with the whole basket.
    pieces = baskets.select("customer", "basket", F.explode(F.expr(f"sequence(0, (size(basket) - 1) div {PIECE})")).alias("piece")) \
        .repartition("customer", "piece")
    pairs = pieces.select("basket", F.explode(F.expr(f"slice(basket, cast(piece * {PIECE} + 1 as int), {PIECE})")).alias("a")) \
        .select("a", F.explode("basket").alias("b")).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    both = pairs.select("both", F.explode(F.expr("array(struct(a as product, b as other), struct(b as product, a as other))")).alias("pair")) \
        .select("pair.*", "both")
    similar = both.join(F.broadcast(buyers), "product").join(F.broadcast(offered), "other") \
        .select("product", "other", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("score"))
    longest = baskets.agg(F.coalesce(F.max(F.size("basket")), F.lit(0))).first()[0] - 1 + most
    ranking = Window.partitionBy("product").orderBy(F.col("score").desc(), "other")
    rankings = materialize(
        similar.withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= longest)
        .groupBy("product").agg(F.sort_array(F.collect_list(F.struct("place", "other", "score"))).alias("ranking")), "rankings")

    found = _likely_products(held, rankings)
    # What was bought gets a score that no other product has, and goes.
    best = (found.unionByName(held.select("customer", "product", F.lit(2.0).alias("score"))).repartition("customer")
            .groupBy("customer", "product").agg(F.max("score").alias("score")).where("score <= 1"))
    order = Window.partitionBy("customer").orderBy(F.col("score").desc(), "product")
    return (best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
            .join(baskets.select("customer", "user_uuid"), "customer").join(codes, "product")
            .select("user_uuid", "position", "product_code", "score"))


def _seasonal_forecasts(monthly: DataFrame, stores: DataFrame, last: int, known: int) -> DataFrame:
    """Forecasts for the twelve months after ``last``, from each store's units up to then.

    Units are taken as a straight line over time plus a value for each month of the year,
    fitted by least squares. The slope comes from comparing equal months of different
    years, so the season can't be mistaken for growth. With less than two years of sales
    there is no slope, and a month of the year that was never seen gets the store's mean.
    """
    history = monthly.where(F.col("at") <= last)
    opened = history.groupBy("store_code").agg(F.min("at").alias("opened"))
    months = opened.select("store_code", F.explode(F.sequence("opened", F.lit(last))).alias("at"))
    units = F.coalesce("units", F.lit(0)).cast("double")
    season = F.col("at") % 12
    store, same = Window.partitionBy("store_code"), Window.partitionBy("store_code", "season")
    fitted = (months.join(history, ["store_code", "at"], "left")
              .select("store_code", "at", season.alias("season"), units.alias("y"))
              .withColumn("t_mean", F.avg("at").over(same)).withColumn("y_mean", F.avg("y").over(same))
              .groupBy("store_code", "season").agg(
                  F.first("t_mean").alias("t_mean"), F.first("y_mean").alias("y_mean"), F.count(F.lit(1)).alias("n"),
                  F.sum((F.col("at") - F.col("t_mean")) * F.col("y")).alias("ty"),
                  F.sum((F.col("at") - F.col("t_mean")) ** 2).alias("tt")))
    slope = F.when(F.sum("n").over(store) >= 24, F.sum("ty").over(store) / F.sum("tt").over(store)).otherwise(0.0)
    mean = F.sum(F.col("y_mean") * F.col("n")).over(store) / F.sum("n").over(store)
    model = fitted.select("store_code", "season", "t_mean", "y_mean", slope.alias("slope"), mean.alias("mean"))
    ahead = stores.select("store_code", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))).alias("at")) \
        .withColumn("season", season)
    means = model.groupBy("store_code").agg(F.first("mean").alias("mean"))
    line = F.col("y_mean") + F.col("slope") * (F.col("at") - F.col("t_mean"))
    seen = model.drop("mean")
    return (ahead.join(seen, ["store_code", "season"], "left").join(means, "store_code", "left")
            .join(monthly.where(F.col("at") <= known), ["store_code", "at"], "left")
            .select("store_code", F.make_date((F.col("at") / 12).cast("int"), (season + 1).cast("int"), F.lit(1)).alias("month_start"),
                    F.when(F.col("at") <= known, F.coalesce("units", F.lit(0))).cast("long").alias("units"),
                    F.greatest(F.lit(0.0), F.coalesce(line, "mean", F.lit(0.0))).alias("forecast")))


def forecast_store_units(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Forecast units of every store for the twelve months after the last sale, and for the
    twelve months up to it as a test, made from earlier sales only."""
    month = F.when(F.col("month").rlike(r"^\s*[0-9]+\s*$"), F.trim("month").try_cast("int"))
    times = (dates.where(F.col("year").rlike(r"^[0-9]{4}\z")).withColumn("month", month).where("month between 1 and 12")
             .select("date_uuid", (F.col("year").cast("int") * 12 + F.col("month") - 1).alias("at")))
    # A few rows for each store, read several times below.
    monthly = materialize(
        orders.where("store_code is not null").join(times, "date_uuid").groupBy("store_code", "at")
        .agg(F.coalesce(F.sum("product_quantity"), F.lit(0)).cast("long").alias("units")), "monthly")
    last = monthly.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
    stores = monthly.select("store_code").distinct()
    return _seasonal_forecasts(monthly, stores, last - 12, last).unionByName(
        _seasonal_forecasts(monthly, stores, last, last))
