"""What customers do: products bought together and how visits turn into orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.rules import REALIZED
from shopspark.functions.times import utc_date
from shopspark.sources.requests import route


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` active products that most realised orders hold beside it, ties by lower id.

    Pairs are formed inside one order's set of products, so their number
    follows the length of orders and not how often a product sells.
    """
    realised = orders.filter(F.col("status").isin(*REALIZED)).select(F.col("id").alias("order_id"))
    baskets = (lines.select("order_id", "product_id").join(realised, "order_id", "left_semi")
               .groupBy("order_id").agg(F.collect_set("product_id").alias("basket")))
    bought = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("_orders"))
    pairs = (baskets.filter(F.size("basket") > 1).select(F.explode("basket").alias("product_id"), "basket")
             .select("product_id", F.explode("basket").alias("recommended_id"))
             .filter(F.col("product_id") != F.col("recommended_id"))
             .groupBy("product_id", "recommended_id").agg(F.count("*").alias("orders_together")))
    active = products.filter("is_active").select(F.col("id").alias("recommended_id"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "recommended_id")
    top = (pairs.join(active, "recommended_id", "left_semi").withColumn("rank", F.row_number().over(best))
           .filter(F.col("rank") <= k))
    return top.join(bought, "product_id").select("product_id", "rank", "recommended_id", "orders_together",
                                                 (F.col("orders_together") / F.col("_orders")).alias("share"))


def _stages() -> dict[str, Column]:
    """Which requests reach each stage of the funnel, if they succeed."""
    def request(method: str, pattern: str) -> Column:
        return (F.col("method") == method) & route().rlike(rf"^(?:{pattern})\z")

    return {"browsed": request("GET", r"/api/products|/api/products/[0-9]+|/api/search"),
            "carted": request("POST", r"/api/cart/add|/api/wishlist/move-to-cart/[0-9]+"),
            "ordered": request("POST", "/api/orders"),
            "paid": request("POST", "/api/payments/confirm")}


def visit_funnel(api_requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Per UTC day the visits that start on it, and how many of them browse, fill a cart, order and pay.

    A visit ends where its client pauses for more than ``pause_minutes``. Each
    client's requests are first joined into stretches within a day, which
    splits up a client with very many requests; only the stretches, at most a
    few dozen per client and day, are then joined across midnight. A request
    logged twice changes no visit.
    """
    names = list(_stages())
    succeeded = F.col("status_code").between(200, 299)
    seen = api_requests.select("client_id", "ts", utc_date("ts").alias("_day"),
                               *[F.coalesce(succeeded & hit, F.lit(False)).alias(name) for name, hit in _stages().items()])
    # Session windows end before their last instant, so a pause of exactly the limit needs one microsecond more.
    stretch = F.session_window("ts", f"{pause_minutes} minutes 1 microsecond")
    stretches = seen.groupBy("client_id", "_day", stretch).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), *[F.max(n).alias(n) for n in names])
    by_time = Window.partitionBy("client_id").orderBy("_first")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    starts = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True))
    numbered = stretches.withColumn("_starts", starts).withColumn("_visit", F.sum(F.col("_starts").cast("int")).over(by_time))
    visits = numbered.groupBy("client_id", "_visit").agg(F.min("_first").alias("_first"), *[F.max(n).alias(n) for n in names])
    return visits.groupBy(utc_date("_first").alias("day")).agg(
        F.count("*").alias("visits"), *[F.count_if(n).alias(n) for n in names])


def customer_retention(orders: DataFrame) -> DataFrame:
    """Buyers won in each month (UTC), and how many of them buy again in every month up to the last, for how much.

    Orders are first summed per buyer and month, so a buyer with very many
    orders is a few rows; months without a purchase are filled in from there.
    """
    month = F.trunc(utc_date("created_at"), "month")
    active = (orders.filter(F.col("status").isin(*REALIZED)).groupBy("user_id", month.alias("_month"))
              .agg(F.sum("total_amount").alias("_spent")))
    first = F.min("_month").over(Window.partitionBy("user_id"))
    bought = (active.withColumn("cohort_month", first).groupBy("cohort_month", "_month")
              .agg(F.count("*").alias("buyers"), F.sum("_spent").alias("revenue")))
    sizes = bought.filter("_month = cohort_month").select("cohort_month", F.col("buyers").alias("cohort_size"))
    last = bought.agg(F.max("_month").alias("_last"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.posexplode(F.expr("sequence(cohort_month, _last, interval 1 month)")).alias("months_since", "_month"))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(bought, ["cohort_month", "_month"], "left").select(
        "cohort_month", "months_since", "cohort_size", buyers.alias("buyers"), (buyers / F.col("cohort_size")).alias("share"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"))
