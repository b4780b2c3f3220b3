"""Expected demand per product."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.times import ts_lit
from shopspark.operators.analytics import realized

#: Sales count half as much for every so many horizons that they lie back.
HALF_LIFE = 8
_ONE = 1 << 20


def demand_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: datetime | str,
                    horizon_days: int = 28) -> DataFrame:
    """Units that each active product is expected to sell within the horizon after ``as_of``, and how many to reorder.

    All active products together are expected to sell as much as in the last
    horizon. Each gets the share that it has of all earlier sales, older ones
    counting less: single months of a product that sells now and then say
    little. Sums are exact integers, so reruns agree to the last bit.
    """
    horizon = horizon_days * 86_400_000_000
    before = realized(orders).filter(F.col("created_at") < ts_lit(as_of))
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("created_at") - 1) / F.lit(horizon))
    sold = (lines.select("order_id", "product_id", "quantity")
            .join(before.select(F.col("id").alias("order_id"), age.alias("_age")), "order_id")
            .groupBy("product_id", "_age").agg(F.sum("quantity").alias("_units")))
    weight = F.floor(F.pow(F.lit(0.5), F.col("_age") / HALF_LIFE) * _ONE)
    history = sold.groupBy("product_id").agg(F.sum(F.when(F.col("_age") == 0, F.col("_units"))).alias("_last"),
                                             F.sum(F.col("_units") * weight).alias("_weighed"))
    rows = (products.filter("is_active").select(F.col("id").alias("product_id"), "stock").join(history, "product_id", "left")
            .select("product_id", "stock", F.coalesce("_last", F.lit(0)).alias("sold_units"),
                    F.coalesce("_weighed", F.lit(0)).alias("_weighed")))
    totals = rows.agg(F.sum("sold_units").alias("_all_last"), F.sum("_weighed").alias("_all_weighed"))
    share = F.col("_weighed").cast("double") / F.col("_all_weighed")
    expected = F.when(F.col("_all_weighed") > 0, share * F.col("_all_last")).otherwise(F.lit(0.0))
    return (rows.crossJoin(F.broadcast(totals)).withColumn("forecast_units", expected)
            .select("product_id", "stock", "sold_units", "forecast_units",
                    F.greatest(F.ceil("forecast_units") - F.coalesce("stock", F.lit(0)), F.lit(0)).cast("bigint")
                    .alias("reorder_units")))
