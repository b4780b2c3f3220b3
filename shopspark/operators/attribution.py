"""Which searches lead to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.text import fold, trim_ws
from shopspark.operators.commands import materialize
from shopspark.operators.search_replay import text_matches
from shopspark.sources import requests as R

_DAY = 86_400_000_000


def _searches(succeeded: DataFrame) -> DataFrame:
    """(seq, client_id, at, term) of every search for something; ``at`` in microseconds."""
    rows = R.route_requests(succeeded, "GET", "/api/search")
    term = F.lower(trim_ws(R.query_param("q")))
    return rows.select("seq", "client_id", F.unix_micros("ts").alias("at"), term.alias("term")).filter(F.length("term") > 0)


def _ordered_products(succeeded: DataFrame) -> DataFrame:
    """(order_seq, client_id, at, id) for each product that an order request names by a JSON integer."""
    items = F.try_variant_get(R.body(), "$.order_items", "array<variant>")

    def product(item: Column) -> Column:
        return F.when(R.field_type(item, "$.product_id") == "BIGINT", F.try_variant_get(item, "$.product_id", "bigint"))

    rows = R.route_requests(succeeded, "POST", "/api/orders")
    return (rows.select(F.col("seq").alias("order_seq"), "client_id", F.unix_micros("ts").alias("at"),
                        F.explode(F.array_distinct(F.transform(items, product))).alias("id")).filter("id is not null"))


def found_products(terms: DataFrame, products: DataFrame) -> DataFrame:
    """(term, id) of the active products that each term finds, ignoring case and accents."""
    folded = terms.select("term", fold("term").alias("fq"))
    # A term of accents alone folds to nothing, which every text contains.
    anything = products.filter("is_active").select(F.lit("").alias("fq"), "id")
    pairs = text_matches(folded, products).unionByName(anything)
    return folded.join(pairs, "fq").select("term", "id")


def search_attribution(api_requests: DataFrame, products: DataFrame, within_days: int = 7) -> DataFrame:
    """Per search term: searches, products found, searches that an order of such a product follows, and those orders.

    An order follows a search of the same client within ``within_days``.
    Searches and orders never meet one by one: time is cut into stretches as
    long as that limit. Inside a stretch any later order counts, so its last
    one decides; of the next stretch the first one does. The same holds the
    other way round for orders. A busy client is thus spread over its
    stretches, and only their first and last times are joined.
    """
    limit = within_days * _DAY
    succeeded = api_requests.filter(F.col("status_code").between(200, 299))
    part = F.floor(F.col("at") / F.lit(limit)).alias("part")
    searches = materialize(_searches(succeeded).select("*", part))
    found = materialize(found_products(searches.select("term").distinct(), products))
    asked = searches.select("client_id", "term").distinct()
    orders = materialize(_ordered_products(succeeded).join(found, "id").join(asked, ["client_id", "term"], "left_semi")
                         .select("order_seq", "client_id", "term", "at", part).distinct())

    def met(rows: DataFrame, others: DataFrame, later: bool) -> DataFrame:
        """``rows`` with ``met``: whether one of ``others`` lies within the limit, after them or before them."""
        keys = ["client_id", "term", "part"]
        far, near, step = (F.max, F.min, 1) if later else (F.min, F.max, -1)
        same = others.groupBy(*keys).agg(far("at").alias("_same"))
        beside = (others.groupBy(*keys).agg(near("at").alias("_beside"))
                  .withColumn("part", F.col("part") - step))
        ahead = (F.col("_same") - F.col("at")) * step > 0
        close = (F.col("_beside") - F.col("at")) * step <= limit
        return (rows.join(same, keys, "left").join(beside, keys, "left")
                .withColumn("met", F.coalesce(ahead, F.lit(False)) | F.coalesce(close, F.lit(False))))

    counts = met(searches, orders, True).groupBy("term").agg(
        F.count("*").alias("searches"), F.count_if("met").alias("converted_searches"))
    converting = met(orders, searches, False).filter("met").groupBy("term").agg(F.count("*").alias("orders"))
    sizes = found.groupBy("term").agg(F.count("*").alias("products_found"))
    none = F.lit(0).cast("bigint")
    return counts.join(sizes, "term", "left").join(converting, "term", "left").select(
        "term", "searches", F.coalesce("products_found", none).alias("products_found"), "converted_searches",
        F.coalesce("orders", none).alias("orders"))
