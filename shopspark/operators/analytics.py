"""Sales, customer and product analytics over the shop tables.

Design rules used throughout:

* child tables (order lines, reviews) are aggregated per parent key before any
  join, so a product with many lines and many reviews never fans out;
* status and period filters sit directly on the scanned columns so they reach
  the Parquet reader as pushed filters;
* one-row figures are single aggregates, combined by cross joins of one-row
  frames (bounded by construction);
* top-k lists use ``orderBy().limit()`` (TakeOrderedAndProject), and lookups
  for the k winners join a k-row frame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.rules import BOOKED, OPEN, REALIZED, LOW_STOCK_THRESHOLD
from shopspark.functions.times import period_start, to_utc, ts_lit, utc_date
from shopspark.operators.ordering import global_rank, paginate, rank_small, top_k

DEC20 = "decimal(20,2)"
DEC38 = "decimal(38,2)"


def realized(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status").isin(*REALIZED))


def booked(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status").isin(*BOOKED))


def line_amount() -> Column:
    """Line revenue: the unit price at order time times the quantity."""
    return F.col("price") * F.col("quantity")


def mean(total: Column, count: Column) -> Column:
    """Mean as a double: exact sum divided by count (null for count 0)."""
    return F.when(count > 0, total.cast("double") / count)


def dashboard_overview(accounts: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row: accounts, orders, active products, realised revenue, open orders."""
    users = accounts.agg(F.count(F.lit(1)).alias("total_users"))
    order_figures = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("status").isin(*REALIZED), F.col("total_amount"))),
                   F.lit(0)).cast(DEC20).alias("total_revenue"),
        F.count_if(F.col("status").isin(*OPEN)).alias("pending_orders"))
    prods = products.agg(F.count_if(F.col("is_active")).alias("total_products"))
    return (users.crossJoin(order_figures).crossJoin(prods)
            .select("total_users", "total_orders", "total_products", "total_revenue", "pending_orders"))


def _lookup_accounts(keys: DataFrame, accounts: DataFrame, key: str = "user_id") -> DataFrame:
    """Accounts of a bounded key set (k rows), found with a broadcast semi-join."""
    wanted = keys.select(F.col(key).alias("id")).distinct()
    return accounts.join(F.broadcast(wanted), "id", "left_semi")


def recent_orders(orders: DataFrame, accounts: DataFrame, as_of=None, days: int | None = 7, k: int = 10) -> DataFrame:
    """The k newest orders since ``as_of - days``, any status, with the buyer's name and email.

    ``days=None`` drops the date bound (the live dashboard's variant).
    """
    recent = orders if days is None else orders.filter(
        F.col("created_at") >= ts_lit(to_utc(as_of) - timedelta(days=days)))
    top = top_k(recent, [F.col("created_at").desc(), F.col("id").desc()], k)
    buyers = _lookup_accounts(top, accounts).select(
        F.col("id").alias("_uid"), F.col("name").alias("user_name"), "email")
    return (top.join(F.broadcast(buyers), top["user_id"] == buyers["_uid"], "left")
            .select("rank", F.col("id").alias("order_id"), "user_id", "user_name", "email", "total_amount",
                    "status", "created_at"))


def low_stock_products(products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, k: int | None = 10) -> DataFrame:
    """Active products with stock at or below ``threshold``, lowest stock first; ``k=None`` lists all."""
    low = products.filter(F.col("is_active") & (F.col("stock") <= threshold))
    order = [F.col("stock").asc(), F.col("id").asc()]
    ranked = top_k(low, order, k) if k is not None else global_rank(low, order).withColumn(
        "rank", F.col("rank").cast("int"))
    return ranked.select("rank", F.col("id").alias("product_id"), "name", "stock", "price")


def realized_lines(lines: DataFrame, orders: DataFrame, since=None) -> DataFrame:
    """Order lines whose order is realised (and, with ``since``, created at or after it).

    Carries the order's ``created_at`` as ``order_created_at``.
    """
    o = realized(orders)
    if since is not None:
        o = o.filter(F.col("created_at") >= ts_lit(since))
    o = o.select(F.col("id").alias("_oid"), F.col("created_at").alias("order_created_at"))
    return lines.join(o, lines["order_id"] == o["_oid"]).drop("_oid")


def units_by_product(lines: DataFrame) -> DataFrame:
    """Per product: summed units, line revenue and line count (partial aggregation before shuffle)."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_amount()).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))


def top_selling_products(products: DataFrame, lines: DataFrame, orders: DataFrame, k: int = 10,
                         active_only: bool = True) -> DataFrame:
    """Best sellers by units in realised orders: rank, product_id, name, price, total_sold."""
    sold = units_by_product(realized_lines(lines, orders))
    prods = products.filter(F.col("is_active")) if active_only else products
    prods = prods.select(F.col("id").alias("product_id"), "name", "price")
    joined = sold.join(prods, "product_id").select("product_id", "name", "price",
                                                   F.col("units").alias("total_sold"))
    return top_k(joined, [F.col("total_sold").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "name", "price", "total_sold")


def sales_trend(orders: DataFrame, period: str = "30d", as_of=None, since=None) -> DataFrame:
    """Realised order count and revenue per UTC calendar day of the period."""
    o = realized(orders).filter(F.col("created_at") >= ts_lit(period_start(period, as_of, since)))
    return (o.groupBy(utc_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(DEC20).alias("revenue"))
            .orderBy("date"))


def category_performance(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                         period: str = "1y", as_of=None, since=None) -> DataFrame:
    """Per category: distinct realised orders, units and line revenue, ranked by revenue."""
    rl = realized_lines(lines, orders, period_start(period, as_of, since))
    prods = products.select(F.col("id").alias("product_id"), "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    # The distinct order count is planned as a partial aggregate on (category, order),
    # so a product repeated in one order still counts the order once.
    agg = (rl.join(prods, "product_id").join(cats, "category_id")
           .groupBy("category_id", "category")
           .agg(F.count_distinct("order_id").alias("order_count"),
                F.sum("quantity").cast("bigint").alias("items_sold"),
                F.sum(line_amount()).cast(DEC20).alias("revenue")))
    ranked = rank_small(agg, [F.col("revenue").desc(), F.col("category").asc(), F.col("category_id").asc()])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "order_count", "items_sold",
                         "revenue")


def payment_method_stats(orders: DataFrame, period: str = "30d", as_of=None, since=None) -> DataFrame:
    """Per payment method: number and value of realised orders in the period, ranked by count."""
    o = realized(orders).filter(F.col("created_at") >= ts_lit(period_start(period, as_of, since)))
    agg = o.groupBy("payment_method").agg(F.count(F.lit(1)).alias("usage_count"),
                                          F.sum("total_amount").cast(DEC20).alias("total_amount"))
    ranked = rank_small(agg, [F.col("usage_count").desc(), F.col("payment_method").asc_nulls_first()])
    return ranked.select("payment_method", F.col("rank").cast("int").alias("rank"), "usage_count", "total_amount")


def customer_segments(orders: DataFrame, period: str = "1y", as_of=None, since=None) -> DataFrame:
    """Buyers of the period split into new (1 order), returning (2-5) and loyal (6+)."""
    o = realized(orders).filter(F.col("created_at") >= ts_lit(period_start(period, as_of, since)))
    per_user = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"))
    seg = F.when(F.col("n") == 1, "new").when(F.col("n") <= 5, "returning").otherwise("loyal")
    return (per_user.groupBy(seg.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 mean(F.sum("spent"), F.count(F.lit(1))).alias("avg_spent")))


def _order_totals_per_user(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(DEC20).alias("total_spent"),
        F.max("created_at").alias("last_order_date"))


USER_ANALYTICS_SORTS = ("rank", "id", "name", "email", "total_orders", "total_spent", "avg_order_value",
                        "last_order_date")


def _sort_keys(sort_by: str, order: str, allowed: tuple[str, ...], tie: str = "id") -> list[Column]:
    if sort_by not in allowed or sort_by == "rank":
        raise ValueError(f"sort_by must be one of {', '.join(a for a in allowed if a != 'rank')}")
    direction = (order or "DESC").strip().upper()
    if direction not in ("ASC", "DESC"):
        raise ValueError("order must be ASC or DESC")
    key = F.col(sort_by)
    keys = [key.desc_nulls_last() if direction == "DESC" else key.asc_nulls_first()]
    if sort_by != tie:
        keys.append(F.col(tie).asc())
    return keys


def user_analytics(accounts: DataFrame, orders: DataFrame, sort_by: str = "total_spent", order: str = "DESC",
                   page=1, limit=20) -> DataFrame:
    """Paged accounts with realised order count, spend, mean order value and last order date."""
    per_user = _order_totals_per_user(realized(orders))
    users = accounts.select("id", "name", "email")
    rows = (users.join(per_user, users["id"] == per_user["user_id"], "left")
            .select("id", "name", "email",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    "total_spent",
                    mean(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
                    "last_order_date"))
    page_rows = paginate(rows, _sort_keys(sort_by, order, USER_ANALYTICS_SORTS), page, limit, 20, count_of=users)
    return page_rows.select("rank", "id", "name", "email", "total_orders", "total_spent", "avg_order_value",
                            "last_order_date", "total_items")


def review_stats_by_product(reviews: DataFrame) -> DataFrame:
    """Per product: count and mean rating of its active reviews."""
    return (reviews.filter(F.col("is_active")).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 mean(F.sum("rating"), F.count(F.lit(1))).alias("avg_rating")))


PRODUCT_ANALYTICS_SORTS = ("rank", "id", "name", "price", "stock", "category_name", "total_sold", "total_revenue",
                           "avg_rating", "review_count")


def product_figures(products: DataFrame, categories: DataFrame, lines: DataFrame, orders: DataFrame | None,
                    reviews: DataFrame, statuses: tuple[str, ...] | None, as_written: bool = False) -> DataFrame:
    """Active products with category, sales and review figures, aggregated separately.

    ``statuses`` restricts the counted lines to orders in those statuses (None: all lines).
    With ``as_written`` the figures reproduce the shop statement's join fan-out:
    sales times max(reviews, 1) and review count times max(lines, 1).
    """
    if statuses is not None and orders is not None:
        o = orders.filter(F.col("status").isin(*statuses)).select(F.col("id").alias("_oid"))
        counted = lines.join(o, lines["order_id"] == o["_oid"]).drop("_oid")
    else:
        counted = lines
    sales = units_by_product(counted)
    revs = review_stats_by_product(reviews)
    prods = products.filter(F.col("is_active")).select("id", "name", "price", "stock", "category_id")
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    joined = (prods.join(cats, prods["category_id"] == cats["_cat_id"], "left")
              .join(sales, prods["id"] == sales["product_id"], "left")
              .join(revs.withColumnRenamed("product_id", "_rp"), F.col("id") == F.col("_rp"), "left"))
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    n_reviews = F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint")
    n_lines = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    if as_written:
        fan_r = F.greatest(n_reviews, F.lit(1))
        units, revenue, n_reviews = units * fan_r, revenue * fan_r, n_reviews * F.greatest(n_lines, F.lit(1))
    return joined.select("id", "name", "price", "stock", "category_name",
                         units.cast("bigint").alias("total_sold"),
                         revenue.cast(DEC38).alias("total_revenue"),
                         F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
                         n_reviews.alias("review_count"))


def product_analytics(products: DataFrame, categories: DataFrame, lines: DataFrame, orders: DataFrame,
                      reviews: DataFrame, sort_by: str = "total_revenue", order: str = "DESC", page=1,
                      limit=20, as_written: bool = False) -> DataFrame:
    """Paged active products with category, realised units and revenue, review count and mean rating.

    ``as_written`` keeps the shop statement's ignored status test and fan-out.
    """
    rows = product_figures(products, categories, lines, None if as_written else orders, reviews,
                           None if as_written else REALIZED, as_written)
    page_rows = paginate(rows, _sort_keys(sort_by, order, PRODUCT_ANALYTICS_SORTS), page, limit, 20,
                         count_of=products.filter(F.col("is_active")).select("id"))
    return page_rows.select("rank", "id", "name", "price", "stock", "category_name", "total_sold",
                            "total_revenue", "avg_rating", "review_count", "total_items")


def sales_report(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Booked, fully paid orders with the customer's name, newest first."""
    o = booked(orders).filter(F.col("payment_status") == "completed")
    users = accounts.select(F.col("id").alias("_uid"), F.col("name").alias("customer_name"))
    return (o.join(users, o["user_id"] == users["_uid"])
            .select(F.col("id").alias("order_id"), "customer_name", "total_amount",
                    F.col("status").alias("order_status"), "payment_status", "payment_method",
                    F.col("created_at").alias("order_date"))
            .orderBy(F.col("order_date").desc(), F.col("order_id").desc()))


def user_report(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every account with booked order count, total spend (0 when none) and mean order value."""
    per_user = _order_totals_per_user(booked(orders))
    joined = accounts.join(per_user, accounts["id"] == per_user["user_id"], "left")
    n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    spent = F.coalesce(F.col("total_spent"), F.lit(0)).cast(DEC20)
    return joined.select("id", "name", "email", F.col("created_at").alias("joined_date"),
                         n.alias("total_orders"), spent.alias("total_spent"),
                         F.coalesce(mean(F.col("total_spent"), F.col("total_orders")),
                                    F.lit(0.0)).alias("avg_order_value"))


def product_report(products: DataFrame, categories: DataFrame, lines: DataFrame, orders: DataFrame,
                   reviews: DataFrame, as_written: bool = False) -> DataFrame:
    """Active products with category, booked units and revenue and mean active rating, by revenue."""
    rows = product_figures(products, categories, lines, None if as_written else orders, reviews,
                           None if as_written else BOOKED, as_written)
    return (rows.select("id", "name", "price", "stock", F.col("category_name").alias("category"),
                        F.col("total_sold").alias("units_sold"), "total_revenue", "avg_rating")
            .orderBy(F.col("total_revenue").desc(), F.col("id").asc()))


def product_daily_sales(lines: DataFrame, orders: DataFrame, as_of=None, days: int = 30,
                        ids: DataFrame | None = None) -> DataFrame:
    """Per product and UTC order day of the last ``days``: realised units and revenue."""
    rl = realized_lines(lines, orders, to_utc(as_of) - timedelta(days=days))
    if ids is not None:
        rl = rl.join(ids.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    return (rl.groupBy("product_id", utc_date("order_created_at").alias("date"))
            .agg(F.sum("quantity").cast("bigint").alias("sold"), F.sum(line_amount()).cast(DEC20).alias("revenue")))


def product_review_stats(products: DataFrame, reviews: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per product: active review count (0 when none) and mean rating, with name and stock."""
    prods = products.select(F.col("id").alias("product_id"), "name", "stock")
    if ids is not None:
        prods = prods.join(ids.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    revs = review_stats_by_product(reviews)
    return (prods.join(revs, "product_id", "left")
            .select("product_id", "name", "stock",
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("total_reviews"), "avg_rating"))


def weekly_report(orders: DataFrame, lines: DataFrame, products: DataFrame, accounts: DataFrame,
                  as_of=None, k: int = 10) -> DataFrame:
    """Last 7 days: realised revenue and orders, new accounts and the top products by units."""
    end = to_utc(as_of)
    start = end - timedelta(days=7)
    o = realized(orders).filter(F.col("created_at") >= ts_lit(start))
    totals = o.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(DEC20).alias("total_revenue"),
                   F.count(F.lit(1)).alias("total_orders"))
    new_users = accounts.filter(F.col("created_at") >= ts_lit(start)).agg(F.count(F.lit(1)).alias("new_users"))
    sold = units_by_product(realized_lines(lines, orders, start))
    named = sold.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    best = top_k(named, [F.col("units").desc(), F.col("product_id").asc()], k)
    # k rows gathered into one array: bounded by k, sorted by rank.
    top_list = best.agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank"), F.col("product_id"), F.col("name"), F.col("units"),
        F.col("revenue").cast(DEC20).alias("revenue")))).alias("_top"))
    top_list = top_list.select(F.transform("_top", lambda s: F.struct(
        s["product_id"].alias("product_id"), s["name"].alias("name"), s["units"].alias("units"),
        s["revenue"].alias("revenue"))).alias("top_products"))
    return (totals.crossJoin(new_users).crossJoin(top_list)
            .select(ts_lit(start).alias("period_start"), ts_lit(end).alias("period_end"), "total_revenue",
                    "total_orders", "new_users", "top_products"))


def product_popularity(products: DataFrame, lines: DataFrame, orders: DataFrame, reviews: DataFrame,
                       as_of=None, days: int = 90, as_written: bool = False) -> DataFrame:
    """Popularity per active product: 10 x recent realised units + 5 x active reviews + 20 x rating.

    ``as_written`` reproduces the shop statement's line-by-review fan-out:
    10 x units x max(reviews, 1) + 5 x lines x reviews + 20 x rating.
    """
    sold = units_by_product(realized_lines(lines, orders, to_utc(as_of) - timedelta(days=days)))
    revs = reviews.filter(F.col("is_active")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    prods = products.filter(F.coalesce(F.col("is_active"), F.lit(True))).select(
        F.col("id").alias("product_id"), "average_rating")
    joined = prods.join(sold, "product_id", "left").join(revs, "product_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("decimal(38,0)")
    n_rev = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("decimal(38,0)")
    n_lines = F.coalesce(F.col("line_count"), F.lit(0)).cast("decimal(38,0)")
    rating = F.coalesce(F.col("average_rating"), F.lit(0)).cast("decimal(5,2)")
    if as_written:
        score = F.lit(10) * units * F.greatest(n_rev, F.lit(1)) + F.lit(5) * n_lines * n_rev + F.lit(20) * rating
    else:
        score = F.lit(10) * units + F.lit(5) * n_rev + F.lit(20) * rating
    return joined.select("product_id", score.cast(DEC38).alias("popularity_score"))
