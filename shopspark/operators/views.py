"""Nested read models: carts, wishlists and orders as the shop shows them.

Child rows are grouped per parent (a cart's lines, an order's lines) and
nested with ``collect_list(struct)``; each list is bounded by its parent's
own rows. Sorted nesting uses a leading sort key inside the struct and
``sort_array``, then drops the key with ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.operators.listing import filter_by_spec, sort_columns
from shopspark.operators.ordering import paginate, rank_within
from shopspark.sources import requests as R


def _desc_key(c: Column) -> Column:
    """A key that sorts ``c`` descending with nulls last under ascending ``sort_array``."""
    return F.struct(c.isNull().alias("n"), (-F.unix_micros(c)).alias("v"))


def one_cart_per_user(carts: DataFrame) -> DataFrame:
    """The account's cart: the lowest cart id of each user."""
    return carts.groupBy("user_id").agg(F.min("id").alias("cart_id"))


def cart_view(accounts: DataFrame, carts: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every account's cart: lines newest first, inactive products blanked, totals over sellable lines."""
    prods = products.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"),
                            F.col("is_active").alias("_active"), F.col("stock").alias("_stock"))
    lines = cart_lines.join(prods, cart_lines["product_id"] == prods["_pid"], "left")
    sellable = F.coalesce(F.col("_active"), F.lit(False)) & (F.col("_stock") >= F.col("quantity"))
    item = F.struct(
        _desc_key(F.col("added_at")).alias("k1"), (-F.col("id")).alias("k2"),
        F.col("id").alias("line_id"), F.col("product_id"),
        F.when(F.col("_active"), F.col("_pname")).alias("product_name"),
        F.col("quantity"), F.col("price"))
    per_cart = lines.groupBy("cart_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.coalesce(F.sum(F.when(sellable, F.col("price") * F.col("quantity"))), F.lit(0)).alias("_total"),
        F.count_if(sellable).cast("int").alias("_count"))
    owned = one_cart_per_user(carts)
    users = accounts.select(F.col("id").alias("user_id"))
    joined = users.join(owned, "user_id", "left").join(per_cart, "cart_id", "left")
    items = F.transform(F.coalesce(F.col("_items"), F.array()), lambda s: F.struct(
        s["line_id"].alias("line_id"), s["product_id"].alias("product_id"), s["product_name"].alias("product_name"),
        s["quantity"].alias("quantity"), s["price"].alias("price")))
    return joined.select(
        "user_id", "cart_id", items.alias("items"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("int").alias("item_count"))


def line_totals(cart_lines: DataFrame) -> DataFrame:
    """Per cart: sum of price x quantity and number of lines."""
    return cart_lines.groupBy("cart_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("_total"),
        F.count(F.lit(1)).cast("int").alias("_count"))


def cart_totals(carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Recomputed cached totals for every cart, with ``stale`` when the stored values differ."""
    joined = carts.join(line_totals(cart_lines), carts["id"] == F.col("cart_id"), "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast("decimal(20,2)"))
    count = F.coalesce(F.col("_count"), F.lit(0))
    stale = (F.col("total_amount").isNull() | F.col("item_count").isNull()
             | (F.col("total_amount") != total) | (F.col("item_count") != count))
    return joined.select(F.col("id").alias("cart_id"), total.alias("total_amount"), count.cast("int").alias("item_count"),
                         stale.alias("stale"))


def refresh_carts(carts: DataFrame, cart_lines: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The carts table with recomputed ``total_amount`` and ``item_count``.

    With ``only`` (a frame of cart ids), only those carts are recomputed; the
    others keep their stored values. Where ``only`` has ``ts``, the time of
    the change, it also becomes the cart's ``updated_at`` if it is later.
    """
    totals = line_totals(cart_lines)
    if only is not None:
        at = F.max("ts") if "ts" in only.columns else F.lit(None).cast("timestamp")
        totals = totals.join(only.groupBy("cart_id").agg(at.alias("_changed_at")), "cart_id", "right")
        changed = F.col("cart_id").isNotNull()
    else:
        totals = totals.withColumn("_changed_at", F.lit(None).cast("timestamp"))
        changed = F.lit(True)
    joined = carts.join(totals, carts["id"] == totals["cart_id"], "left")
    new_total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(10,2)")
    new_count = F.coalesce(F.col("_count"), F.lit(0)).cast("int")
    cols = []
    for name in carts.columns:
        if name == "total_amount":
            cols.append(F.when(changed, new_total).otherwise(F.col("total_amount")).alias(name))
        elif name == "item_count":
            cols.append(F.when(changed, new_count).otherwise(F.col("item_count")).alias(name))
        elif name == "updated_at":
            cols.append(F.greatest(carts[name], F.col("_changed_at")).alias(name))
        else:
            cols.append(carts[name])
    return joined.select(*cols)


def wishlist_view(wishlists: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every wishlist entry with product and category, ranked newest first per user."""
    prods = products.filter(F.col("is_active")).select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name"), "price", "category_id")
    cats = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    ranked = rank_within(wishlists, ["user_id"], [F.col("added_at").desc_nulls_last(), F.col("id").desc()], "_r")
    return (ranked.join(prods, ranked["product_id"] == prods["_pid"], "left")
            .join(cats, F.col("category_id") == F.col("_cid"), "left")
            .select(F.col("id").alias("wishlist_id"), "user_id", "product_id", F.col("_r").cast("int").alias("rank"),
                    "product_name", "price", "category_name", "added_at"))


def _order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    prods = products.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"), F.col("images").alias("_img"))
    return (lines.join(prods, lines["product_id"] == prods["_pid"], "left")
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("id").alias("line_id"), "product_id", F.col("_pname").alias("product_name"),
                F.col("_img").alias("images"), "quantity", "price"))).alias("items")))


def order_history(orders: DataFrame, lines: DataFrame, products: DataFrame,
                  user_ids: DataFrame | None = None) -> DataFrame:
    """Every order newest first per user, with its lines and the products' names and images."""
    o = orders if user_ids is None else orders.join(
        user_ids.select(F.col("user_id")).distinct(), "user_id", "left_semi")
    ln = lines if user_ids is None else lines.join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    ranked = rank_within(o, ["user_id"], [F.col("created_at").desc(), F.col("id").desc()], "_r")
    items = _order_items(ln, products)
    return (ranked.join(items, ranked["id"] == items["order_id"], "left")
            .select(F.col("id").alias("order_id"), "user_id", F.col("_r").cast("int").alias("rank"),
                    "status", "total_amount", "created_at",
                    F.coalesce(F.col("items"), F.array().cast(items.schema["items"].dataType)).alias("items")))


def order_detail(api_requests: DataFrame, orders: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Answer order-detail requests: ok for the owner or an admin, else not_found or forbidden."""
    reqs = R.route_requests(api_requests, "GET", "/api/orders/[0-9]+").select(
        "seq", F.col("user_id").alias("requester"), R.path_id().alias("order_id"))
    admins = accounts.filter(F.col("role") == "admin").select(F.col("id").alias("_admin"))
    o = orders.select(F.col("id").alias("_oid"), F.col("user_id").alias("_owner"), "total_amount")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines")).withColumnRenamed("order_id", "_loid")
    buyers = accounts.select(F.col("id").alias("_bid"), F.col("name").alias("_bname"), F.col("email").alias("_bemail"))
    j = (reqs.join(o, reqs["order_id"] == o["_oid"], "left")
         .join(admins, F.col("requester") == F.col("_admin"), "left")
         .join(counts, F.col("order_id") == F.col("_loid"), "left")
         .join(buyers, F.col("_owner") == F.col("_bid"), "left"))
    outcome = (F.when(F.col("requester").isNull(), "unauthenticated")
               .when(F.col("_oid").isNull(), "not_found")
               .when((F.col("_owner") != F.col("requester")) & F.col("_admin").isNull(), "forbidden")
               .otherwise("ok"))
    ok = outcome == "ok"
    return j.select("seq", "order_id", outcome.alias("outcome"),
                    F.when(ok, F.col("_bname")).alias("buyer_name"), F.when(ok, F.col("_bemail")).alias("buyer_email"),
                    F.when(ok, F.coalesce(F.col("_lines"), F.lit(0))).cast("bigint").alias("line_count"),
                    F.when(ok, F.col("total_amount")).alias("total_amount"))


def list_orders(orders: DataFrame, lines: DataFrame, accounts: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Admin order listing: filter, sort and page orders first, then attach buyer and line count."""
    matched = filter_by_spec(orders, spec)
    page = paginate(matched, sort_columns(matched, spec.get("sort"), "-created_at"), spec.get("page", 1),
                    spec.get("limit", 10), 10)
    ids = page.select(F.col("id").alias("order_id"))
    counts = (lines.join(F.broadcast(ids), "order_id", "left_semi")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")))
    buyers = accounts.join(F.broadcast(page.select(F.col("user_id").alias("id")).distinct()), "id", "left_semi").select(
        F.col("id").alias("_bid"), F.col("name").alias("buyer_name"))
    return (page.join(F.broadcast(counts), page["id"] == counts["order_id"], "left")
            .join(F.broadcast(buyers), page["user_id"] == buyers["_bid"], "left")
            .select("rank", F.col("id").alias("order_id"), "user_id", "buyer_name", "total_amount", "created_at",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "total_items",
                    "total_pages"))
