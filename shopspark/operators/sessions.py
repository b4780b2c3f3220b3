"""Replay every cart and wishlist request of each user together, in arrival order.

The single-route processors in ``carts`` assume that only their own route
changes the state they read. Replaying all routes together couples them: an
add creates the cart a later quantity change needs, a move to the wishlist
makes a later wishlist add a duplicate, and so on. Requests of different users
never interact, so the replay is a fold keyed by user: the user's stored cart,
lines and wishes are streamed in first, then the requests in seq order
(:func:`sequential.keyed_fold`). Memory per task is bounded by one user's
cart and wishlist, not by the number of requests.

Product facts (existence, active flag, stock, price) and request validation
are joined and computed in Spark before the fold; only the ordered state
changes run in Python.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators.commands import CommandResult, first_reason, materialize, next_ids
from shopspark.operators.views import refresh_carts
from shopspark.sources import requests as R

CART_LIFETIME = timedelta(days=7)

# Routes of the replay: action name, method, route pattern.
ROUTES = (
    ("cart_add", "POST", "/api/cart/add"),
    ("cart_set_quantity", "PUT", "/api/cart/items/[^/]+"),
    ("cart_remove", "DELETE", "/api/cart/items/[^/]+"),
    ("cart_clear", "DELETE", "/api/cart/clear"),
    ("cart_move_to_wishlist", "POST", "/api/cart/move-to-wishlist/[^/]+"),
    ("wishlist_add", "POST", "/api/wishlist/add"),
    ("wishlist_remove", "DELETE", "/api/wishlist/[^/]+"),
    ("wishlist_move_to_cart", "POST", "/api/wishlist/move-to-cart/[^/]+"),
)
_LINE_ROUTES = ("cart_set_quantity", "cart_remove", "cart_move_to_wishlist")

OUT_SCHEMA = ("kind string, user_id long, seq long, action string, accepted boolean, reason string, cart_id long, "
              "line_id long, product_id long, quantity int, price decimal(10,2), at timestamp")


def _requests(api_requests: DataFrame) -> DataFrame:
    """All replayed requests, each seq once, with action, ids, quantity and a static reason."""
    conds = None
    for action, method, pattern in ROUTES:
        c = (F.col("method") == method) & R.route().rlike(f"^(?:{pattern})\\z")
        conds = F.when(c, F.lit(action)) if conds is None else conds.when(c, F.lit(action))
    rows = api_requests.withColumn("action", conds).filter(F.col("action").isNotNull()).dropDuplicates(["seq"])
    v = R.body()
    qty_type = R.field_type(v, "$.quantity")
    add_qty = F.when(qty_type.isNull() | (qty_type == "VOID"), F.lit(1)).otherwise(R.json_int(v, "$.quantity"))
    quantity = (F.when(F.col("action") == "cart_add", add_qty)
                .when(F.col("action") == "cart_set_quantity", R.json_int(v, "$.quantity"))
                .when(F.col("action") == "wishlist_move_to_cart", F.lit(1)))
    product = (F.when(F.col("action").isin("cart_add", "wishlist_add"), R.json_int(v, "$.productId"))
               .when(F.col("action").isin("wishlist_remove", "wishlist_move_to_cart"), R.path_id()))
    line = F.when(F.col("action").isin(*_LINE_ROUTES), R.path_id())
    malformed = (F.col("action") != "cart_clear") & F.col("body").isNotNull() & v.isNull()
    rows = rows.select("seq", "ts", "user_id", "action", product.alias("product_id"), line.alias("line_id"),
                       quantity.cast("bigint").alias("quantity"), malformed.alias("_malformed"))
    invalid = ((F.col("action") == "cart_add") & (F.col("quantity").isNull() | (F.col("quantity") < 1))) | (
        (F.col("action") == "cart_set_quantity") & (F.col("quantity").isNull() | (F.col("quantity") < 0)))
    static = first_reason((F.col("_malformed"), "malformed"), (F.col("user_id").isNull(), "unauthenticated"),
                          (invalid, "invalid"))
    return rows.withColumn("static", static).drop("_malformed")


def _num(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return x


def _int(x):
    x = _num(x)
    return None if x is None else int(x)


def _step(rec: dict, st: dict):
    kind = rec["kind"]
    if kind == "cart":
        st["cart"] = _int(rec["cart_id"])
        return st, []
    if kind == "line":
        lid = _int(rec["line_id"])
        st["lines"][lid] = {"product": _int(rec["product_id"]), "qty": _int(rec["quantity"]), "price": rec["price"],
                            "at": rec["at"], "cart": _int(rec["cart_id"])}
        return st, []
    if kind == "wish":
        st["wishes"][_int(rec["product_id"])] = {"id": _int(rec["line_id"]), "at": rec["at"]}
        return st, []
    seq, action, uid = _int(rec["seq"]), rec["action"], _int(rec["user_id"])
    reason, qty_out, line_out = _num(rec["static"]), None, _int(rec["line_id"])
    pid = _int(rec["product_id"])
    if reason is None:
        reason, qty_out, line_out, pid = _apply(rec, st, action, seq, pid)
    row = {"kind": "result", "user_id": uid, "seq": seq, "action": action, "accepted": reason is None,
           "reason": reason, "cart_id": st["cart"], "line_id": line_out, "product_id": pid, "quantity": qty_out,
           "price": None, "at": None}
    return st, [row]


def _by_product(st: dict, pid):
    for lid, line in st["lines"].items():
        if line["product"] == pid:
            return lid, line
    return None, None


def _add(rec: dict, st: dict, seq: int, pid, qty: int):
    """The cart-add rule; returns (reason, line quantity, line id)."""
    if not rec["p_active"]:
        return "not_found", None, None
    lid, line = _by_product(st, pid)
    current = line["qty"] if line else 0
    if current + qty > _int(rec["p_stock"]):
        return "insufficient_stock", None, None
    if st["cart"] is None:
        st["cart"] = _int(rec["cart_base"]) + seq
        st["created_at"] = rec["ts"]
    if line is None:
        lid = _int(rec["line_base"]) + seq
        line = {"product": pid, "qty": 0, "price": rec["p_price"], "at": rec["ts"], "cart": st["cart"]}
        st["lines"][lid] = line
    line["qty"] = current + qty
    line["price"] = rec["p_price"]
    st["touched"] = True
    return None, line["qty"], lid


def _apply(rec: dict, st: dict, action: str, seq: int, pid):
    qty = _int(rec["quantity"])
    lid = _int(rec["line_id"])
    if action == "cart_add":
        reason, q, line = _add(rec, st, seq, pid, qty)
        return reason, q, line, pid
    if action == "wishlist_add":
        if not rec["p_active"]:
            return "not_found", None, None, pid
        if pid in st["wishes"]:
            return "duplicate", None, None, pid
        st["wishes"][pid] = {"id": _int(rec["wish_base"]) + seq, "at": rec["ts"]}
        return None, None, None, pid
    if action == "wishlist_remove":
        if pid not in st["wishes"]:
            return "not_found", None, None, pid
        del st["wishes"][pid]
        return None, None, None, pid
    if action == "wishlist_move_to_cart":
        if pid not in st["wishes"]:
            return "not_in_wishlist", None, None, pid
        reason, q, line = _add(rec, st, seq, pid, 1)
        if reason is None:
            del st["wishes"][pid]
        return reason, q, line, pid
    if st["cart"] is None:
        return "cart_not_found", None, lid, pid
    if action == "cart_clear":
        removed = len(st["lines"])
        st["lines"].clear()
        st["touched"] = True
        return None, removed, None, None
    line = st["lines"].get(lid)
    if line is None or line["cart"] != st["cart"]:
        return "item_not_found", None, lid, pid
    pid = line["product"]
    if action == "cart_remove":
        del st["lines"][lid]
        st["touched"] = True
        return None, None, lid, pid
    if action == "cart_set_quantity":
        if not rec["p_exists"]:
            return "item_not_found", None, lid, pid
        if _int(rec["p_stock"]) < qty:
            return "insufficient_stock", None, lid, pid
        if qty == 0:
            del st["lines"][lid]
        else:
            line["qty"] = qty
        st["touched"] = True
        return None, qty, lid, pid
    if pid in st["wishes"]:
        return "already_in_wishlist", None, lid, pid
    st["wishes"][pid] = {"id": _int(rec["wish_base"]) + seq, "at": rec["ts"]}
    del st["lines"][lid]
    st["touched"] = True
    return None, None, lid, pid


def _init(rec: dict) -> dict:
    return {"cart": None, "lines": {}, "wishes": {}, "touched": False, "created_at": None}


def _finish(key: tuple, st: dict) -> list[dict]:
    uid = _int(key[0])
    rows = []
    for lid, line in st["lines"].items():
        rows.append({"kind": "line", "user_id": uid, "seq": None, "action": None, "accepted": None, "reason": None,
                     "cart_id": line["cart"], "line_id": lid, "product_id": line["product"], "quantity": line["qty"],
                     "price": line["price"], "at": line["at"]})
    for pid, wish in st["wishes"].items():
        rows.append({"kind": "wish", "user_id": uid, "seq": None, "action": None, "accepted": None, "reason": None,
                     "cart_id": None, "line_id": wish["id"], "product_id": pid, "quantity": None, "price": None,
                     "at": wish["at"]})
    if st["cart"] is not None:
        rows.append({"kind": "cart", "user_id": uid, "seq": None, "action": None, "accepted": st["touched"],
                     "reason": None, "cart_id": st["cart"], "line_id": None, "product_id": None, "quantity": None,
                     "price": None, "at": st["created_at"]})
    return rows


def cart_session_replay(api_requests: DataFrame, carts: DataFrame, cart_lines: DataFrame, wishlists: DataFrame,
                        products: DataFrame) -> CommandResult:
    """Replay all cart and wishlist requests per user in seq order; return outcomes and final tables."""
    from shopspark.operators.sequential import keyed_fold
    reqs = _requests(api_requests).filter(F.col("user_id").isNotNull())
    anonymous = _requests(api_requests).filter(F.col("user_id").isNull())
    users = reqs.select("user_id").distinct()
    owned = carts.groupBy("user_id").agg(F.min("id").alias("cart_id")).join(users, "user_id", "left_semi")
    line_facts = cart_lines.select(F.col("id").alias("_lid"), F.col("product_id").alias("_lpid"))
    prods = products.select(F.col("id").alias("_pid"), F.lit(True).alias("p_exists"),
                            F.coalesce(F.col("is_active"), F.lit(False)).alias("p_active"),
                            F.col("stock").alias("p_stock"), F.col("price").alias("p_price"))
    reqs = (reqs.join(line_facts, F.col("line_id") == F.col("_lid"), "left")
            .join(prods, F.coalesce(F.col("product_id"), F.col("_lpid")) == F.col("_pid"), "left")
            .withColumn("p_exists", F.coalesce("p_exists", F.lit(False)))
            .withColumn("p_active", F.coalesce("p_active", F.lit(False))))
    bases = (next_ids(carts).withColumnRenamed("_base", "cart_base")
             .crossJoin(next_ids(cart_lines).withColumnRenamed("_base", "line_base"))
             .crossJoin(next_ids(wishlists).withColumnRenamed("_base", "wish_base")))
    cols = ["kind", "user_id", "phase", "order", "seq", "ts", "action", "cart_id", "line_id", "product_id", "quantity",
            "price", "at", "static", "p_exists", "p_active", "p_stock", "p_price"]

    def shape(df, **exprs):
        return df.select(*[exprs.get(c, F.lit(None)).alias(c) for c in cols])

    req_rows = shape(reqs, kind=F.lit("req"), user_id=F.col("user_id"), phase=F.lit(3), order=F.col("seq"),
                     seq=F.col("seq"), ts=F.col("ts"), action=F.col("action"), line_id=F.col("line_id"),
                     product_id=F.col("product_id"), quantity=F.col("quantity"), static=F.col("static"),
                     p_exists=F.col("p_exists"), p_active=F.col("p_active"), p_stock=F.col("p_stock"),
                     p_price=F.col("p_price"))
    cart_rows = shape(owned, kind=F.lit("cart"), user_id=F.col("user_id"), phase=F.lit(0), order=F.col("cart_id"),
                      cart_id=F.col("cart_id"))
    stored_lines = cart_lines.join(owned, "cart_id")
    line_rows = shape(stored_lines, kind=F.lit("line"), user_id=F.col("user_id"), phase=F.lit(1), order=F.col("id"),
                      cart_id=F.col("cart_id"), line_id=F.col("id"), product_id=F.col("product_id"),
                      quantity=F.col("quantity"), price=F.col("price"), at=F.col("added_at"))
    wish_rows = shape(wishlists.join(users, "user_id", "left_semi"), kind=F.lit("wish"), user_id=F.col("user_id"),
                      phase=F.lit(2), order=F.col("id"), line_id=F.col("id"), product_id=F.col("product_id"),
                      at=F.col("added_at"))
    stream = (req_rows.unionByName(cart_rows, allowMissingColumns=False).unionByName(line_rows)
              .unionByName(wish_rows)
              .withColumn("p_price", F.col("p_price").cast("decimal(10,2)"))
              .withColumn("price", F.col("price").cast("decimal(10,2)"))
              .crossJoin(F.broadcast(bases)))
    out = materialize(keyed_fold(stream, ["user_id"], ["phase", "order"], OUT_SCHEMA, _step, _init, _finish))
    results = (out.filter(F.col("kind") == "result")
               .select("seq", "user_id", "action", "accepted", "reason", "product_id", "line_id", "quantity")
               .unionByName(anonymous.select("seq", "user_id", "action", F.lit(False).alias("accepted"),
                                             F.col("static").alias("reason"), "product_id", "line_id",
                                             F.lit(None).cast("int").alias("quantity"))))
    touched_users = users.select("user_id")
    new_lines = (cart_lines.join(owned.select("cart_id"), "cart_id", "left_anti")
                 .unionByName(out.filter(F.col("kind") == "line").select(
                     F.col("line_id").alias("id"), "cart_id", "product_id", "quantity", "price",
                     F.col("at").alias("added_at"), F.col("at").alias("created_at"), F.col("at").alias("updated_at"))))
    new_wishes = (wishlists.join(touched_users, "user_id", "left_anti")
                  .unionByName(out.filter(F.col("kind") == "wish").select(
                      F.col("line_id").alias("id"), "user_id", "product_id", F.col("at").alias("added_at"),
                      F.col("at").alias("created_at"), F.col("at").alias("updated_at"))))
    final_carts = out.filter(F.col("kind") == "cart")
    created = (final_carts.join(carts.select(F.col("id").alias("cart_id")), "cart_id", "left_anti")
               .select(F.col("cart_id").alias("id"), "user_id", F.lit(None).cast("string").alias("session_id"),
                       (F.col("at") + F.expr(f"INTERVAL {CART_LIFETIME.days} DAYS")).alias("expires_at"),
                       F.lit(0).cast("decimal(10,2)").alias("total_amount"), F.lit(0).alias("item_count"),
                       F.col("at").alias("created_at"), F.col("at").alias("updated_at")))
    changed = final_carts.filter("accepted").select("cart_id")
    new_carts = refresh_carts(carts.unionByName(created), new_lines, changed)
    return CommandResult(results, {"carts": new_carts, "cart_lines": new_lines, "wishlists": new_wishes})
