"""Request processors against serial Python models of the same rules.

All requests, accounts and products here are made up for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal

from conftest import table, ts

T0 = ts("2026-06-01 00:00:00")
# Collected timestamps come back naive (in UTC, the pinned process zone).
N0 = T0.replace(tzinfo=None)


def req(seq, user, method, path, body=None, at=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return {"seq": seq, "ts": at or T0 + timedelta(seconds=seq), "client_id": f"c{user}", "user_id": user,
            "method": method, "path": path, "status_code": 200, "user_agent": "test", "body": text}


def by_seq(df):
    return {r.seq: r for r in df.collect()}


# ---------------------------------------------------------------------------
# Stock allocation
# ---------------------------------------------------------------------------

def allocate_serial(stock: dict, orders: list[tuple[int, list[tuple[int, int]]]]):
    """Serial model: in seq order, accept an order when every product covers its summed quantity."""
    left = dict(stock)
    out = {}
    for seq, items in sorted(orders):
        need: dict[int, int] = {}
        for pid, q in items:
            need[pid] = need.get(pid, 0) + q
        failed = None
        for pid, _ in items:
            if pid not in left:
                failed = (pid, "not_found")
                break
            if left[pid] < need[pid]:
                failed = (pid, "insufficient_stock")
                break
        if failed is None:
            for pid, q in need.items():
                left[pid] -= q
        out[seq] = failed
    return out, left


def _order_body(items):
    return {"order_items": [{"product_id": p, "quantity": q} for p, q in items],
            "shipping_address": {"street": "1 Test Road", "city": "Testville", "state": "TS", "zip_code": "00001",
                                 "country": "US"}, "payment_method": "credit_card"}


# ---------------------------------------------------------------------------
# Cart additions
# ---------------------------------------------------------------------------

def cart_add_serial(stock, active, existing, requests):
    lines = dict(existing)
    out = {}
    for seq, user, pid, qty in sorted(requests):
        if user is None:
            out[seq] = ("unauthenticated", None)
            continue
        if qty < 1:
            out[seq] = ("invalid", None)
            continue
        if pid not in stock or not active[pid]:
            out[seq] = ("not_found", None)
            continue
        cur = lines.get((user, pid), 0)
        if cur + qty > stock[pid]:
            out[seq] = ("insufficient_stock", None)
            continue
        lines[(user, pid)] = cur + qty
        out[seq] = (None, cur + qty)
    return out, lines


# ---------------------------------------------------------------------------
# Line and wishlist commands
# ---------------------------------------------------------------------------

def _cart_fixture(spark):
    carts = table(spark, "carts", [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}])
    lines = table(spark, "cart_lines", [
        {"id": 11, "cart_id": 1, "product_id": 1, "quantity": 2, "price": Decimal("10.00")},
        {"id": 12, "cart_id": 1, "product_id": 2, "quantity": 1, "price": Decimal("5.00")},
        {"id": 21, "cart_id": 2, "product_id": 1, "quantity": 1, "price": Decimal("10.00")}])
    products = table(spark, "products", [{"id": 1, "stock": 3, "is_active": True, "price": Decimal("10.00")},
                                         {"id": 2, "stock": 9, "is_active": False, "price": Decimal("5.00")}])
    return carts, lines, products


# ---------------------------------------------------------------------------
# Payments
# ---------------------------------------------------------------------------

def _event(seq, event_id, kind, intent, message=None):
    obj = {"id": intent, "amount": 1000}
    if message:
        obj["last_payment_error"] = {"message": message}
    payload = json.dumps({"id": event_id, "type": kind, "created": 1, "data": {"object": obj}})
    return {"seq": seq, "received_at": T0 + timedelta(minutes=seq), "event_id": event_id, "payload": payload}


def test_session_replay_couples_routes(spark):
    from shopspark.operators.sessions import cart_session_replay
    products = table(spark, "products", [{"id": 1, "stock": 5, "is_active": True, "price": Decimal("2.00")},
                                         {"id": 2, "stock": 1, "is_active": True, "price": Decimal("3.00")}])
    carts = table(spark, "carts", [{"id": 1, "user_id": 9}])
    lines = table(spark, "cart_lines", [{"id": 50, "cart_id": 1, "product_id": 2, "quantity": 1,
                                         "price": Decimal("3.00")}])
    wishes = table(spark, "wishlists", [])
    rows = [req(1, 4, "PUT", "/api/cart/items/50", {"quantity": 1}),
            req(2, 4, "POST", "/api/cart/add", {"productId": 1, "quantity": 2}),
            req(3, 4, "DELETE", "/api/cart/clear"),
            req(4, 9, "POST", "/api/cart/move-to-wishlist/50"),
            req(5, 9, "POST", "/api/wishlist/add", {"productId": 2}),
            req(6, 9, "POST", "/api/wishlist/move-to-cart/2"),
            req(7, 9, "POST", "/api/cart/add", {"productId": 2}),
            req(8, None, "POST", "/api/cart/add", {"productId": 2})]
    result = cart_session_replay(table(spark, "api_requests", rows), carts, lines, wishes, products)
    got = by_seq(result.results)
    assert [got[s].reason for s in range(1, 9)] == ["cart_not_found", None, None, None, "duplicate", None,
                                                    "insufficient_stock", "unauthenticated"]
    assert got[3].quantity == 1 and got[6].quantity == 1
    final = {(r.cart_id, r.product_id): r.quantity for r in result.tables["cart_lines"].collect()}
    assert final == {(1, 2): 1}
    assert result.tables["wishlists"].count() == 0
    assert {r.user_id for r in result.tables["carts"].collect()} == {9, 4}
