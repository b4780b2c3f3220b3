"""Visits, recommendations, payment reconciliation and account merging on small hand-made tables."""

from __future__ import annotations

import json

from conftest import table, ts
from shopspark.operators.behaviour import bought_together, visit_funnel


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_visits_cross_midnight_and_end_after_the_pause(spark):
    def call(seq, client, at, method="GET", path="/api/products?page=1", status=200):
        return {"seq": seq, "client_id": client, "ts": ts(at), "method": method, "path": path, "status_code": status}

    log = table(spark, "api_requests", [
        call(1, "a", "2025-01-01 23:50:00"), call(2, "a", "2025-01-02 00:20:00", "POST", "/api/orders"),
        call(3, "a", "2025-01-02 00:50:01", "POST", "/api/cart/add", 400), call(1, "a", "2025-01-01 23:50:00"),
        call(4, "b", "2025-01-02 09:00:00", "POST", "/api/payments/confirm"), call(5, "B", "2025-01-02 09:00:00", path="/api/cart")])
    found = rows(visit_funnel(log))
    assert [(str(r[0]), *r[1:]) for r in found] == [("2025-01-01", 1, 1, 0, 1, 0), ("2025-01-02", 3, 0, 0, 0, 1)]
    assert rows(visit_funnel(log.limit(0))) == []


def test_only_active_products_are_recommended(spark):
    orders = table(spark, "purchases", [{"id": k, "status": s} for k, s in enumerate(["completed", "delivered", "pending"])])
    lines = table(spark, "purchase_lines", [{"order_id": o, "product_id": p} for o, p in
                                            [(0, 1), (0, 2), (0, 2), (0, 3), (1, 1), (1, 3), (2, 1), (2, 2)]])
    products = table(spark, "products", [{"id": 1, "is_active": True}, {"id": 2, "is_active": True}, {"id": 3, "is_active": False}])
    assert rows(bought_together(orders, lines, products)) == [
        (1, 1, 2, 1, 0.5), (2, 1, 1, 1, 1.0), (3, 1, 1, 2, 1.0), (3, 2, 2, 1, 0.5)]
