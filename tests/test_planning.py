"""Retention, demand, balances and search attribution on small hand-made tables."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from conftest import table, ts
from pyspark.sql import functions as F

from shopspark.operators.attribution import search_attribution
from shopspark.operators.behaviour import customer_retention
from shopspark.operators.forecast import demand_forecast
from shopspark.sources.tables import load_shop


def test_months_without_a_purchase_are_filled_in(spark):
    orders = table(spark, "purchases", [
        {"id": k, "user_id": u, "status": s, "total_amount": Decimal("5.00"), "created_at": ts(at)} for k, (u, s, at) in enumerate([
            (1, "completed", "2025-01-31 23:59:59"), (1, "delivered", "2025-03-01 00:00:00"), (1, "delivered", "2025-03-02 00:00:00"),
            (2, "completed", "2025-01-02 00:00:00"), (3, "pending", "2025-01-02 00:00:00"), (3, "completed", "2025-03-09 00:00:00")])])
    january, march = date(2025, 1, 1), date(2025, 3, 1)
    assert sorted(tuple(r) for r in customer_retention(orders).collect()) == [
        (january, 0, 2, 2, 1.0, Decimal("10.00")), (january, 1, 2, 0, 0.0, Decimal("0.00")),
        (january, 2, 2, 1, 0.5, Decimal("10.00")), (march, 0, 1, 1, 1.0, Decimal("5.00"))]
    assert customer_retention(orders.limit(0)).collect() == []


def test_forecasts_do_better_than_the_last_weeks_and_ignore_later_orders(spark, sf_dir):
    t = load_shop(spark, sf_dir)
    for as_of in ("2026-12-01", "2026-10-06"):
        found = {r.product_id: r for r in demand_forecast(t.products, t.purchases, t.purchase_lines, as_of).collect()}
        earlier = t.purchases.filter(F.col("created_at") < F.lit(ts(as_of)))
        assert found == {r.product_id: r for r in demand_forecast(t.products, earlier, t.purchase_lines, as_of).collect()}
        after = t.purchases.filter((F.col("created_at") >= F.lit(ts(as_of))) & F.col("status").isin("delivered", "completed")
                                   & (F.col("created_at") < F.lit(ts(as_of)) + F.expr("interval 28 days")))
        real = dict(t.purchase_lines.join(after.select(F.col("id").alias("order_id")), "order_id")
                    .groupBy("product_id").agg(F.sum("quantity")).collect())
        errors = [sum((r[guess] - real.get(k, 0)) ** 2 for k, r in found.items()) for guess in ("forecast_units", "sold_units")]
        assert errors[0] < 0.9 * errors[1]


def test_products_never_sold_are_forecast_too(spark):
    products = table(spark, "products", [{"id": k, "is_active": k < 3, "stock": 1} for k in (1, 2, 3)])
    orders = table(spark, "purchases", [{"id": 1, "status": "completed", "created_at": ts("2025-01-01 00:00:00")}])
    lines = table(spark, "purchase_lines", [{"order_id": 1, "product_id": p, "quantity": 4} for p in (1, 3)])
    assert sorted(tuple(r) for r in demand_forecast(products, orders, lines, "2025-01-29").collect()) == [
        (1, 1, 4, 4.0, 3), (2, 1, 0, 0.0, 0)]
    assert [tuple(r)[2:] for r in demand_forecast(products, orders.limit(0), lines, "2025-01-29").collect()] == [(0, 0.0, 0)] * 2


def test_searches_convert_within_seven_days_across_stretches(spark):
    def call(seq, client, at, q=None, ids=(), status=200):
        body = None if q else json.dumps({"order_items": [{"product_id": i, "quantity": 1} for i in ids]})
        return {"seq": seq, "client_id": client, "ts": ts(at), "status_code": status, "method": "GET" if q else "POST",
                "path": f"/api/search?page=1&q={q}" if q else "/api/orders", "body": body}

    log = table(spark, "api_requests", [
        call(1, "a", "2025-01-01 00:00:00", "+Caf%C3%A9"), call(2, "a", "2025-01-08 00:00:00", ids=[1, 2]),  # exactly seven days later
        call(3, "a", "2025-01-08 00:00:00", "caf%C3%A9"), call(4, "a", "2025-01-15 00:00:01", ids=[1]),
        call(5, "a", "2025-01-14 00:00:00", "cafe"), call(6, "b", "2025-01-14 00:00:00", "cafe"), call(6, "b", "2025-01-14 00:00:00", "cafe"),
        call(7, "b", "2025-01-15 00:00:00", ids=["1", 2]), call(8, "b", "2025-01-15 00:00:00", ids=[1], status=400),
        call(9, "b", "2025-01-15 00:00:00", "nothing"), call(10, "b", "2025-01-15 00:00:00", "%20")])
    products = table(spark, "products", [{"id": 1, "name": "CAFÉ grinder", "is_active": True}, {"id": 2, "name": "kettle", "is_active": True},
                                         {"id": 3, "name": "cafe cup", "is_active": False}])
    assert sorted(tuple(r) for r in search_attribution(log, products).collect()) == [
        ("cafe", 2, 1, 1, 1), ("café", 2, 1, 1, 1), ("nothing", 1, 0, 0, 0)]
    assert search_attribution(log.limit(0), products).collect() == []
