"""Hand-made cases for the reports: fan-out, popularity, segments, period bounds, low stock."""

from __future__ import annotations

from decimal import Decimal

from conftest import table, ts
from pyspark.sql import functions as F

from shopspark.operators import analytics as A
from shopspark.operators.listing import filter_period

AS_OF = ts("2027-01-01 00:00:00")


def _shop_with_fanout(spark):
    products = table(spark, "products", [{"id": 1, "name": "Kettle", "price": Decimal("10.00"), "stock": 5,
                                          "category_id": 1, "is_active": True, "average_rating": Decimal("4.00")}])
    categories = table(spark, "categories", [{"id": 1, "name": "Kitchen", "is_active": True}])
    orders = table(spark, "purchases", [
        {"id": 1, "user_id": 1, "status": "delivered", "total_amount": Decimal("20.00"),
         "created_at": ts("2026-12-20 10:00:00")},
        {"id": 2, "user_id": 1, "status": "cancelled", "total_amount": Decimal("30.00"),
         "created_at": ts("2026-12-21 10:00:00")}])
    lines = table(spark, "purchase_lines", [
        {"id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "price": Decimal("10.00")},
        {"id": 2, "order_id": 2, "product_id": 1, "quantity": 3, "price": Decimal("10.00")}])
    reviews = table(spark, "reviews", [
        {"id": i, "user_id": i, "product_id": 1, "rating": r, "is_active": True} for i, r in ((1, 5), (2, 4), (3, 3))]
        + [{"id": 4, "user_id": 4, "product_id": 1, "rating": 1, "is_active": False}])
    return products, categories, orders, lines, reviews


def test_product_analytics_counts_sales_and_reviews_apart(spark):
    products, categories, orders, lines, reviews = _shop_with_fanout(spark)
    row = A.product_analytics(products, categories, lines, orders, reviews).collect()[0]
    assert (row.total_sold, row.total_revenue, row.review_count, row.avg_rating) == (2, Decimal("20.00"), 3, 4.0)


def test_product_analytics_as_written_keeps_the_fan_out(spark):
    products, categories, orders, lines, reviews = _shop_with_fanout(spark)
    row = A.product_analytics(products, categories, lines, orders, reviews, as_written=True).collect()[0]
    assert (row.total_sold, row.total_revenue, row.review_count, row.avg_rating) == (15, Decimal("150.00"), 6, 4.0)


def test_popularity_default_and_as_written(spark):
    products, _, orders, lines, reviews = _shop_with_fanout(spark)
    realised = orders.withColumn("status", F.lit("delivered"))
    plain = A.product_popularity(products, lines, realised, reviews, AS_OF).collect()[0]
    written = A.product_popularity(products, lines, realised, reviews, AS_OF, as_written=True).collect()[0]
    assert plain.popularity_score == Decimal("145.00")
    assert written.popularity_score == Decimal("260.00")


def test_customer_segment_edges(spark):
    rows = []
    oid = 0
    for user, n in ((1, 0), (2, 1), (3, 2), (4, 5), (5, 6)):
        for _ in range(n):
            oid += 1
            rows.append({"id": oid, "user_id": user, "status": "delivered", "total_amount": Decimal("10.00"),
                         "created_at": ts("2026-12-01 00:00:00")})
    rows.append({"id": 99, "user_id": 1, "status": "pending", "total_amount": Decimal("5.00"),
                 "created_at": ts("2026-12-01 00:00:00")})
    orders = table(spark, "purchases", rows)
    got = {r.customer_type: (r.customer_count, r.avg_spent)
           for r in A.customer_segments(orders, "1y", AS_OF).collect()}
    assert got == {"new": (1, 10.0), "returning": (2, 35.0), "loyal": (1, 60.0)}


def test_period_bound_is_inclusive(spark):
    orders = table(spark, "purchases", [{"id": 1, "created_at": ts("2026-12-25 00:00:00")},
                                        {"id": 2, "created_at": ts("2026-12-24 23:59:59")},
                                        {"id": 3, "created_at": ts("2027-02-01 00:00:00")}])
    kept = {r.id for r in filter_period(orders, "7d", AS_OF).collect()}
    assert kept == {1, 3}
    assert {r.id for r in filter_period(orders, "unknown", AS_OF).collect()} == {1, 3}


def test_low_stock_threshold(spark):
    products = table(spark, "products", [{"id": 1, "stock": 10, "is_active": True},
                                         {"id": 2, "stock": 11, "is_active": True},
                                         {"id": 3, "stock": 0, "is_active": False}])
    assert [r.product_id for r in A.low_stock_products(products).collect()] == [1]


def test_user_analytics_keeps_non_buyers_with_nulls(spark):
    accounts = table(spark, "accounts", [{"id": 1, "name": "Ana", "email": "a@x.io"},
                                         {"id": 2, "name": "Bo", "email": "b@x.io"}])
    orders = table(spark, "purchases", [{"id": 1, "user_id": 1, "status": "completed",
                                         "total_amount": Decimal("12.50"), "created_at": ts("2026-01-01 00:00:00")}])
    rows = {r.id: r for r in A.user_analytics(accounts, orders).collect()}
    assert rows[2].total_orders == 0 and rows[2].total_spent is None and rows[2].avg_order_value is None
    assert rows[1].rank == 1 and rows[2].rank == 2 and rows[1].total_items == 2
    report = {r.id: r for r in A.user_report(accounts, orders).collect()}
    assert report[2].total_spent == Decimal("0.00") and report[2].avg_order_value == 0.0


def test_weekly_report_top_products_in_order(spark):
    products = table(spark, "products", [{"id": i, "name": f"P{i}"} for i in (1, 2, 3)])
    orders = table(spark, "purchases", [{"id": 1, "status": "delivered", "total_amount": Decimal("9.00"),
                                         "created_at": ts("2026-12-30 00:00:00")}])
    lines = table(spark, "purchase_lines", [
        {"id": 1, "order_id": 1, "product_id": 2, "quantity": 5, "price": Decimal("1.00")},
        {"id": 2, "order_id": 1, "product_id": 3, "quantity": 5, "price": Decimal("2.00")},
        {"id": 3, "order_id": 1, "product_id": 1, "quantity": 1, "price": Decimal("3.00")},
        {"id": 4, "order_id": 1, "product_id": 77, "quantity": 9, "price": Decimal("3.00")}])
    accounts = table(spark, "accounts", [{"id": 1, "created_at": ts("2026-12-31 00:00:00")}])
    row = A.weekly_report(orders, lines, products, accounts, AS_OF).collect()[0]
    assert row.total_orders == 1 and row.new_users == 1 and row.total_revenue == Decimal("9.00")
    assert [(p.product_id, p.units, p.revenue) for p in row.top_products] == [
        (2, 5, Decimal("5.00")), (3, 5, Decimal("10.00")), (1, 1, Decimal("3.00"))]


def test_order_history_ranks_per_user(spark):
    from shopspark.operators.views import order_history
    orders = table(spark, "purchases", [
        {"id": i, "user_id": u, "status": "pending", "total_amount": Decimal("1.00"), "created_at": at}
        for i, u, at in ((1, 1, ts("2026-01-01 00:00:00")), (2, 1, ts("2026-02-01 00:00:00")),
                         (3, 1, ts("2026-02-01 00:00:00")), (4, 2, ts("2026-01-05 00:00:00")),
                         (5, None, ts("2026-01-05 00:00:00")))])
    lines = table(spark, "purchase_lines", [{"id": 9, "order_id": 3, "product_id": 7, "quantity": 1,
                                             "price": Decimal("1.00")},
                                            {"id": 8, "order_id": 3, "product_id": 1, "quantity": 2,
                                             "price": Decimal("1.00")}])
    products = table(spark, "products", [{"id": 1, "name": "One", "images": ["a.png"]}])
    rows = {r.order_id: r for r in order_history(orders, lines, products).collect()}
    assert {k: r.rank for k, r in rows.items()} == {3: 1, 2: 2, 1: 3, 4: 1, 5: 1}
    assert [(i.line_id, i.product_name, i.images) for i in rows[3].items] == [(8, "One", ["a.png"]), (9, None, None)]
    assert rows[1].items == []
