"""Live feeds end equal to their batch twins, across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopspark.operators import analytics as A
from shopspark.operators import search as Se
from shopspark.sources.tables import load_shop
from shopspark.streaming import live as L
from shopspark.streaming import versions
from conftest import table, ts


def split_into(src: str, folder: str, order: str, parts: int, first: int, upto: int, prefix: str = "part") -> None:
    """Write parts ``first`` .. ``upto - 1`` of the table at ``src``, in ``order`` order, as files of ``folder``."""
    data = pq.read_table(src)
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    size = -(-data.num_rows // parts)
    for i in range(first, upto):
        pq.write_table(data.slice(i * size, size), f"{folder}/{prefix}-{i:03d}.parquet")


@pytest.fixture()
def dirs():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_popular_searches_stream_equals_batch(spark, sf_dir, dirs):
    source, work = dirs
    t = load_shop(spark, sf_dir)
    split_into(f"{sf_dir}/api_requests.parquet", source, "seq", 3, 0, 1)
    stream = L.stream_folder(spark, source, "api_requests", max_files=1).dropDuplicates(["seq"])
    L.run_search_counts(stream, work)
    split_into(f"{sf_dir}/api_requests.parquet", source, "seq", 3, 1, 3)
    stream = L.stream_folder(spark, source, "api_requests", max_files=1).dropDuplicates(["seq"])
    L.run_search_counts(stream, work)
    live = Se.popular_searches(L.latest_batch(spark, f"{work}/counts"))
    batch = Se.popular_searches(Se.track_searches(Se.search_terms(t.api_requests)))
    assert _rows(live) == _rows(batch)


def test_alerts_and_change_feed_append_once(spark, sf_dir, dirs):
    source, work = dirs
    split_into(f"{sf_dir}/products.parquet", source, "id", 3, 0, 2)
    L.run_append(L.inventory_alerts(L.stream_folder(spark, source, "products", max_files=1)), work)
    split_into(f"{sf_dir}/products.parquet", source, "id", 3, 2, 3)
    L.run_append(L.inventory_alerts(L.stream_folder(spark, source, "products", max_files=1)), work)
    L.run_append(L.inventory_alerts(L.stream_folder(spark, source, "products", max_files=1)), work)
    got = spark.read.parquet(f"{work}/sink")
    want = L.inventory_alerts(load_shop(spark, sf_dir).products)
    assert _rows(got) == _rows(want)


def test_dashboard_and_product_feed_equal_batch(spark, sf_dir, dirs):
    source, work = dirs
    t = load_shop(spark, sf_dir)
    split_into(f"{sf_dir}/purchases.parquet", source, "updated_at", 3, 0, 3)
    L.run_dashboard(L.stream_folder(spark, source, "purchases", max_files=1), t.purchase_lines, t.products, t.accounts, work)
    live = L.latest_batch(spark, f"{work}/dashboard").collect()[0]
    batch = L.dashboard(t.purchases, t.purchase_lines, t.products, t.accounts).collect()[0]
    assert live == batch
    source2, work2 = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_into(f"{sf_dir}/purchase_lines.parquet", source2, "id", 3, 0, 3)
    # The middle part arrives a second time; each line still counts once.
    split_into(f"{sf_dir}/purchase_lines.parquet", source2, "id", 3, 1, 2, prefix="again")
    L.run_product_analytics(L.stream_folder(spark, source2, "purchase_lines", max_files=1), t.purchases, work2)
    view = L.product_analytics_view(spark, work2, t.products, t.reviews)
    daily = A.product_daily_sales(t.purchase_lines, t.purchases).join(
        A.product_review_stats(t.products, t.reviews).select("product_id", "total_reviews", "avg_rating"),
        "product_id", "left")
    assert _rows(view) == _rows(daily.select(*view.columns))


def test_change_feed_payloads(spark, sf_dir, dirs):
    import json

    source, work = dirs
    t = load_shop(spark, sf_dir)
    split_into(f"{sf_dir}/products.parquet", source, "id", 2, 0, 2)
    products = L.stream_folder(spark, source, "products", max_files=1)
    orders_src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_into(f"{sf_dir}/purchases.parquet", orders_src, "id", 2, 0, 2)
    L.run_append(L.change_feed(L.stream_folder(spark, orders_src, "purchases", max_files=1), products), work)
    L.run_append(L.change_feed(L.stream_folder(spark, orders_src, "purchases", max_files=1), products), work)
    events = spark.read.parquet(f"{work}/sink")
    assert events.filter("entity = 'product'").count() == t.products.count()
    assert events.filter("entity = 'order'").count() == t.purchases.count()
    sample = events.filter("entity = 'order'").orderBy("entity_id").first()
    order = t.purchases.filter(f"id = {sample.entity_id}").first()
    body = json.loads(sample.payload, parse_float=Decimal)
    assert set(body) == set(t.purchases.columns)
    assert body["total_amount"] == order.total_amount
    assert body["created_at"].endswith("Z") and body["created_at"][:19] == order.created_at.isoformat()[:19]


def test_dashboard_subtracts_former_states(spark, dirs, monkeypatch):
    """Made-up orders that are sold, cancelled, repeated and dated back, in one file per batch and with a restart."""
    monkeypatch.setattr(versions, "MERGE_BATCHES", 2)
    source, work = dirs
    products = table(spark, "products", [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}])
    lines = table(spark, "purchase_lines", [{"id": i, "order_id": i, "product_id": 1 + i % 2, "quantity": i,
                                             "price": Decimal(1)} for i in range(1, 9)])
    accounts = table(spark, "accounts", [{"id": 1}])

    def order(i, status, day, created=None):
        return {"id": i, "user_id": 1, "status": status, "total_amount": Decimal(i),
                "created_at": created or ts(f"2026-01-{i + 9} 00:00:00"), "updated_at": ts(f"2026-02-{day:02d} 00:00:00")}

    first = [order(i, "delivered", 1) for i in range(1, 8)]
    second = [order(7, "cancelled", 3), order(6, "delivered", 1), order(8, "pending", 3)]
    third = [order(8, "completed", 4, ts("2025-01-01 00:00:00")), order(7, "delivered", 2), order(1, None, 5)]
    for rows in (first, second, third):
        table(spark, "purchases", rows).coalesce(1).write.mode("append").parquet(source)
        L.run_dashboard(L.stream_folder(spark, source, "purchases", max_files=1), lines, products, accounts, work)
    final = {o["id"]: o for o in sorted(first + second + third, key=lambda o: o["updated_at"])}
    assert final[7]["status"] == "cancelled"
    want = L.dashboard(table(spark, "purchases", list(final.values())), lines, products, accounts).collect()
    assert L.latest_batch(spark, f"{work}/dashboard").collect() == want
    assert [r.order_id for r in want[0].recent_orders] == [7, 6, 5, 4, 3]


def test_product_feed_forgets_old_periods(spark, dirs, monkeypatch):
    """Made-up lines of two periods: the figures stay right, and the first period leaves the state."""
    monkeypatch.setattr(versions, "MERGE_BATCHES", 2)
    source, work = dirs
    orders = table(spark, "purchases", [
        {"id": i, "status": "delivered", "created_at": ts(f"2026-{'01' if i < 50 else '06'}-{1 + i % 20:02d} 10:00:00")}
        for i in range(100)])
    held = []
    for part, as_of in ((range(0, 40), "2026-01-25"), (range(20, 50), "2026-01-25"), (range(50, 90), "2026-06-25"),
                        (range(60, 100), "2026-06-25")):
        table(spark, "purchase_lines", [{"id": i, "order_id": i, "product_id": i % 3, "quantity": 1, "price": Decimal(2)}
                                        for i in part]).coalesce(1).write.mode("append").parquet(source)
        query = L.run_product_analytics(L.stream_folder(spark, source, "purchase_lines", max_files=1), orders, work, as_of)
        held.append(max(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]))
    assert held[1] == 50 and held[3] == 50
    lines = table(spark, "purchase_lines", [{"id": i, "order_id": i, "product_id": i % 3, "quantity": 1,
                                             "price": Decimal(2)} for i in range(100)])
    live = L.product_analytics_view(spark, work, table(spark, "products", []), table(spark, "reviews", []), "2026-06-25")
    want = A.product_daily_sales(lines, orders, "2026-06-25")
    assert _rows(live.select(*want.columns)) == _rows(want)


def test_product_feed_keeps_only_line_ids_in_state(spark, dirs):
    """Made-up lines, one file per batch: figures add up over batches and a restart, without batches that hold no data."""
    source, work = dirs
    orders = table(spark, "purchases", [{"id": i, "status": "completed", "created_at": ts(f"2026-12-{10 + i % 3} 10:00:00")}
                                        for i in range(12)])
    products = [1, 2, None]
    lines = [{"id": i, "order_id": i, "product_id": products[i % 3 - i // 9], "quantity": None if i == 4 else i, "price": Decimal(2)}
             for i in range(12)]
    for part in (lines[:5], lines[3:9], lines[8:]):
        table(spark, "purchase_lines", part).coalesce(1).write.mode("append").parquet(source)
        query = L.run_product_analytics(L.stream_folder(spark, source, "purchase_lines", max_files=1), orders, work)
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    assert sorted(name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()) == ["0", "1", "2"]
    live = L.product_analytics_view(spark, work, table(spark, "products", []), table(spark, "reviews", []))
    want = A.product_daily_sales(table(spark, "purchase_lines", lines), orders)
    assert _rows(live.select(*want.columns)) == _rows(want)


def test_feed_takes_many_files_in_one_batch(spark, sf_dir, dirs):
    source, work = dirs
    os.makedirs(f"{source}/products.parquet")
    split_into(f"{sf_dir}/products.parquet", f"{source}/products.parquet", "id", 4, 0, 4)
    L.run_append(L.inventory_alerts(L.stream_table(spark, source, "products")), work)
    assert [name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()] == ["0"]
    low = spark.read.parquet(f"{sf_dir}/products.parquet").where("stock <= 10").count()
    assert spark.read.parquet(f"{work}/sink").count() == low


def test_truncated_delivery_is_settled_once_it_arrives_whole(spark, dirs):
    """Made-up deliveries: the first is cut off, its repetition is whole, and a third one must change nothing."""
    source, work = dirs
    payments = table(spark, "payments", [{"id": 1, "order_id": 7, "transaction_id": "pi_1", "status": "pending"}])
    orders = table(spark, "purchases", [{"id": 7, "status": "pending", "payment_status": "pending"}])
    whole = '{"type": "payment_intent.succeeded", "data": {"object": {"id": "pi_1"}}}'
    for seq, payload in enumerate((whole[:40], whole, whole), 1):
        table(spark, "gateway_events", [{"seq": seq, "event_id": "evt_1", "payload": payload,
                                         "received_at": ts(f"2026-01-0{seq} 00:00:00")}]).coalesce(1).write.mode("append").parquet(source)
        L.run_payment_settlement(L.stream_folder(spark, source, "gateway_events"), payments, orders, work)
    row = L.settlement_view(spark, work, payments, orders).first()
    assert (row.payment_status, row.processed_at.day, row.order_status) == ("completed", 2, "processing")
    assert spark.read.parquet(f"{work}/transitions").count() == 1
    assert spark.read.parquet(f"{work}/seen").where("event_id = 'evt_1'").count() == 1
