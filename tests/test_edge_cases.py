"""Odd but possible input: huge numbers, other scripts, truncated deliveries, tables stored as folders.

All requests, products and deliveries here are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

import pytest
from conftest import table
from test_commands import by_seq, req

from shopspark.functions.text import contains_folded, fold_literal
from shopspark.operators.replay import listing_request_replay
from shopspark.operators.search_replay import search_request_replay
from shopspark.plans import catalog, live

HUGE = 9223372036854775807
ADDRESS = {"street": "1 Main", "city": "A", "state": "B", "zip_code": "1", "country": "C"}


@pytest.mark.parametrize("text", ["ガラス", "ที่นอน", "पानी", "Straße", "ΟΔΟΣ", "Crème\nbrûlée", "한국어", "Ёлка", "İzmir"])
def test_every_text_finds_itself(spark, text):
    df = spark.createDataFrame([(text,)], "name string")
    assert df.filter(contains_folded("name", text)).count() == 1


def test_spellings_that_match():
    assert fold_literal("STRASSE") == fold_literal("Straße")
    assert fold_literal("οδοσ") == fold_literal("ΟΔΟΣ") == fold_literal("οδός")
    assert fold_literal("café") == fold_literal("CAFÉ")


def test_replays_tell_filters_apart_and_take_long_page_numbers(spark):
    products = table(spark, "products", [
        {"id": k, "name": "x", "description": "x", "price": Decimal(p), "brand": "norvik", "category_id": 1, "is_active": True,
         "stock": 1} for k, p in ((1, 10), (2, 90))])
    categories = table(spark, "categories", [{"id": 1, "name": "other", "is_active": True}])
    paths = ["/api/search?minPrice=50", "/api/search?maxPrice=50", "/api/search?brand=none", "/api/search?category=none",
             "/api/search?page=4000000000"]
    log = table(spark, "api_requests", [req(k, 1, "GET", p) for k, p in enumerate(paths)]
                + [req(9, 1, "GET", "/api/products?page=4000000000")])
    answers = by_seq(search_request_replay(log, products, categories, table(spark, "reviews", []),
                                           table(spark, "purchase_lines", []), table(spark, "purchases", [])))
    assert [[p.product_id for p in answers[k].products] for k in range(5)] == [[2], [1], [], [1, 2], []]
    listed = listing_request_replay(log, products, categories).collect()
    assert [(r.id, r.total_items) for r in listed] == [(None, 2)]


def test_feeds_read_tables_stored_as_folders(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "api_requests"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for feed in (live.inventory_alerts, live.live_popular_searches):
        one, many = (sorted(map(str, feed(spark, d).collect())) for d in (sf_dir, folder))
        assert one == many


def test_search_history_is_written(spark, sf_dir):
    ranked = catalog.prune_search_history(spark, sf_dir, keep=5)
    assert ranked.filter("kept").count() == 5
    assert ranked.count() == catalog.track_searches(spark, sf_dir).count()
