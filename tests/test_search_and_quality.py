"""Search, listing and data-quality rules on small hand-made tables.

Names, emails and request texts below are made up for the tests.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pytest
from conftest import table, ts
from pyspark.sql import functions as F

from shopspark.operators import listing as Li
from shopspark.operators import search as Se
from shopspark.operators import traffic as Tr


def _products(spark):
    nfd = unicodedata.normalize("NFD", "Café Grinder")
    return table(spark, "products", [
        {"id": 1, "name": "Café Grinder", "description": "burr mill", "brand": "Norvik", "price": Decimal("50.00"),
         "stock": 3, "category_id": 1, "is_active": True, "created_at": ts("2026-01-01 00:00:00")},
        {"id": 2, "name": nfd, "description": None, "brand": " norvik ", "price": Decimal("120.00"), "stock": 0,
         "category_id": 2, "is_active": True, "created_at": ts("2026-02-01 00:00:00")},
        {"id": 3, "name": "Tea 100%_pure", "description": "wireless wireless headphones", "brand": None,
         "price": Decimal("9.99"), "stock": 5, "category_id": 9, "is_active": True,
         "created_at": ts("2026-03-01 00:00:00")},
        {"id": 4, "name": "Hidden cafe", "description": "x", "brand": "Zed", "price": Decimal("1.00"), "stock": 1,
         "category_id": 1, "is_active": False, "created_at": ts("2026-04-01 00:00:00")}])


def _categories(spark):
    return table(spark, "categories", [{"id": 1, "name": "Kitchen Care", "is_active": True},
                                       {"id": 2, "name": "Cookware", "is_active": True}])


def test_text_match_ignores_case_and_accents_and_is_literal(spark):
    p = _products(spark)
    assert {r.product_id for r in Se.search_text_match(p, "CAFE grinder").collect()} == {1, 2}
    assert {r.product_id for r in Se.search_text_match(p, "100%_p").collect()} == {3}
    assert {r.product_id for r in Se.search_text_match(p, "100%x").collect()} == set()
    assert {r.product_id for r in Se.search_text_match(p, "").collect()} == {1, 2, 3}


def test_filters_drop_unmatched_category_text(spark):
    p, c = _products(spark), _categories(spark)
    got = lambda f: {r.product_id for r in Se.search_filters(p, c, f).collect()}
    assert got(Se.SearchFilters(category="care")) == {1}
    assert got(Se.SearchFilters(category="nothing-like-it")) == {1, 2, 3}
    assert got(Se.SearchFilters(category="2")) == {2}
    assert got(Se.SearchFilters(min_price=50, max_price=120)) == {1, 2}
    assert got(Se.SearchFilters(brand="NOR", in_stock=True)) == {1}


def test_relevance_scores_every_active_product(spark):
    scores = {r.product_id: r.score for r in Se.search_relevance(_products(spark), "Wireless headphones").collect()}
    assert set(scores) == {1, 2, 3}
    assert scores[1] == 0.0
    n = 4
    assert scores[3] == pytest.approx(2 * Se.idf_weight(n, 1) + Se.idf_weight(n, 1))


def test_brand_facet_groups_spellings(spark):
    rows = Se.facet_brands(_products(spark), _categories(spark), "").collect()
    assert [(r.brand, r.product_count) for r in rows] == [(" norvik ", 2)]


def test_suggestions_order_and_dedupe(spark):
    p = table(spark, "products", [
        {"id": 1, "name": "Nordic Lamp", "brand": "Nordic", "is_active": True},
        {"id": 2, "name": "Nordic", "brand": "Nordic", "is_active": True},
        {"id": 3, "name": "Snow Boot", "brand": None, "is_active": True}])
    c = table(spark, "categories", [{"id": 1, "name": "Nordic", "is_active": True},
                                    {"id": 2, "name": "Snowsports", "is_active": True}])
    got = [r.suggestion for r in sorted(Se.search_suggestions(p, c, "no").collect(), key=lambda r: r.rank)]
    assert got == ["Nordic", "Nordic Lamp", "Snow Boot", "Snowsports"]
    assert Se.search_suggestions(p, c, "n").count() == 0


def test_search_history_terms(spark):
    rows = [{"seq": i, "ts": ts(f"2026-01-0{i} 00:00:00"), "client_id": "c", "method": "POST",
             "path": "/api/search/track", "status_code": 200, "body": body}
            for i, body in enumerate(['{"query": "a"}', '{"query": " a"}', '{"query": "TV "}', '{"query": "tv"}',
                                      '{"query": 42}', 'nope'], start=1)]
    reqs = table(spark, "api_requests", rows + [rows[3]])
    hist = {r.query: r.search_count for r in Se.track_searches(Se.search_terms(reqs)).collect()}
    assert hist == {"a": 1, "tv": 2}
    pruned = {r.query: (r.rank, r.kept) for r in Se.prune_search_history(
        Se.track_searches(Se.search_terms(reqs)), keep=1).collect()}
    assert pruned == {"tv": (1, True), "a": (2, False)}


def test_listing_spec(spark):
    p = _products(spark)
    spec = {"price[gte]": "10", "brand": "NORVIK", "page": "2", "name[notLike]": "%tea%", "x[bogus]": "1"}
    assert {r.id for r in Li.filter_by_spec(p, spec).collect()} == {1}
    assert {r.id for r in Li.filter_by_spec(p, {"brand[is]": "null"}).collect()} == {3}
    assert {r.id for r in Li.filter_by_spec(p, {"price[between]": "9.99,50"}).collect()} == {1, 3}
    assert {r.id for r in Li.filter_by_spec(p, {"id[in]": "1,3,8"}).collect()} == {1, 3}
    with pytest.raises(Li.SpecError):
        Li.filter_by_spec(p, {"colour": "red"})
    with pytest.raises(Li.SpecError):
        Li.filter_by_spec(p, {"price[gt]": "cheap"})
    ranked = [r.id for r in sorted(Li.sort_by_spec(p, "-price,name").collect(), key=lambda r: r.rank)]
    assert ranked == [2, 1, 3, 4]
    assert [r.id for r in sorted(Li.sort_by_spec(p).collect(), key=lambda r: r.rank)] == [4, 3, 2, 1]
    assert Li.select_fields(p, " name, price,name").columns == ["name", "price"]
    listing = Li.list_products(p, _categories(spark), {"category": "cookware", "limit": "1"}).collect()
    assert [(r.id, r.category_name, r.total_items) for r in listing] == [(2, "Cookware", 1)]


def test_paginate_defaults(spark):
    p = _products(spark)
    page = Li.paginate(p, [F.col("id").asc()], "2", "abc").collect()
    assert page == [] or all(r.page_size == 10 for r in page)
    second = Li.paginate(p, [F.col("id").asc()], "2", "3").collect()
    assert [(r.rank, r.id, r.total_items, r.total_pages) for r in second] == [(4, 4, 4, 2)]


def test_request_audits(spark):
    rows = [{"seq": i, "ts": ts("2026-01-01 10:00:00"), "client_id": "bot", "method": "POST",
             "path": "/api/auth/login", "status_code": 200, "user_agent": "ua", "body": None} for i in range(1, 8)]
    rows.append({"seq": 8, "ts": ts("2026-01-01 10:15:00"), "client_id": "bot", "method": "GET",
                 "path": "/api/products?q=1 UNION  select x", "status_code": 200,
                 "user_agent": "<SCRIPT src=x>alert(1)</script>", "body": '{"a": "onload =1"}'})
    reqs = table(spark, "api_requests", rows + [rows[0]])
    limited = {r.seq: (r.n, r.limited) for r in Tr.rate_limit_audit(reqs).collect()}
    assert limited[5] == (5, False) and limited[6] == (6, True) and limited[8] == (1, False)
    assert len(limited) == 8
    delays = {r.seq: r.delay_ms for r in Tr.throttle_delay_audit(reqs, after=5).collect()}
    assert delays[6] == 500 and delays[7] == 1000 and delays[8] == 0
    flagged = {r.seq: r.matched_columns for r in Tr.suspicious_requests(reqs).collect()}
    assert flagged == {8: ["user_agent", "path", "body"]}



def test_listing_replay_equals_one_listing_per_request(spark, data_root):
    from urllib.parse import parse_qsl

    from shopspark.operators.replay import listing_request_replay
    from shopspark.sources import requests as R
    from shopspark.sources.tables import load_shop
    t = load_shop(spark, f"{data_root}/sf0.001")
    rows = listing_request_replay(t.api_requests, t.products, t.categories).collect()
    pages: dict[int, list] = {}
    for r in rows:
        pages.setdefault(r.seq, []).append(r)
    paths = R.route_requests(t.api_requests, "GET", "/api/products").select("seq", "path").collect()
    assert set(pages) == {p.seq for p in paths}
    seen = set()
    for p in paths:
        qs = p.path.split("?", 1)[1] if "?" in p.path else ""
        if qs in seen:
            continue
        seen.add(qs)
        want = [(r.rank, r.id, r.total_items) for r in
                Li.list_products(t.products, t.categories, dict(parse_qsl(qs, keep_blank_values=True))).collect()]
        got = [(r.rank, r.id, r.total_items) for r in pages[p.seq] if r.rank is not None]
        assert sorted(got) == sorted(want), qs


def test_search_replay_equals_one_search_per_request(spark, data_root):
    from urllib.parse import parse_qsl

    from shopspark.operators.search_replay import search_request_replay
    from shopspark.sources import requests as R
    from shopspark.sources.tables import load_shop
    t = load_shop(spark, f"{data_root}/sf0.001")
    got = {r.seq: r for r in search_request_replay(t.api_requests, t.products, t.categories, t.reviews,
                                                   t.purchase_lines, t.purchases).collect()}
    paths = R.route_requests(t.api_requests, "GET", "/api/search").select("seq", "path").collect()
    assert set(got) == {p.seq for p in paths}
    seen = set()
    for p in paths:
        qs = p.path.split("?", 1)[1] if "?" in p.path else ""
        if qs in seen or len(seen) >= 25:
            continue
        seen.add(qs)
        spec = dict(parse_qsl(qs, keep_blank_values=True))
        q = spec.get("q", "")
        f = Se.SearchFilters(category=spec.get("category") or None, min_price=spec.get("minPrice"),
                             max_price=spec.get("maxPrice"), brand=spec.get("brand") or None,
                             in_stock=spec.get("inStock", "").lower() == "true")
        rating = float(spec["minRating"]) if spec.get("minRating") else None
        page = Se.search_products(t.products, t.categories, t.reviews, t.purchase_lines, t.purchases, q, f, rating,
                                  spec.get("sortBy", "relevance"), spec.get("page", 1), spec.get("limit", 20)).collect()
        row = got[p.seq]
        assert [(x.rank, x.product_id) for x in row.products] == sorted((r.rank, r.product_id) for r in page), qs
        if page:
            assert row.total_items == page[0].total_items
        cats = Se.facet_categories(t.products, t.categories, q, f).collect()
        assert sorted((c.category_id, c.product_count) for c in row.category_facet) == sorted(
            (c.category_id, c.product_count) for c in cats)
        brands = Se.facet_brands(t.products, t.categories, q, f).collect()
        assert sorted((b.brand, b.product_count) for b in row.brand_facet) == sorted(
            (b.brand, b.product_count) for b in brands)
        prices = Se.facet_price_range(t.products, t.categories, q, f).collect()[0]
        assert (row.min_price, row.max_price) == (prices.min_price, prices.max_price)
