"""Runnable listing and search jobs: each takes ``(spark, data_dir)`` plus keyword parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import listing as Li
from shopspark.operators import search as Se
from shopspark.operators.commands import CommandResult, materialize
from shopspark.plans.changes import run_and_publish
from shopspark.sources.tables import load_shop, scan_table as _scan

DEFAULT_FILTER_SPEC = {"price[gte]": "100", "price[lte]": "500", "brand": "norvik", "page": "2"}
DEFAULT_LIST_SPEC = {"category": "Cookware", "price[gte]": "20", "sort": "-price", "limit": "10"}


def scan_table(spark: SparkSession, data_dir: str, table: str = "products") -> DataFrame:
    return _scan(spark, data_dir, table)


def filter_by_spec(spark: SparkSession, data_dir: str, spec: dict[str, str] | None = None) -> DataFrame:
    products = load_shop(spark, data_dir).products
    return Li.filter_by_spec(products, spec if spec is not None else DEFAULT_FILTER_SPEC).select(
        "id", "name", "price", "brand")


def sort_by_spec(spark: SparkSession, data_dir: str, sort: str = "-price,name") -> DataFrame:
    return Li.sort_by_spec(load_shop(spark, data_dir).products, sort).select("rank", "id")


def select_fields(spark: SparkSession, data_dir: str, fields: str = "name, price,stock") -> DataFrame:
    return Li.select_fields(load_shop(spark, data_dir).products, fields)


def paginate(spark: SparkSession, data_dir: str, page="3", limit="10") -> DataFrame:
    from pyspark.sql import functions as F
    products = load_shop(spark, data_dir).products
    return Li.paginate(products, [F.col("id").asc()], page, limit).select(
        "rank", "id", "page", "page_size", "total_items", "total_pages")


def filter_period(spark: SparkSession, data_dir: str, period: str = "7d", as_of=None, since=None) -> DataFrame:
    return Li.filter_period(load_shop(spark, data_dir).purchases, period, as_of, since).select("id", "created_at")


def list_products(spark: SparkSession, data_dir: str, spec: dict[str, str] | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Li.list_products(t.products, t.categories, spec if spec is not None else DEFAULT_LIST_SPEC)


def product_detail(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Li.product_detail(t.products, t.categories, ids)


def user_profiles(spark: SparkSession, data_dir: str, active_only: bool = False) -> DataFrame:
    return Li.user_profiles(load_shop(spark, data_dir).accounts, active_only)


def search_text_match(spark: SparkSession, data_dir: str, q: str = "café grinder") -> DataFrame:
    return Se.search_text_match(load_shop(spark, data_dir).products, q)


def search_filters(spark: SparkSession, data_dir: str, filters: Se.SearchFilters | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    f = filters or Se.SearchFilters(category="care", min_price=10, max_price=200, brand="nor", in_stock=True)
    return Se.search_filters(t.products, t.categories, f)


def search_relevance(spark: SparkSession, data_dir: str, q: str = "wireless headphones") -> DataFrame:
    return Se.search_relevance(load_shop(spark, data_dir).products, q)


def search_products(spark: SparkSession, data_dir: str, q: str = "kettle", filters: Se.SearchFilters | None = None,
                    min_rating: float | None = 3, sort_by: str = "popularity", page=1, limit=20) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Se.search_products(t.products, t.categories, t.reviews, t.purchase_lines, t.purchases, q, filters,
                              min_rating, sort_by, page, limit)


def facet_categories(spark: SparkSession, data_dir: str, q: str = "pro",
                     filters: Se.SearchFilters | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Se.facet_categories(t.products, t.categories, q, filters)


def facet_brands(spark: SparkSession, data_dir: str, q: str = "pro", filters: Se.SearchFilters | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Se.facet_brands(t.products, t.categories, q, filters)


def facet_price_range(spark: SparkSession, data_dir: str, q: str = "tent",
                      filters: Se.SearchFilters | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return Se.facet_price_range(t.products, t.categories, q, filters)


def search_suggestions(spark: SparkSession, data_dir: str, q: str = "no") -> DataFrame:
    t = load_shop(spark, data_dir)
    return Se.search_suggestions(t.products, t.categories, q)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Se.track_searches(Se.search_terms(load_shop(spark, data_dir).api_requests))


def track_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search history of the request log as a snapshot and return it."""
    return run_and_publish(spark, "track_searches", CommandResult(_history(spark, data_dir)))


def prune_search_history(spark: SparkSession, data_dir: str, keep: int = 100) -> DataFrame:
    """Write the pruned history and the evicted terms beside the ranking of all terms, which is returned."""
    history = materialize(_history(spark, data_dir))
    ranked = materialize(Se.prune_search_history(history, keep))
    kept = history.join(ranked.filter("kept").select("query"), "query", "left_semi")
    return run_and_publish(spark, "prune_search_history", CommandResult(
        ranked, {"search_history": kept}, reports={"evicted": ranked.filter("NOT kept").drop("kept")}))


def popular_searches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return Se.popular_searches(_history(spark, data_dir), k)


def listing_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged product-listing request answered with its page (see ``operators.replay``)."""
    from shopspark.operators.replay import listing_request_replay as replay
    t = load_shop(spark, data_dir)
    return replay(t.api_requests, t.products, t.categories)


def search_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search request answered with its page, total and facets (see ``operators.search_replay``)."""
    from shopspark.operators.search_replay import search_request_replay as replay
    t = load_shop(spark, data_dir)
    return replay(t.api_requests, t.products, t.categories, t.reviews, t.purchase_lines, t.purchases)
