"""Runnable report jobs: each takes ``(spark, data_dir)`` and returns the report DataFrame.

``data_dir`` is a folder holding the shop tables as ``<table>.parquet``. The
reporting instant defaults to the shop's fixed ``as_of``; parameters are
keyword arguments with the shop's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import analytics as A
from shopspark.operators import behaviour as B
from shopspark.operators.attribution import search_attribution as attribute_searches
from shopspark.operators.forecast import demand_forecast as expected_demand
from shopspark.sources.tables import load_shop


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.dashboard_overview(t.accounts, t.purchases, t.products)


def recent_orders(spark: SparkSession, data_dir: str, as_of=None, days: int = 7, k: int = 10) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.recent_orders(t.purchases, t.accounts, as_of, days, k)


def low_stock_products(spark: SparkSession, data_dir: str, threshold: int = 10, k: int = 10) -> DataFrame:
    return A.low_stock_products(load_shop(spark, data_dir).products, threshold, k)


def top_selling_products(spark: SparkSession, data_dir: str, k: int = 10, active_only: bool = True) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.top_selling_products(t.products, t.purchase_lines, t.purchases, k, active_only)


def sales_trend(spark: SparkSession, data_dir: str, period: str = "30d", as_of=None, since=None) -> DataFrame:
    return A.sales_trend(load_shop(spark, data_dir).purchases, period, as_of, since)


def category_performance(spark: SparkSession, data_dir: str, period: str = "1y", as_of=None,
                         since=None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.category_performance(t.purchases, t.purchase_lines, t.products, t.categories, period, as_of, since)


def payment_method_stats(spark: SparkSession, data_dir: str, period: str = "30d", as_of=None,
                         since=None) -> DataFrame:
    return A.payment_method_stats(load_shop(spark, data_dir).purchases, period, as_of, since)


def customer_segments(spark: SparkSession, data_dir: str, period: str = "1y", as_of=None, since=None) -> DataFrame:
    return A.customer_segments(load_shop(spark, data_dir).purchases, period, as_of, since)


def user_analytics(spark: SparkSession, data_dir: str, sort_by: str = "total_spent", order: str = "DESC",
                   page=1, limit=20) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.user_analytics(t.accounts, t.purchases, sort_by, order, page, limit)


def product_analytics(spark: SparkSession, data_dir: str, sort_by: str = "total_revenue", order: str = "DESC",
                      page=1, limit=20, as_written: bool = False) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.product_analytics(t.products, t.categories, t.purchase_lines, t.purchases, t.reviews, sort_by, order,
                               page, limit, as_written)


def product_analytics_as_written(spark: SparkSession, data_dir: str, sort_by: str = "total_revenue",
                                 order: str = "DESC", page=1, limit=20) -> DataFrame:
    return product_analytics(spark, data_dir, sort_by, order, page, limit, as_written=True)


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.sales_report(t.purchases, t.accounts)


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.user_report(t.accounts, t.purchases)


def product_report(spark: SparkSession, data_dir: str, as_written: bool = False) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.product_report(t.products, t.categories, t.purchase_lines, t.purchases, t.reviews, as_written)


def product_daily_sales(spark: SparkSession, data_dir: str, as_of=None, ids: DataFrame | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.product_daily_sales(t.purchase_lines, t.purchases, as_of, 30, ids)


def product_review_stats(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.product_review_stats(t.products, t.reviews, ids)


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = load_shop(spark, data_dir)
    return B.bought_together(t.purchases, t.purchase_lines, t.products, k)


def visit_funnel(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    return B.visit_funnel(load_shop(spark, data_dir).api_requests, pause_minutes)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.customer_retention(load_shop(spark, data_dir).purchases)


def demand_forecast(spark: SparkSession, data_dir: str, as_of="2026-12-01", horizon_days: int = 28) -> DataFrame:
    t = load_shop(spark, data_dir)
    return expected_demand(t.products, t.purchases, t.purchase_lines, as_of, horizon_days)


def search_attribution(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    t = load_shop(spark, data_dir)
    return attribute_searches(t.api_requests, t.products, within_days)
