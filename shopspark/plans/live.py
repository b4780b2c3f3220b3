"""Runnable live feeds taking ``(spark, data_dir)``.

Each job streams its source table from ``data_dir`` into a fresh work folder
under the shared folder, processes everything available (``availableNow``)
and returns the feed's result read back. Pass ``workdir`` to resume a feed
from its checkpoint, and ``trigger`` (such as ``'30 seconds'``) to keep it
running as a live feed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.session import new_run_dir
from shopspark.operators import search as Se
from shopspark.sources.tables import load_shop
from shopspark.streaming import live as L


def _settle(query, trigger: str | None) -> None:
    """With a live trigger the feed keeps running; wait until what has arrived so far is processed."""
    if trigger is not None:
        query.processAllAvailable()


def inventory_alerts(spark: SparkSession, data_dir: str, threshold: int = 10, workdir: str | None = None,
                     trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "inventory_alerts")
    _settle(L.run_append(L.inventory_alerts(L.stream_table(spark, data_dir, "products"), threshold), wd, trigger,
                         wait=trigger is None), trigger)
    return spark.read.parquet(f"{wd}/sink")


def change_feed(spark: SparkSession, data_dir: str, workdir: str | None = None,
                trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "change_feed")
    events = L.change_feed(L.stream_table(spark, data_dir, "purchases"), L.stream_table(spark, data_dir, "products"))
    _settle(L.run_append(events, wd, trigger, wait=trigger is None), trigger)
    return spark.read.parquet(f"{wd}/sink")


def live_popular_searches(spark: SparkSession, data_dir: str, k: int = 10, workdir: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "live_popular_searches")
    _settle(L.run_search_counts(L.stream_table(spark, data_dir, "api_requests"), wd, trigger, wait=trigger is None), trigger)
    return Se.popular_searches(L.latest_batch(spark, f"{wd}/counts"), k)


def live_dashboard(spark: SparkSession, data_dir: str, workdir: str | None = None,
                   trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "live_dashboard")
    t = load_shop(spark, data_dir)
    _settle(L.run_dashboard(L.stream_table(spark, data_dir, "purchases"), t.purchase_lines, t.products, t.accounts,
                            wd, trigger, wait=trigger is None), trigger)
    return L.latest_batch(spark, f"{wd}/dashboard")


def live_product_analytics(spark: SparkSession, data_dir: str, as_of=None, ids: DataFrame | None = None,
                           workdir: str | None = None, trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "live_product_analytics")
    t = load_shop(spark, data_dir)
    _settle(L.run_product_analytics(L.stream_table(spark, data_dir, "purchase_lines"), t.purchases, wd, as_of, ids,
                                    trigger, wait=trigger is None), trigger)
    return L.product_analytics_view(spark, wd, t.products, t.reviews, as_of)


def payment_event_stream(spark: SparkSession, data_dir: str, workdir: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    wd = workdir or new_run_dir(spark, "payment_event_stream")
    t = load_shop(spark, data_dir)
    _settle(L.run_payment_settlement(L.stream_table(spark, data_dir, "gateway_events"), t.payments, t.purchases, wd,
                                     trigger, wait=trigger is None), trigger)
    return L.settlement_view(spark, wd, t.payments, t.purchases)
