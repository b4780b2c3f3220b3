"""Runnable state-changing jobs: each takes ``(spark, data_dir)``, applies logged requests
to the stored tables, publishes every changed table, outbox and report under one
snapshot id in the shared folder, and returns the per-request results read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import accounts as Ac
from shopspark.operators import carts as C
from shopspark.operators import orders as Or
from shopspark.operators import payments as P
from shopspark.operators.commands import CommandResult
from shopspark.operators.payment_replay import order_payment_replay as replay_payments
from shopspark.session import new_run_dir
from shopspark.sources.sinks import publish_snapshot, read_snapshot
from shopspark.sources.tables import load_shop


def run_and_publish(spark: SparkSession, job: str, result: CommandResult) -> DataFrame:
    """Publish all outputs of ``result`` as one snapshot and return its results table."""
    root = new_run_dir(spark, job)
    sid = publish_snapshot(spark, root, result.outputs())
    return read_snapshot(spark, root, "results", sid)


def cart_add(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_add", C.cart_add(t.api_requests, t.carts, t.cart_lines, t.products))


def cart_set_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_set_quantity",
                           C.cart_set_quantity(t.api_requests, t.carts, t.cart_lines, t.products))


def cart_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_remove", C.cart_remove(t.api_requests, t.carts, t.cart_lines))


def cart_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_clear", C.cart_clear(t.api_requests, t.carts, t.cart_lines))


def cart_move_to_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_move_to_wishlist",
                           C.cart_move_to_wishlist(t.api_requests, t.carts, t.cart_lines, t.wishlists))


def wishlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "wishlist_add", C.wishlist_add(t.api_requests, t.wishlists, t.products))


def wishlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "wishlist_remove", C.wishlist_remove(t.api_requests, t.wishlists))


def wishlist_move_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "wishlist_move_to_cart",
                           C.wishlist_move_to_cart(t.api_requests, t.wishlists, t.carts, t.cart_lines, t.products))


def expire_carts(spark: SparkSession, data_dir: str, as_of=None, restock: bool = True) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "expire_carts", C.expire_carts(t.carts, t.cart_lines, t.products, as_of, restock))


def open_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "open_payments", P.open_payments(t.api_requests, t.purchases, t.payments))


def confirm_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "confirm_payments",
                           P.confirm_payments(t.api_requests, t.payments, t.purchases, t.gateway_events, t.accounts))


def refund_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "refund_orders", P.refund_orders(t.api_requests, t.accounts, t.purchases, t.payments))


def timeout_payments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "timeout_payments", P.timeout_payments(t.payments, t.purchases, as_of))


def settle_gateway_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "settle_gateway_events",
                           P.settle_gateway_events(t.gateway_events, t.payments, t.purchases, t.accounts))


def user_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "user_signups", Ac.user_signups(t.api_requests, t.accounts))


def product_admin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "product_admin_changes",
                           Ac.product_admin_changes(t.api_requests, t.accounts, t.products))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "order_status_changes",
                           Ac.order_status_changes(t.api_requests, t.accounts, t.purchases))


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "order_intake",
                           Or.order_intake(t.api_requests, t.products, t.purchases, t.purchase_lines, t.accounts))


def catalogue_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "catalogue_replay", Or.catalogue_replay(
        t.api_requests, t.accounts, t.products, t.purchases, t.purchase_lines))


def cart_session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopspark.operators.sessions import cart_session_replay as replay
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "cart_session_replay",
                           replay(t.api_requests, t.carts, t.cart_lines, t.wishlists, t.products))


def order_payment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "order_payment_replay", replay_payments(
        t.api_requests, t.gateway_events, t.accounts, t.purchases, t.payments))


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return run_and_publish(spark, "merge_duplicate_accounts", Ac.merge_duplicate_accounts(
        t.accounts, t.purchases, t.reviews, t.wishlists, t.carts, t.cart_lines))
