"""Runnable audit, read-model and notification jobs taking ``(spark, data_dir)``.

Jobs whose output is a table others consume (quarantines, outboxes,
snapshots) publish it under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import analytics as A
from shopspark.operators import orders as Or
from shopspark.operators import outbox as O
from shopspark.operators import payments as P
from shopspark.operators import quality as Q
from shopspark.operators import traffic as Tr
from shopspark.operators import views as V
from shopspark.operators.commands import materialize
from shopspark.session import new_run_dir
from shopspark.sources.sinks import publish_snapshot, read_snapshot
from shopspark.sources.tables import load_shop, read_table

SHOP_TABLES = ("categories", "accounts", "products", "purchases", "purchase_lines", "payments", "reviews", "carts",
               "cart_lines", "wishlists")


def publish(spark: SparkSession, job: str, tables: dict[str, DataFrame], result: str) -> DataFrame:
    """Write ``tables`` as one published snapshot of ``job``; return table ``result`` read back."""
    root = new_run_dir(spark, job)
    sid = publish_snapshot(spark, root, tables)
    return read_snapshot(spark, root, result, sid)


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = Q.validate_users(load_shop(spark, data_dir).accounts)
    return publish(spark, "validate_users", {"validated": checked, "quarantine": Q.quarantine(checked)}, "validated")


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = Q.validate_products(load_shop(spark, data_dir).products)
    return publish(spark, "validate_products", {"validated": checked, "quarantine": Q.quarantine(checked)},
                   "validated")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_constraints({name: read_table(spark, data_dir, name) for name in SHOP_TABLES})


def audit_contact_fields(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return Q.audit_contact_fields(load_shop(spark, data_dir).api_requests, strict)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules that each order request breaks; requests with errors are also written to a quarantine table."""
    found = materialize(Or.order_errors(load_shop(spark, data_dir).api_requests))
    return publish(spark, "validate_orders", {"results": found, "quarantine": found.filter("size(errors) > 0")},
                   "results")


def audit_card_fields(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    entries = load_shop(spark, data_dir).card_entries
    return Q.audit_card_fields(entries, as_of).select("id", "number_ok", "month_ok", "year_ok", "cvv_ok")


def sanitize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["id", "shipping_address_street", "shipping_address_city", "shipping_address_state",
            "shipping_address_zip_code", "shipping_address_country", "order_notes", "status"]
    return Q.sanitize_table(load_shop(spark, data_dir).purchases.select(*cols))


def catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.catalog_feed(load_shop(spark, data_dir).products)


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.normalize_emails(load_shop(spark, data_dir).accounts)


def rate_limit_audit(spark: SparkSession, data_dir: str, limits: dict[str, int] | None = None) -> DataFrame:
    return Tr.rate_limit_audit(load_shop(spark, data_dir).api_requests, limits)


def throttle_delay_audit(spark: SparkSession, data_dir: str, after: int = 50) -> DataFrame:
    return Tr.throttle_delay_audit(load_shop(spark, data_dir).api_requests, after)


def suspicious_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.suspicious_requests(load_shop(spark, data_dir).api_requests)


def label_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.label_payment_methods(load_shop(spark, data_dir).payments)


def cart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return V.cart_view(t.accounts, t.carts, t.cart_lines, t.products)


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    totals = V.cart_totals(t.carts, t.cart_lines)
    return publish(spark, "cart_totals", {"cart_totals": totals, "carts": V.refresh_carts(t.carts, t.cart_lines)},
                   "cart_totals")


def wishlist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return V.wishlist_view(t.wishlists, t.products, t.categories)


def order_history(spark: SparkSession, data_dir: str, user_ids: DataFrame | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return V.order_history(t.purchases, t.purchase_lines, t.products, user_ids)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop(spark, data_dir)
    return V.order_detail(t.api_requests, t.purchases, t.purchase_lines, t.accounts)


DEFAULT_ORDER_SPEC = {"status": "delivered", "sort": "-total_amount", "page": "2", "limit": "10"}


def list_orders(spark: SparkSession, data_dir: str, spec: dict[str, str] | None = None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return V.list_orders(t.purchases, t.purchase_lines, t.accounts, spec if spec is not None else DEFAULT_ORDER_SPEC)


def low_stock_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    t = load_shop(spark, data_dir)
    alerts = O.low_stock_alerts(t.products, t.accounts, threshold)
    return publish(spark, "low_stock_alerts", {"outbox": alerts}, "outbox")


def abandoned_cart_reminders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = load_shop(spark, data_dir)
    rows = O.abandoned_cart_reminders(t.carts, t.cart_lines, t.accounts, t.products, as_of)
    return publish(spark, "abandoned_cart_reminders", {"outbox": rows}, "outbox")


def outbox_promotion(spark: SparkSession, data_dir: str, promotion: O.Promotion | None = None) -> DataFrame:
    rows = O.outbox_promotion(load_shop(spark, data_dir).accounts, promotion)
    return publish(spark, "outbox_promotion", {"outbox": rows}, "outbox")


def weekly_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = load_shop(spark, data_dir)
    return A.weekly_report(t.purchases, t.purchase_lines, t.products, t.accounts, as_of)


def product_popularity(spark: SparkSession, data_dir: str, as_of=None, as_written: bool = False) -> DataFrame:
    t = load_shop(spark, data_dir)
    scores = A.product_popularity(t.products, t.purchase_lines, t.purchases, t.reviews, as_of, 90, as_written)
    job = "product_popularity_as_written" if as_written else "product_popularity"
    return publish(spark, job, {"popularity": scores.repartition("product_id")}, "popularity")


def product_popularity_as_written(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return product_popularity(spark, data_dir, as_of, as_written=True)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments against the gateway's events; deliveries that can't be read are written to a table of their own."""
    t = load_shop(spark, data_dir)
    return publish(spark, "reconcile_payments", {"results": P.reconcile_payments(t.gateway_events, t.payments),
                                                 "unparsable": P.unparsable_events(t.gateway_events)}, "results")


def order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The money of every order; lines and payments without an order are written to tables of their own."""
    t = load_shop(spark, data_dir)
    return publish(spark, "order_balances", {
        "results": P.order_balances(t.purchases, t.purchase_lines, t.payments),
        "lines_without_order": P.without_order(t.purchase_lines, t.purchases),
        "payments_without_order": P.without_order(t.payments, t.purchases)}, "results")
