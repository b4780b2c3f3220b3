"""Report exports and catalogue seeding taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import analytics as A
from shopspark.operators import catalog as Ca
from shopspark.session import new_run_dir
from shopspark.sources.sinks import check_report_kind, export_report, publish_snapshot, read_snapshot
from shopspark.sources.tables import load_shop


def report(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The export-ready report of ``kind``: sales, users or products."""
    check_report_kind(kind)
    t = load_shop(spark, data_dir)
    if kind == "sales":
        return A.sales_report(t.purchases, t.accounts)
    if kind == "users":
        return A.user_report(t.accounts, t.purchases)
    return A.product_report(t.products, t.categories, t.purchase_lines, t.purchases, t.reviews)


def export_report_csv(spark: SparkSession, data_dir: str, kind: str = "sales", path: str | None = None) -> DataFrame:
    """Write report ``kind`` as a CSV folder with a header line; return the files read back."""
    rows = report(spark, data_dir, kind)
    return export_report(spark, rows, kind, path or f"{new_run_dir(spark, 'export_csv')}/{kind}", "csv")


def export_report_json(spark: SparkSession, data_dir: str, kind: str = "users", path: str | None = None) -> DataFrame:
    """Write report ``kind`` as a JSON Lines folder; return the files read back."""
    rows = report(spark, data_dir, kind)
    return export_report(spark, rows, kind, path or f"{new_run_dir(spark, 'export_json')}/{kind}", "json")


def append_missing_categories(spark: SparkSession, data_dir: str, as_of=None, only_if_empty: bool = False) -> DataFrame:
    """Seed the default categories that are missing and publish the new categories table."""
    table = Ca.append_missing_categories(load_shop(spark, data_dir).categories, as_of, only_if_empty)
    root = new_run_dir(spark, "append_missing_categories")
    sid = publish_snapshot(spark, root, {"categories": table})
    return read_snapshot(spark, root, "categories", sid)
