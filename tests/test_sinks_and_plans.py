"""Export round trips, snapshot publishing, category seeding and physical-plan checks.

Texts in the rows below are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from conftest import table, ts

from shopspark.operators.catalog import append_missing_categories
from shopspark.plans import reports
from shopspark.sources.sinks import export_report, publish_snapshot, read_snapshot
from shopspark.sources.tables import scan_table

ODD_TEXT = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '', None, '  spaced  ', 'Zoë Ünïcode']


def _report(spark):
    rows = [(i, text, Decimal("1234567.89") if i % 2 else Decimal("-0.01"), ts("2026-05-05 05:05:05.123456"))
            for i, text in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, "order_id long, customer_name string, total_amount decimal(10,2), "
                                       "order_date timestamp")


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_round_trip(spark, fmt):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    report = _report(spark)
    back = export_report(spark, report, "sales", path, fmt)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, report.collect()),
                                                                           key=lambda r: r[0])


def test_unknown_report_kind_writes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    with pytest.raises(ValueError):
        export_report(spark, _report(spark), "invoices", path, "csv")
    with pytest.raises(Exception):
        spark.read.csv(path).count()


def test_snapshots_publish_last(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = publish_snapshot(spark, root, {"t": spark.range(3)})
    second = publish_snapshot(spark, root, {"t": spark.range(5)})
    assert read_snapshot(spark, root, "t", first).count() == 3
    assert read_snapshot(spark, root, "t").count() == 5 and first != second


def test_seeding_is_idempotent(spark):
    cats = table(spark, "categories", [{"id": 4, "name": " electronics ", "is_active": True},
                                       {"id": 9, "name": "BÉAUTY", "is_active": False}])
    once = append_missing_categories(cats)
    twice = append_missing_categories(once)
    names = {r.id: r.name for r in once.collect()}
    assert len(names) == 10 and names[10] == "Fashion" and names[17] == "Office Supplies"
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert append_missing_categories(cats, only_if_empty=True).count() == 2


def test_scan_table_fills_model_defaults(spark, sf_dir):
    df = scan_table(spark, sf_dir, "products")
    assert [f.name for f in df.schema.fields][:3] == ["id", "name", "description"]
    assert df.filter("images IS NULL OR stock IS NULL OR is_active IS NULL").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_push_filters(spark, sf_dir):
    for df in (reports.category_performance(spark, sf_dir), reports.product_analytics(spark, sf_dir),
               reports.sales_trend(spark, sf_dir), reports.user_analytics(spark, sf_dir)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
    trend = _plan(reports.sales_trend(spark, sf_dir))
    assert "PushedFilters: [" in trend and "GreaterThanOrEqual(created_at," in trend
    assert "ReadSchema: struct<total_amount:decimal(10,2),status:string,created_at:timestamp>" in trend


def test_global_rank_is_dense_over_partitions(spark):
    from pyspark.sql import functions as F
    from shopspark.operators.ordering import global_rank
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(7)
    ranks = [r["rank"] for r in global_rank(df, [F.col("k").asc()]).orderBy("k").collect()]
    assert ranks == list(range(1, 5001))


@pytest.mark.parametrize("kind,fmt", [("sales", "csv"), ("users", "json"), ("products", "csv")])
def test_report_exports_read_back_whole(spark, sf_dir, kind, fmt):
    from shopspark.plans import exports
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + f"/{kind}"
    writer = exports.export_report_csv if fmt == "csv" else exports.export_report_json
    back = writer(spark, sf_dir, kind, path)
    original = exports.report(spark, sf_dir, kind)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    with pytest.raises(ValueError):
        writer(spark, sf_dir, "invoices", path + "-other")
