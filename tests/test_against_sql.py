"""Every job that has a SQL statement of what it returns matches it on the sf0.01 tables."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from shopspark.operators.sql import available, statement_sql
from shopspark.plans import audits, catalog, changes, exports, live, reports

MODULES = (reports, catalog, audits, changes, exports, live)
TABLES = ("categories", "accounts", "products", "purchases", "purchase_lines", "payments", "reviews", "carts",
          "cart_lines", "wishlists", "api_requests", "gateway_events")


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", available())
def test_matches_sql(spark, sf_dir, duck, name):
    got = sorted(repr(norm(tuple(r))) for r in job(name)(spark, sf_dir).collect())
    want = sorted(repr(norm(tuple(r))) for r in duck.execute(statement_sql(name)).fetchall())
    assert len(got) == len(want)
    assert got == want
