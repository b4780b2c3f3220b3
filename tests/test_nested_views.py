"""Nested outputs (cart views, reminders) against DuckDB statements of the same rules on the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest

from shopspark.plans import audits

TABLES = ("accounts", "carts", "cart_lines", "products")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def test_cart_view(spark, sf_dir, duck):
    got = sorted((r.user_id, r.cart_id, r.total_amount, r.item_count, tuple(i.line_id for i in r.items))
                 for r in audits.cart_view(spark, sf_dir).collect())
    want = duck.execute("""
      WITH uc AS (SELECT user_id, min(id) AS cart_id FROM carts GROUP BY user_id),
      l AS (SELECT l.*, p.is_active AS a, p.stock AS s FROM cart_lines l LEFT JOIN products p ON p.id = l.product_id)
      SELECT a.id, uc.cart_id,
        CAST(coalesce((SELECT sum(price * quantity) FROM l WHERE l.cart_id = uc.cart_id AND coalesce(l.a, false)
                       AND l.s >= l.quantity), 0) AS DECIMAL(20,2)),
        CAST((SELECT count(*) FROM l WHERE l.cart_id = uc.cart_id AND coalesce(l.a, false) AND l.s >= l.quantity) AS INT),
        coalesce((SELECT list(id ORDER BY added_at DESC NULLS LAST, id DESC) FROM l WHERE l.cart_id = uc.cart_id), [])
      FROM accounts a LEFT JOIN uc ON uc.user_id = a.id""").fetchall()
    assert got == sorted((a, b, c, d, tuple(e)) for a, b, c, d, e in want)


def test_abandoned_cart_reminders(spark, sf_dir, duck):
    got = sorted((r.cart_id, r.user_id, r.recipient, r.cart_total,
                  tuple((x.product_name, x.quantity, x.amount) for x in r.lines))
                 for r in audits.abandoned_cart_reminders(spark, sf_dir).collect())
    want = duck.execute("""
      WITH q AS (SELECT c.id AS cart_id, c.user_id, a.email FROM carts c JOIN accounts a ON a.id = c.user_id
                 WHERE c.item_count > 0 AND c.updated_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
                   AND coalesce(a.is_active, true)),
      l AS (SELECT l.*, p.name AS pname FROM cart_lines l LEFT JOIN products p ON p.id = l.product_id)
      SELECT q.cart_id, q.user_id, q.email, CAST(sum(l.price * l.quantity) AS DECIMAL(20,2)),
             list(struct_pack(n := l.pname, q := l.quantity, a := CAST(l.price * l.quantity AS DECIMAL(20,2)))
                  ORDER BY l.pname NULLS FIRST, l.id)
      FROM q JOIN l ON l.cart_id = q.cart_id GROUP BY ALL""").fetchall()
    assert got == sorted((a, b, e, t, tuple((x["n"], x["q"], x["a"]) for x in lst)) for a, b, e, t, lst in want)
