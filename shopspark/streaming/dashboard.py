"""The live dashboard as running totals: each refresh subtracts what changed orders counted before and adds what they are now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.rules import REALIZED
from shopspark.operators import analytics as A
from shopspark.operators.ordering import top_k
from shopspark.streaming.versions import Versions

ORDER = "struct<updated_us:bigint,user_id:bigint,total_amount:decimal(10,2),status:string,created_at:timestamp>"
LOG = f"id long, before {ORDER}, now {ORDER}"
TOTALS = "revenue decimal(38,2), orders long"
UNITS = "product_id long, total_sold long, lines long"
NEWEST = "order_id long, user_id long, total_amount decimal(10,2), status string, created_at timestamp"
#: If a batch has at most so many rows, their order ids are pushed into the scans of lines and former states.
PUSHED_IDS = 1000
EARLIEST = -(2**62)


def present_states(log: DataFrame) -> DataFrame:
    """The last state of every order in a log of changes, in the log's own columns."""
    return log.groupBy("id").agg(F.max_by("now", "batch").alias("now")).select(
        "id", F.lit(None).cast(ORDER).alias("before"), "now")


def order_changes(arrived: DataFrame, log: DataFrame) -> DataFrame:
    """``id``, ``before`` and ``now`` of every order that ``arrived`` changes; ``before`` is null for new ones.

    An order's state is its row with the latest ``updated_at``. Rows without
    one are the oldest, and of equal times the later batch wins. Repeated
    rows change nothing.
    """
    state = F.struct(F.coalesce(F.unix_micros("updated_at"), F.lit(EARLIEST)).alias("updated_us"), "user_id",
                     "total_amount", "status", "created_at")
    latest = arrived.where("id is not null").select("id", state.alias("now")).groupBy("id").agg(
        F.max_by("now", "now.updated_us").alias("now"))
    former = present_states(log).select("id", F.col("now").alias("before"))
    return latest.join(former, "id", "left").where(
        F.col("before").isNull() | (F.col("now.updated_us") > F.col("before.updated_us"))
        | ((F.col("now.updated_us") == F.col("before.updated_us")) & ~F.col("now").eqNullSafe(F.col("before")))
    ).select("id", "before", "now")


def _counts(order: str) -> Column:
    """Whether a state of an order counts as sold; false where there is no such state."""
    return F.coalesce(F.col(f"{order}.status").isin(*REALIZED), F.lit(False))


def _newest(orders: DataFrame, k: int) -> DataFrame:
    return orders.orderBy(F.col("created_at").desc(), F.col("order_id").desc()).limit(k)


def _present(changes: DataFrame) -> DataFrame:
    return changes.select(F.col("id").alias("order_id"), "now.user_id", "now.total_amount", "now.status",
                          "now.created_at")


def refresh(arrived: DataFrame, lines: DataFrame, products: DataFrame, accounts: DataFrame, versions: Versions,
            batch_id: int, k: int = 5) -> None:
    """Write the totals and the dashboard row after one batch of order rows.

    Reads the batch, the former states and the lines of its orders, and the
    former totals: one row, one row per product sold, and the ``k`` newest
    orders. All former states are read only when an order's creation time
    moves back, since an order outside the former list may then be among the
    newest.
    """
    former = versions.log("orders", batch_id, LOG)
    few = [row.id for row in arrived.select("id").take(PUSHED_IDS + 1)]
    if len(few) <= PUSHED_IDS:
        former = former.where(F.col("id").isin(few))
        lines = lines.where(F.col("order_id").isin(few))
    changes = versions.append("orders", batch_id, order_changes(arrived, former), present_states)

    def amount(order: str) -> Column:
        return F.when(_counts(order), F.col(f"{order}.total_amount")).otherwise(0)

    delta = changes.select((amount("now") - amount("before")).alias("revenue"),
                           F.col("before").isNull().cast("long").alias("orders"))
    totals = versions.write("totals", batch_id, versions.before("totals", batch_id, TOTALS).unionByName(delta).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))

    turned = changes.where(_counts("now") != _counts("before")).select(
        F.col("id").alias("order_id"), F.when(_counts("now"), 1).otherwise(-1).alias("sign"))
    moved = lines.select("order_id", "product_id", "quantity").join(turned, "order_id").select(
        "product_id", (F.col("quantity") * F.col("sign")).cast("long").alias("total_sold"),
        F.col("sign").cast("long").alias("lines"))
    units = versions.write("units", batch_id, versions.before("units", batch_id, UNITS).unionByName(moved)
                           .groupBy("product_id").agg(F.sum("total_sold").alias("total_sold"),
                                                      F.sum("lines").alias("lines")).where("lines > 0"))

    now, before = F.col("now.created_at"), F.col("before.created_at")
    if changes.where((now < before) | (now.isNull() & before.isNotNull())).isEmpty():
        listed = versions.before("newest", batch_id, NEWEST)
        candidates = listed.join(changes.select(F.col("id").alias("order_id")), "order_id", "left_anti").unionByName(
            _present(changes))
    else:
        written = versions.log("orders", batch_id, LOG).unionByName(changes.withColumn("batch", F.lit(2 * batch_id + 1)))
        candidates = _present(present_states(written))
    newest = versions.write("newest", batch_id, _newest(candidates, k))

    figures = totals.select(F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
                            F.col("orders").alias("total_orders"))
    versions.write("dashboard", batch_id, _row(figures, accounts, newest, units, products, k))
    for name in ("totals", "units", "newest", "dashboard"):
        versions.retire(name, batch_id)


def _row(figures: DataFrame, accounts: DataFrame, newest: DataFrame, units: DataFrame, products: DataFrame,
         k: int) -> DataFrame:
    """One dashboard row of single-row parts: figures, account count, and the two lists of ``k``."""
    users = accounts.agg(F.count(F.lit(1)).alias("total_users"))
    place = F.struct((-F.unix_micros("created_at")).alias("a"), (-F.col("order_id")).alias("b")).alias("place")
    fields = ["order_id", "user_id", "total_amount", "status", "created_at"]
    recent = newest.agg(F.sort_array(F.collect_list(F.struct(place, *fields))).alias("all")).select(
        F.transform("all", lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias("recent_orders"))
    sold = units.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    top = top_k(sold, [F.col("total_sold").desc(), F.col("product_id").asc()], k)
    best = top.agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "name", "total_sold"))).alias("all")).select(
        F.transform("all", lambda s: F.struct(*[s[f].alias(f) for f in ("product_id", "name", "total_sold")]))
        .alias("top_products"))
    return figures.crossJoin(users).crossJoin(recent).crossJoin(best).select(
        "total_revenue", "total_orders", "total_users", "recent_orders", "top_products")


def dashboard(orders: DataFrame, lines: DataFrame, products: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    """The dashboard row computed at once from the present state of every order."""
    figures = orders.agg(
        F.coalesce(F.sum(F.when(F.col("status").isin(*REALIZED), F.col("total_amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("total_revenue"),
        F.count_distinct("id").alias("total_orders"))
    newest = _newest(orders.select(F.col("id").alias("order_id"), "user_id", "total_amount", "status", "created_at"), k)
    units = A.units_by_product(A.realized_lines(lines, orders)).withColumnRenamed("units", "total_sold")
    return _row(figures, accounts, newest, units, products, k)
