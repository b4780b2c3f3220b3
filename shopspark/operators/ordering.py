"""Distributed ordering helpers: whole-table ranks, pages and top-k.

A whole-table rank never funnels all rows through one task: a distributed sort
leaves them in ranges, and their places there are shifted by the row counts of
the ranges before (one row per partition, so the offset table is tiny and safe
to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.session import checkpoint_shared


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n over the whole DataFrame in ``order_cols`` order.

    ``order_cols`` must give a total order (end with a unique key). The sort's
    range partitioning is the only shuffle: row ids of the sorted partitions
    hold the partition in their upper and the place in it in their lower 33
    bits, so a rank is that place plus the sizes of the partitions before.
    """
    # Written once to the shared folder: sizes and ranks then read the same rows in the same partitions.
    ordered = checkpoint_shared(df.orderBy(*order_cols).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ordered.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(rank_col, (F.col("_off") + place).cast("bigint"))
            .drop("_at", "_part", "_off"))


def rank_small(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank a result whose size is bounded by a small dimension (one row per category or
    per payment method) with a single ordered window; use :func:`global_rank` otherwise."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def rank_within(df: DataFrame, keys: list[str], order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n inside each group of ``keys``, in ``order_cols`` order.

    Unlike a window partitioned by the keys, a group holding a large share of
    the rows is not sent to one task: the whole table is ranked by (keys,
    order) with :func:`global_rank`, and each group's first global rank is
    subtracted. ``order_cols`` must end with a unique key.
    """
    ranked = global_rank(df, [F.col(k).asc_nulls_first() for k in keys] + order_cols, "_g")
    starts = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    joined = ranked.join(starts.select(*[starts[k].alias(f"_s_{k}") for k in keys], "_g0"),
                         [ranked[k].eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    return (joined.withColumn(rank_col, (F.col("_g") - F.col("_g0") + 1))
            .drop("_g", "_g0", *[f"_s_{k}" for k in keys]))


def positive_int(value, default: int) -> int:
    """Parse a page or limit parameter; anything but a positive integer gives ``default``."""
    try:
        text = str(value).strip()
        n = int(text) if text.lstrip("+").isdigit() else 0
    except (TypeError, ValueError):
        n = 0
    return n if n > 0 else default


def top_k(df: DataFrame, order_cols: list[Column], k: int, offset: int = 0,
          rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Rows ``offset + 1 .. offset + k`` of ``df`` in ``order_cols`` order, with their position.

    Spark plans this as TakeOrderedAndProject: each task keeps only its best
    ``offset + k`` rows, so no full sort or shuffle of ``df`` happens. The
    final numbering runs over at most ``k`` rows.
    """
    page = df.orderBy(*order_cols)
    if offset:
        page = page.offset(offset)
    page = page.limit(k)
    return page.withColumn(rank_col, (F.lit(offset) + F.row_number().over(Window.orderBy(*order_cols)))
                           .cast(rank_type))


def paginate(df: DataFrame, order_cols: list[Column], page=1, limit=10,
             default_limit: int = 10, count_of: DataFrame | None = None) -> DataFrame:
    """One page of ``df`` with rank, page, page_size, total_items and total_pages.

    ``total_items`` comes from a one-row count that is cross-joined onto the
    page (both sides are bounded: one row and ``limit`` rows). ``count_of``
    names a cheaper frame with the same row count (such as the base table of
    a left join), so the count does not repeat the joins.
    """
    p = positive_int(page, 1)
    size = positive_int(limit, default_limit)
    rows = top_k(df, order_cols, size, (p - 1) * size, rank_type="bigint")
    total = (df if count_of is None else count_of).agg(F.count(F.lit(1)).alias("total_items"))
    return (rows.crossJoin(F.broadcast(total))
            .withColumn("page", F.lit(p))
            .withColumn("page_size", F.lit(size))
            .withColumn("total_pages", F.ceil(F.col("total_items") / F.lit(size)).cast("bigint")))
