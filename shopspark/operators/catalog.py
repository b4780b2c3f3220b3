"""Catalogue maintenance: seeding the default categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.text import fold, trim_ws
from shopspark.functions.times import ts_lit

# The shop's default categories, in seeding order.
DEFAULT_CATEGORIES = ("Electronics", "Fashion", "Home & Kitchen", "Books", "Sports & Outdoors", "Beauty", "Health",
                      "Toys & Games", "Automotive", "Office Supplies")


def append_missing(target: DataFrame, rows: DataFrame, key: str, only_if_empty: bool = False) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is absent from ``target`` (compared trimmed, ignoring case and accents).

    With ``only_if_empty`` nothing is returned when ``target`` has any row.
    """
    existing = target.select(fold(trim_ws(key)).alias("_k"))
    new = rows.withColumn("_k", fold(trim_ws(key))).join(existing, "_k", "left_anti").drop("_k")
    if only_if_empty:
        empty = target.limit(1).agg((F.count(F.lit(1)) == 0).alias("_empty"))
        new = new.crossJoin(F.broadcast(empty)).filter("_empty").drop("_empty")
    return new


def append_missing_categories(categories: DataFrame, as_of=None, only_if_empty: bool = False,
                              names: tuple[str, ...] = DEFAULT_CATEGORIES) -> DataFrame:
    """The categories table with every missing default category appended (ids continue the max id)."""
    spark = categories.sparkSession
    seeds = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "_pos int, name string")
    missing = append_missing(categories, seeds, "name", only_if_empty)
    base = categories.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)).cast("bigint").alias("_base"))
    # At most len(names) rows: the numbering window is bounded by the seed list.
    numbered = missing.withColumn("_n", F.row_number().over(Window.orderBy("_pos")))
    now = ts_lit(as_of)
    added = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_n")).cast("bigint").alias("id"), "name",
        F.lit(None).cast("string").alias("description"), F.lit(True).alias("is_active"),
        now.alias("created_at"), now.alias("updated_at"))
    return categories.select("id", "name", "description", "is_active", "created_at", "updated_at").unionByName(added)
