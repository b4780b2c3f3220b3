"""Connected components of a large graph, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch


def _attach(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Each edge seen from its node ``u`` with the smallest node ``low`` that u touches, itself included.

    The minima are written first, so that both sides of the join come straight
    from a shuffle and Spark can split a node with very many edges.
    """
    lows = scratch.keep(edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")))
    return edges.join(lows, "u"), lows


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the edges ``u``-``v`` can reach.

    Alternates two contractions: every node hands its larger neighbours to its
    smallest one, then every node hands its smaller neighbours to the smallest
    of them. Links stay intact and trees flatten into stars, after about as
    many rounds as the logarithm of the longest path. Nodes that are a
    component's smallest are left out of the result.
    """
    now = scratch.keep(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct())
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        seen, lows = _attach(both, scratch)
        large = scratch.keep(seen.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        seen, lows_below = _attach(large, scratch)
        to_low = seen.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        own = lows_below.select("u", F.col("low").alias("v"))
        after = scratch.keep(to_low.unionByName(own).distinct())
        changed = not after.exceptAll(now).isEmpty()
        scratch.drop(now, lows, large, lows_below)
        now = after
        if not changed:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
