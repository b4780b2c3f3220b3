"""Mixing sources to target weights by nested hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
#: A source's target stops at so many times its size.
MOST_REPEATS = 3
#: Bits of the hash that each histogram tells apart.
DIGIT = 10
LEVELS = 3
HASH_BITS = 63
#: Documents with a larger share of their source's target than this are chosen one by one.
LARGE = 0.02


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. All
    sizes together are shared out by weight; where a share exceeds
    ``most_repeats`` times the source's size it stops there, and the excess
    goes to the others by weight. Sources reach that limit in the order of
    limit per weight, so one pass over them in that order settles all.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everything)
                                       - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                             / F.sum("weight").over(onwards))
    free = F.col("weight") * F.col("level") < F.col("limit")
    level = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), "source", "level"))).over(everything)["level"]
    return table.select("source", "source_size",
                        F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target"))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``key`` of ``budgets`` (key, budget) the hash up to which its documents come nearest the budget.

    ``docs`` has key, hash (non-negative) and size. A histogram of sizes by
    leading hash digits shows the one bucket in which the budget is reached;
    only that bucket's documents go on to the next digits. After ``LEVELS``
    histograms a bucket holds a billionth of its source, and its few hashes
    are added up one by one.
    """
    inside = docs.join(budgets, "key")
    for level in range(1, LEVELS + 2):
        shift = HASH_BITS - DIGIT * level if level <= LEVELS else 0
        inside = inside.withColumn("bucket", F.shiftright("hash", shift))
        counts = inside.groupBy("key", "bucket").agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        up_to = Window.partitionBy("key").orderBy("bucket")
        counts = counts.withColumn("filled", F.sum("size").over(up_to))
        reached = (counts.where(F.col("filled") >= F.col("budget")).groupBy("key")
                   .agg(F.min_by(F.struct("bucket", (F.col("budget") - F.col("filled") + F.col("size")).alias("left"),
                                          "size"), "bucket").alias("at")))
        if level <= LEVELS:
            edge = reached.select("key", F.col("at.bucket").alias("bucket"), F.col("at.left").alias("budget"))
            inside = inside.drop("budget").join(edge, ["key", "bucket"])
    whole = F.col("at.left") * 2 >= F.col("at.size")
    return reached.select("key", (F.col("at.bucket") - F.when(whole, 0).otherwise(1)).alias("threshold"))


def _large_ones(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``key`` with large documents the hashes of those ``chosen``, and the sum ``taken`` of their sizes.

    ``docs`` has only large documents. They are gone through in the order of
    their hashes. One that fits the budget is taken while large documents have
    not had their share of it, or while the others could not fill the rest.
    If they can't in the end, the smallest large one left is taken where that comes nearer.
    """
    # Of a source with size S and target T at most S / T / LARGE rows are large, and S / T is at most the sum of all weights.
    found = docs.groupBy("key", "hash").agg(F.sum("size").alias("size")).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("docs"), F.sum("size").alias("large")).join(targets, "key")
    others, budget = F.col("source_size") - F.col("large"), F.col("budget")
    share = budget * F.col("large") / F.col("source_size")

    def take(done: Column, doc: Column) -> Column:
        left = budget - done["taken"]
        fits = (doc["size"] <= left) & ((done["taken"] < share) | (left > others))
        return F.when(fits, _taken(done["taken"] + doc["size"], F.concat(done["chosen"], F.array(doc["hash"])))).otherwise(done)

    found = found.withColumn("at", F.aggregate("docs", _taken(F.lit(0), F.array().cast("array<bigint>")), take))
    left = budget - F.col("at.taken")
    spare = F.array_min(F.transform(F.filter("docs", lambda doc: ~F.array_contains(F.col("at.chosen"), doc["hash"])),
                                    lambda doc: F.struct(doc["size"].alias("size"), doc["hash"].alias("hash"))))
    nearer = F.coalesce((left > others) & (F.abs(spare["size"] - left) < left - others), F.lit(False))
    return found.select("key", F.when(nearer, _taken(F.col("at.taken") + spare["size"], F.concat("at.chosen", F.array(spare["hash"]))))
                        .otherwise(F.col("at")).alias("at")).select("key", "at.taken", "at.chosen")


def _taken(size: Column, hashes: Column) -> Column:
    return F.struct(size.cast("bigint").alias("taken"), hashes.alias("chosen"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with the number of times that the mix takes each row.

    Size is the number of words. A source takes all its documents as often as
    its target holds its size, and once more those whose hash lies under a
    threshold, chosen so that the source's sum comes nearest its target. A
    larger target keeps all that a smaller one took. Documents that are large
    for the target are chosen one by one before that. Whole documents are
    taken, so a source may miss its target by half of one that is not large, or
    by more where it has too few of those. The hash
    covers id and text: reruns agree, and only rows that repeat in both
    share their fate. Null sources form one source; null texts have size 0.

    Returns ``row`` (the input's columns as a struct), ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``most_repeats``).
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
                         F.xxhash64(F.col(doc_id), F.col(text)).bitwiseAND(F.lit(2**63 - 1)).alias("hash"))
    sizes = scratch.keep(placed.select("source", "size", "hash"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most_repeats).withColumn(
        "all", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    # A source's key stands for its name, with one for null.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    targets = scratch.keep(targets.select(key, "source_size", "target", F.col("all").cast("int").alias("all")))
    targets = targets.withColumn("budget", F.col("target") - F.col("all") * F.col("source_size"))
    budgets = targets.where("budget > 0").select("key", "source_size", "target", "budget")
    is_large = F.col("size") > F.col("target") * LARGE
    open_ = sizes.select(key, "hash", "size").where("size > 0").join(budgets, "key")
    large = scratch.keep(_large_ones(open_.where(is_large).select("key", "hash", "size"), budgets))
    rest = budgets.join(large, "key", "left").select("key", (F.col("budget") - F.coalesce("taken", F.lit(0))).alias("budget"))
    rest = rest.where("budget > 0")
    thresholds = _thresholds(open_.where(~is_large).select("key", "hash", "size"), rest)
    # Where the others together do not reach the budget there is no threshold, and all of them are taken.
    thresholds = rest.select("key").join(thresholds, "key", "left").fillna(2**63 - 1, ["threshold"])
    plan = scratch.keep(targets.join(thresholds, "key", "left").join(large.select("key", "chosen"), "key", "left"))
    once_more = F.when(is_large, F.array_contains("chosen", F.col("hash"))).otherwise(F.col("hash") <= F.col("threshold"))
    return (placed.withColumn("key", key).join(plan, "key")
            .select("row", "size", "source_size", "target", (F.col("all") + F.coalesce(once_more, F.lit(False)).cast("int")).alias("copies")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix` takes it."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix(docs, **options).where("copies > 0").select("row", times).select("row.*")
