"""Exact deduplication through an extendible-hash index of normalised texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

#: Distinct texts that a bucket of the index holds before its part of the directory doubles.
BUCKET_TEXTS = 100_000
#: Leading hash bits up to which the directory may double; 2**12 cells at most are counted.
MAX_DEPTH = 12
LAST = 2**63 - 1


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(hashes: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """The index directory: one row per cell of ``MAX_DEPTH`` leading bits, with its bucket's depth and number.

    A bucket of local depth d holds all hashes that share their first d bits.
    The directory starts at depth 0 and doubles wherever a bucket would hold
    more than ``bucket_texts`` entries, so dense key ranges get more buckets.
    Counts are taken per cell first; all later steps see at most
    ``2**MAX_DEPTH`` rows. ``hashes`` has the column ``hash``.
    """
    cells = hashes.groupBy(_cell(F.col("hash")).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)"))
    full = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fits = (F.col("held") <= bucket_texts) | (F.col("depth") == MAX_DEPTH)
    return (levels.join(full, ["depth", "bucket"]).where(fits)
            .groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("at"))
            .select("cell", "at.depth", "at.bucket"))


def _cell(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - MAX_DEPTH).cast("int")


def build_index(docs: DataFrame, doc_id: str, text: str, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Write the index of distinct texts to shared files and return it.

    One row per distinct normalised text: ``depth`` and ``bucket`` (its place
    in the directory), ``hash``, ``text_sha256``, ``keep_id`` (smallest id),
    ``keep_row`` and ``group_size``. Grouping compares the texts' bytes, so
    different texts with one hash stay apart as entries of one chain. Copies
    are combined before the shuffle, and each task then owns a range of hash
    keys, written in that order; readers of a key range open few files.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"),
                       normalised(F.col(text)).alias("text"))
    texts = (rows.groupBy(F.xxhash64("text").alias("hash"), "text")
             .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"),
                  F.min_by("row", F.coalesce("id", F.lit(LAST))).alias("keep_row")))
    entries = scratch.keep(texts.select("hash", F.sha2("text", 256).alias("text_sha256"),
                                        "keep_id", "keep_row", "group_size"))
    placed = entries.join(F.broadcast(directory(entries, bucket_texts)), _cell(F.col("hash")) == F.col("cell"))
    index = scratch.keep(placed.drop("cell").repartitionByRange(F.shiftrightunsigned("hash", 1), "text_sha256")
                         .sortWithinPartitions(F.shiftrightunsigned("hash", 1)))
    scratch.drop(entries)
    return index


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    Texts are equal when they are identical after every run of ASCII white
    space became one space; a null text equals the empty one. Returns ``row``
    (all columns of the input as a struct, so that names cannot clash),
    ``keep_id`` (smallest non-null id of the group), ``group_size``, ``kept``
    (true for exactly one row of each group, also where an id repeats) and
    ``text_sha256`` (of the normalised text). An empty table gives an empty
    result. ``docs`` is read twice and must yield the same rows in the same
    order, as a table scan does.
    """
    index = build_index(docs, doc_id, text, bucket_texts)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.monotonically_increasing_id().alias("at"),
                       F.sha2(normalised(F.col(text)), 256).alias("text_sha256"))
    return (rows.join(index.select("text_sha256", "keep_id", "keep_row", "group_size"), "text_sha256")
            .select("row", "keep_id", "group_size", (F.col("at") == F.col("keep_row")).alias("kept"), "text_sha256"))
