"""Stages of a corpus pipeline. Each takes (spark, docs, data_dir) and acts on all of ``docs``.

All but :func:`encode` return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import exact, mixing, pieces, simhash, toxicity
from shopspark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half; the folder's ``labels`` teach the model."""
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.scores(docs, model).where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.exact_duplicates(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Exactly one row of a group stays, also where ids repeat or are null; a row
    with an id goes before one without. ``docs`` is read twice and must yield
    the same rows in the same order, as a table scan does.
    """
    numbered = docs.withColumn("row_no", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(numbered, "row_no").select(F.col("doc_id").alias("row_no"), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")
    kept = (numbered.select("doc_id", "row_no").join(groups, "row_no")
            .groupBy("component_id").agg(F.min_by("row_no", first).alias("row_no")))
    return numbered.join(kept, "row_no", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix of sources; documents that it takes more than once are repeated."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and the piece ids of every document."""
    found = pieces.encode(docs.select("doc_id", "source", "text"), pieces.read_model())
    return found.select("row.doc_id", "row.source", F.size("ids").alias("n_tokens"), "ids")
