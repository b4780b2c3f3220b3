"""From raw documents to token ids: toxic text out, copies out, sources mixed, the rest encoded.

``run(spark, folder)`` reads the table ``documents`` of a folder and applies
``STAGES`` in order. Each stage is written to the shared folder named by
``spark.checkpoint.dir`` and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.llm import stages
from shopspark.llm.storage import Scratch
from shopspark.sources.tables import table_path

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact dedup", stages.drop_copies),
    ("near dedup", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that the stages keep."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    before = None
    for _, stage in STAGES:
        after = scratch.keep(stage(spark, docs, data_dir))
        if before is not None:
            scratch.drop(before)
        docs = before = after
    return docs
