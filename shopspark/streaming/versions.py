"""Tables of a live feed, written once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Newest versions that stay, so that readers can finish while the next batch is written.
KEPT = 3
#: Batches of a log of changes after which what they left is written together.
MERGE_BATCHES = 20


class Versions:
    """Tables under ``root`` with one folder ``batch=<id>`` per micro-batch.

    A replayed batch rewrites its own folder from the version before it, so a
    restart neither loses nor repeats anything. :meth:`retire` removes old
    versions, and only those that this object wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, set[int]] = {}

    def write(self, name: str, batch_id: int, table: DataFrame) -> DataFrame:
        """Write the version of ``batch_id`` and return it as stored."""
        path = f"{self.root}/{name}/batch={batch_id}"
        table.write.mode("overwrite").parquet(path)
        self._written.setdefault(name, set()).add(batch_id)
        return self.spark.read.schema(table.schema).parquet(path)

    def before(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """The version that the batch before ``batch_id`` left; empty for the first batch."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch_id - 1}")

    def log(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """What :meth:`append` wrote before ``batch_id``, with the number ``batch`` of its version."""
        if batch_id == 0:
            return self.spark.createDataFrame([], f"{schema}, batch int")
        return self.spark.read.schema(f"{schema}, batch int").parquet(f"{self.root}/{name}").where(
            F.col("batch") < 2 * batch_id)

    def append(self, name: str, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add one batch to a log of changes and return it as stored.

        The changes of batch n are version 2n + 1. Every ``MERGE_BATCHES``
        batches, version 2n holds ``merge`` of all earlier versions, and once
        that batch is over, they go.
        """
        stored = self.write(name, 2 * batch_id + 1, changes)
        if batch_id and batch_id % MERGE_BATCHES == 0:
            earlier = self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch") < 2 * batch_id)
            self.write(name, 2 * batch_id, merge(earlier))
        elif batch_id > 1 and batch_id % MERGE_BATCHES == 1:
            self.retire(name, 2 * (batch_id - 1), 1)
        return stored

    def retire(self, name: str, batch_id: int, kept: int = KEPT) -> None:
        """Remove this object's versions of a table except the ``kept`` newest up to ``batch_id``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for old in sorted(b for b in self._written.get(name, ()) if b <= batch_id - kept):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/batch={old}")
            path.getFileSystem(conf).delete(path, True)
            self._written[name].discard(old)


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version under ``folder``; the others are not read."""
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")
