"""Intermediate tables of one run, written to the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.session import new_run_dir


class Scratch:
    """A folder of this run's own, where stages leave tables that later stages read again.

    A written table cuts the lineage and outlives lost executors, since the
    folder is shared. :meth:`drop` removes a table that no later stage reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._paths: dict[int, str] = {}

    def path(self) -> str:
        """A path in the folder that no table has yet."""
        self._paths[len(self._paths)] = path = f"{self.root}/{len(self._paths)}"
        return path

    def keep(self, frame: DataFrame, rows_at_once: int | None = None) -> DataFrame:
        """Compute ``frame`` once and return it as a table read from the folder.

        Tasks hold a whole row group in memory, which by default has 100 rows
        at least. ``rows_at_once`` bounds it for tables whose rows are megabytes.
        """
        path = self.path()
        writer = frame.write.option("compression", "zstd")
        if rows_at_once:
            writer = writer.option("parquet.block.row.count.limit", rows_at_once)
        writer.parquet(path)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        kept.stored_at = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`keep` of this object wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            if table.stored_at in self._paths.values():
                path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
                path.getFileSystem(conf).delete(path, True)
