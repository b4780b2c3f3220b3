"""Read shop tables from the relational database the shop runs on, partitioned by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.sources.tables import apply_defaults


def scan_jdbc(spark: SparkSession, url: str, name: str, lower: int, upper: int, partitions: int,
              properties: dict[str, str] | None = None, table: str | None = None) -> DataFrame:
    """Read table ``name`` over JDBC in ``partitions`` parallel id ranges between ``lower`` and ``upper``.

    The bounds only split the id range into stride ranges; rows outside them
    are still read by the first and last partition. The result takes the
    declared schema and the model defaults, like ``scan_table``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
              .option("partitionColumn", "id").option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return apply_defaults(reader.load(), name)
