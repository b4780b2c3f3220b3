"""Sinks: report exports (CSV, JSON Lines) and atomic multi-table snapshots.

Plain Parquet folders cannot be updated in place, so a job that changes
tables writes each new table under one snapshot id and publishes that id
last, by appending one row to the ``_published`` log of the target folder.
Readers take the newest published id, so a half-written snapshot (a lost
executor, a killed job) is never seen, and a rerun simply writes a new one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_KINDS = ("sales", "users", "products")

# Timestamps round-trip through text at full microsecond precision, in UTC.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "timestampFormat": TS_FORMAT,
                "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Writing: empty strings are quoted ("") so they read back as empty, not null.
_CSV_WRITE = {**_CSV_OPTIONS, "emptyValue": '""'}
# Reading: quoted fields may span lines; an unquoted empty field is null and a quoted one ("") the
# empty string (the null token is moved to a control character that text fields never hold).
_CSV_READ = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def check_report_kind(kind: str) -> str:
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown report kind {kind!r}; expected one of {', '.join(REPORT_KINDS)}")
    return kind


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with one header line per file; quotes double, nulls are empty fields."""
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines folder; null fields are written as null, decimals as exact numbers."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampFormat", TS_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TS_FORMAT).json(path)


def export_report(spark: SparkSession, report: DataFrame, kind: str, path: str, fmt: str = "json") -> DataFrame:
    """Write a report of ``kind`` to ``path`` as ``csv`` or ``json``; return the files read back."""
    check_report_kind(kind)
    if fmt == "csv":
        write_csv(report, path)
        return read_csv(spark, path, report.schema)
    if fmt == "json":
        write_json(report, path)
        return read_json(spark, path, report.schema)
    raise ValueError(f"unknown export format {fmt!r}")


def new_snapshot_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                     snapshot_id: str | None = None) -> str:
    """Write every table under ``root/<snapshot_id>/<name>`` and then publish the id.

    Returns the snapshot id. Tables are written one after another; the id is
    appended to ``root/_published`` only after all of them succeeded.
    """
    sid = snapshot_id or new_snapshot_id()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{sid}/{name}")
    marker = spark.createDataFrame(
        [(sid, datetime.now(timezone.utc), sorted(tables))],
        "snapshot_id string, published_at timestamp, tables array<string>")
    marker.coalesce(1).write.mode("append").parquet(f"{root}/_published")
    return sid


def read_snapshot(spark: SparkSession, root: str, name: str, snapshot_id: str | None = None) -> DataFrame:
    """Read table ``name`` of a published snapshot (the newest when no id is given)."""
    if snapshot_id is None:
        log = spark.read.parquet(f"{root}/_published")
        latest = log.orderBy(F.col("published_at").desc()).select("snapshot_id").limit(1).collect()
        if not latest:
            raise FileNotFoundError(f"no published snapshot under {root}")
        snapshot_id = latest[0][0]
    return spark.read.parquet(f"{root}/{snapshot_id}/{name}")
