"""Shared shape of the bulk request processors.

A processor turns the logged requests of some routes into one result row per
request (accepted or rejected with a reason) plus new versions of the tables
it changes. New rows get ids ``max(existing id) + seq`` so ids are unique,
repeatable on a rerun, and need no global numbering pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.session import checkpoint_shared
from shopspark.sources import requests as R


@dataclass
class CommandResult:
    """Per-request outcomes, the changed tables, outbox rows and side reports of one job run."""

    results: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    outbox: DataFrame | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def outputs(self) -> dict[str, DataFrame]:
        out = {"results": self.results, **self.tables, **self.reports}
        if self.outbox is not None:
            out["outbox"] = self.outbox
        return out


def command_requests(api_requests: DataFrame, method: str, pattern: str) -> DataFrame:
    """Requests of one route, each seq once, with ``_v`` (the body as VARIANT) and ``_malformed``.

    A body that is present but not JSON is malformed; an absent body is not.
    """
    reqs = R.route_requests(api_requests, method, pattern)
    v = R.body()
    return reqs.withColumn("_v", v).withColumn("_malformed", F.col("body").isNotNull() & v.isNull())


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check (checks are (failed, reason) pairs), else null."""
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def next_ids(table: DataFrame) -> DataFrame:
    """One row ``_base`` = max(id) of ``table`` (0 when empty), to offset new ids by seq."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_base"))


def with_new_ids(rows: DataFrame, table: DataFrame, seq_col: str = "seq", id_col: str = "id") -> DataFrame:
    """Give ``rows`` ids ``max(table.id) + seq`` (one-row base, broadcast)."""
    return (rows.crossJoin(F.broadcast(next_ids(table)))
            .withColumn(id_col, (F.col("_base") + F.col(seq_col)).cast("bigint")).drop("_base"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A job publishes several tables derived from the same decisions; without
    this each written table would re-read and re-parse the request log.
    """
    return checkpoint_shared(df)
