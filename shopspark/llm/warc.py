"""WARC archives of captured pages: writing, reading back, and a merged index of capture histories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Archive(NamedTuple):
    """A folder of WARC files and the id of the warcinfo record that all their records name."""

    path: str
    info: str

    @property
    def opening(self) -> str:
        """How every record begins. The id is drawn anew for each archive, so no payload holds this text."""
        return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{self.info}>\r\n"


def payload_digest(payload: Column) -> Column:
    """Base32 of the SHA-1: each 10 hexadecimal digits are 8 digits to the base 32, renamed to the usual alphabet."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """The URL's host with its labels reversed, then path and query: captures of one site sort together."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), r"^www\.", "")
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archive(captures: DataFrame, path: str, revisit_from: int = 0, compression: str = "gzip") -> Archive:
    """Write one record per row of ``captures`` (id, url, captured_at, payload text) as WARC files.

    Of payloads that are equal and at least ``revisit_from`` bytes long, the
    one with the largest id is a response; the others are revisit records that
    refer to it and carry no payload, only its digest and length. Rows that
    share the largest id are all responses, and so are rows without an id.
    Null payloads are empty. Line breaks in a URL are written as %0D and %0A.
    Spark's text writer puts the records into files, one per task.
    """
    archive = Archive(path, str(uuid.uuid4()))
    rows = captures.select(F.col("id").cast("long").alias("id"), "captured_at",
                           F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
                           F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn("n", F.octet_length("payload"))
    repeated = (rows.where(F.col("n") >= revisit_from).groupBy("digest")
                .agg(F.max("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(repeated.select("digest", "first_id"), "digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("first_id"), F.lit(False))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), number.cast("string"), F.lit(">"))

    date = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("captured_at").cast("timestamp_ntz")),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(archive.opening), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("id"))), field("WARC-Target-URI", F.col("url")), field("WARC-Date", date),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Payload-Length", F.col("n").cast("string")),
        field("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    # The writer ends each record with the two line breaks that the format asks for.
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression)
     .text(path))
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The records of an archive: id, url, captured_at, record_type, refers_to, payload, payload_bytes, payload_digest.

    Files are split at the opening lines of records. Length and digest of a
    response are taken from the payload read, those of a revisit from its
    header; a revisit's payload is null.
    """
    value = F.col("value")
    head = F.substring_index(value, "\r\n\r\n", 1)
    rows = (spark.read.option("lineSep", archive.opening).text(archive.path).where(value != "")
            .select(head.alias("head"), F.substring(value, F.length(head) + 5 + len(HTTP),
                                                    F.length(value) - F.length(head) - len(HTTP) - 8).alias("payload")))

    def field(name: str, pattern: str = ".*") -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: ({pattern})\r?$", 1)
        return F.when(found != "", found)

    kind = field("WARC-Type")
    response = kind == "response"
    return rows.select(
        field("WARC-Record-ID", "<urn:capture:-?[0-9]+>").alias("urn"), field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date")).alias("captured_at"), kind.alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), "-?[0-9]+", 0).cast("long").alias("refers_to"),
        F.when(response, F.col("payload")).alias("payload"),
        F.when(response, F.octet_length("payload")).otherwise(field("WARC-Payload-Length").cast("int")).cast("long").alias("payload_bytes"),
        F.when(response, payload_digest(F.col("payload"))).otherwise(F.substring(field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
    ).select(F.regexp_extract("urn", "-?[0-9]+", 0).cast("long").alias("id"), "*").drop("urn")


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next winner replays one path."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = runs
        self.next = [0] * len(runs)
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _head(self, run: int) -> tuple:
        at = self.next[run]
        return (0, self.runs[run][at]) if at < len(self.runs[run]) else (1,)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # no one to meet yet
                self.losers[node] = run
                return
            if self._head(other) < self._head(run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self._head(self.losers[0])[0] == 0:
            run = self.losers[0]
            yield self.runs[run][self.next[run]]
            self.next[run] += 1
            self._play(run)


def capture_histories(records: DataFrame) -> DataFrame:
    """Index entries of ``records`` in one global order by URL key, capture time and id.

    Each task sorts the entries of the files it read and writes them as a run.
    The keys are then cut into ranges, small enough for a task and also cutting
    through a URL with very many captures, and every range merges its part of
    all runs. Entries are the columns of ``records`` without the payload, and
    ``url_key``. Read in the order of partitions, the result is sorted.
    """
    scratch = Scratch(records.sparkSession, "captures")
    order = ["url_key", "captured_at", "id"]
    entries = records.drop("payload").withColumn("url_key", url_key(F.col("url")))
    runs = scratch.keep(entries.withColumn("run", F.spark_partition_id()).sortWithinPartitions(*order))
    columns = entries.columns
    keys = [columns.index(k) for k in order]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        parts: dict[int, list[tuple]] = {}
        sort_keys = zip(*(table.column(k).cast(pa.int64()) if pa.types.is_timestamp(table.column(k).type)
                          else table.column(k) for k in keys))
        for at, (run, key) in enumerate(zip(table.column("run").to_pylist(), sort_keys)):
            parts.setdefault(run, []).append((*((v.is_valid, v.as_py() if v.is_valid else 0) for v in key), at))
        for part in parts.values():
            part.sort()  # blocks of a run may arrive in any order; each is sorted, which makes this a merge
        taken = pa.array([entry[-1] for entry in LoserTree(list(parts.values()))], pa.int64())
        yield from table.drop_columns(["run"]).take(taken).to_batches()

    schema = entries.schema
    return runs.repartitionByRange(*order).mapInArrow(merge, schema)
