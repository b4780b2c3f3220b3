"""Live feeds on Structured Streaming: alerts, change events, search counts, dashboards, settlement.

Every feed takes a streaming DataFrame, a work folder (its checkpoint and
sinks live there) and a trigger. Sinks are exactly-once across restarts:
file sinks commit through the checkpoint, and ``foreachBatch`` writers
overwrite a folder named by the batch id, so replaying a batch after a crash
rewrites the same files. Each ``run_*`` function returns the feed's current
result read back in batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.functions.rules import LOW_STOCK_THRESHOLD
from shopspark.functions.times import to_utc, ts_lit, utc_date
from shopspark.operators import analytics as A
from shopspark.operators import payments as P
from shopspark.operators import search as Se
from shopspark.sources.tables import SCHEMAS, table_path
from shopspark.streaming.dashboard import dashboard, refresh
from shopspark.streaming.versions import Versions, latest_batch

DASHBOARD_REFRESH = "30 seconds"
PRODUCT_REFRESH = "10 seconds"
#: Bytes of files that one micro-batch takes at most, so that a feed catches up with a long history in few batches.
BATCH_BYTES = 1 << 30
SALES = "product_id long, date date, sold long, revenue decimal(20,2)"
#: Whether Spark runs batches without data, only to let old state go.
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _reader(spark: SparkSession, name: str, max_files: int | None):
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", max_files)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet``, one file or a folder of files, with its declared schema.

    A micro-batch takes up to ``BATCH_BYTES`` of files, or ``max_files`` of them where given.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(data_dir, name), name, max_files)
    return _reader(spark, name, max_files).option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file arriving in ``folder`` as rows of table ``name``; see :func:`stream_table`."""
    return _reader(spark, name, max_files).parquet(folder)


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _run(writer, trigger: str | None, wait: bool):
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Stateless feeds
# ---------------------------------------------------------------------------

def inventory_alerts(products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """An alert per arriving product row with stock at or below the threshold."""
    return products.filter(F.col("stock") <= threshold).select(
        F.col("id").alias("product_id"), F.col("stock").alias("stock_level"), F.col("updated_at").alias("timestamp"))


def _iso(c):
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz")), ISO_UTC)


def _payload(df: DataFrame) -> F.Column:
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        fields.append((_iso(c) if isinstance(f.dataType, T.TimestampType) else c).alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def change_feed(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Typed change events for every arriving order and product row (payload = the row as JSON)."""
    o = orders.select(F.lit("order").alias("entity"), F.col("id").alias("entity_id"),
                      F.col("updated_at").alias("event_time"), _payload(orders).alias("payload"))
    p = products.select(F.lit("product").alias("entity"), F.col("id").alias("entity_id"),
                        F.col("updated_at").alias("event_time"), _payload(products).alias("payload"))
    return o.unionByName(p)


def run_append(stream: DataFrame, workdir: str, trigger: str | None = None, wait: bool = True):
    """Append a stateless stream to a Parquet sink under ``workdir`` (exactly once via the checkpoint)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{workdir}/checkpoint").option("path", f"{workdir}/sink"))
    return _run(writer, trigger, wait)


# ---------------------------------------------------------------------------
# Running search counts
# ---------------------------------------------------------------------------

def search_counts(api_requests: DataFrame) -> DataFrame:
    """Running (query, search_count, last_searched_at) from a request stream; each seq counts once."""
    terms = Se.search_terms(api_requests)
    return terms.groupBy("query").agg(F.count(F.lit(1)).alias("search_count"), F.max("ts").alias("last_searched_at"))


def run_search_counts(api_requests: DataFrame, workdir: str, trigger: str | None = None, wait: bool = True):
    """Keep the running counts of every term; each batch writes the full table under its batch id."""
    counts = search_counts(api_requests)
    versions = Versions(api_requests.sparkSession, workdir)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write("counts", batch_id, batch)
        versions.retire("counts", batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", f"{workdir}/checkpoint"))
    return _run(writer, trigger, wait)


# ---------------------------------------------------------------------------
# Live dashboard
# ---------------------------------------------------------------------------

def run_dashboard(orders: DataFrame, lines: DataFrame, products: DataFrame, accounts: DataFrame,
                  workdir: str, trigger: str | None = None, wait: bool = True):
    """Refresh the dashboard from arriving order rows; each batch updates running totals and writes one row."""
    versions = Versions(orders.sparkSession, workdir)

    def write(arrived: DataFrame, batch_id: int) -> None:
        refresh(arrived, lines, products, accounts, versions, batch_id)

    writer = orders.writeStream.foreachBatch(write).option("checkpointLocation", f"{workdir}/checkpoint")
    return _run(writer, trigger, wait)


# ---------------------------------------------------------------------------
# Live product analytics
# ---------------------------------------------------------------------------

def product_sales_stream(sale_lines: DataFrame, orders: DataFrame, as_of=None, days: int = 30,
                         ids: DataFrame | None = None) -> DataFrame:
    """The sales (product_id, date, sold, revenue) that a stream of order lines adds; each line id counts once.

    Only lines of realised orders of the last ``days`` before ``as_of`` enter
    the state. Their event time is the order's creation, or ``as_of`` where
    that is earlier, so no line of the period is ever late. Restarting the
    feed from its checkpoint with a later ``as_of``, by whole days, moves the
    watermark, and what lies before the new period leaves the state.
    """
    now = to_utc(as_of)
    sold = A.realized(orders).filter(F.col("created_at") >= ts_lit(now - timedelta(days=days))).select(
        F.col("id").alias("order_id"), utc_date("created_at").alias("date"),
        F.least("created_at", ts_lit(now)).alias("sold_at"))
    lines = sale_lines.select("id", "order_id", "product_id", "quantity", "price").join(sold, "order_id")
    if ids is not None:
        lines = lines.join(ids.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    once = lines.withWatermark("sold_at", f"{days + 1} days").dropDuplicates(["id", "sold_at"])
    return once.select("product_id", "date", F.col("quantity").cast("bigint").alias("sold"),
                       (F.col("price") * F.col("quantity")).alias("revenue"))


def newest_sales(sales: DataFrame) -> DataFrame:
    """The last written figures of each product and day."""
    return (sales.groupBy("product_id", "date").agg(F.max_by(F.struct("sold", "revenue"), "batch").alias("last"))
            .select("product_id", "date", "last.sold", "last.revenue"))


def changed_sales(added: DataFrame, former: DataFrame) -> DataFrame:
    """The new figures of each product and day that ``added`` has sales of; ``former`` holds the figures so far."""
    both = added.withColumn("changed", F.lit(True)).unionByName(former.withColumn("changed", F.lit(False)))
    return (both.groupBy("product_id", "date")
            .agg(F.sum("sold").alias("sold"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.bool_or("changed").alias("changed"))
            .where("changed").drop("changed"))


def run_product_analytics(sale_lines: DataFrame, orders: DataFrame, workdir: str, as_of=None,
                          ids: DataFrame | None = None, trigger: str | None = None, wait: bool = True):
    """Keep sales by product and day; each batch writes only the figures it changed.

    The stream's state holds line ids alone. Figures are added up in the log
    that the batches write. No result waits for the watermark, so old ids
    leave with the next lines and not in a batch of their own.
    """
    spark = sale_lines.sparkSession
    versions = Versions(spark, workdir)
    since = (to_utc(as_of) - timedelta(days=30)).date()

    def write(added: DataFrame, batch_id: int) -> None:
        former = newest_sales(versions.log("sales", batch_id, SALES).where(F.col("date") >= F.lit(since)))
        versions.append("sales", batch_id, changed_sales(added, former), newest_sales)

    writer = (product_sales_stream(sale_lines, orders, as_of, 30, ids).writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{workdir}/checkpoint"))
    eager = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        query = _run(writer, trigger, wait=False)  # keeps the settings that it starts with
    finally:
        spark.conf.set(EMPTY_BATCHES, eager)
    if wait:
        query.awaitTermination()
    return query


def product_analytics_view(spark: SparkSession, workdir: str, products: DataFrame, reviews: DataFrame, as_of=None,
                           days: int = 30) -> DataFrame:
    """The feed's sales of the last ``days`` before ``as_of`` with each product's review figures."""
    since = (to_utc(as_of) - timedelta(days=days)).date()
    sales = newest_sales(spark.read.parquet(f"{workdir}/sales")).where(F.col("date") >= F.lit(since))
    stats = A.product_review_stats(products, reviews).select("product_id", "total_reviews", "avg_rating")
    return sales.join(stats, "product_id", "left").select("product_id", "date", "sold", "revenue",
                                                          "total_reviews", "avg_rating")


# ---------------------------------------------------------------------------
# Continuous payment settlement
# ---------------------------------------------------------------------------

def run_payment_settlement(events: DataFrame, payments: DataFrame, orders: DataFrame, workdir: str,
                           trigger: str | None = None, wait: bool = True):
    """Settle webhook deliveries batch by batch, carrying payment state between batches.

    The state between batches is small and compacted: the current status of
    every payment touched so far (``pstate``) and the ids of orders paid by an
    applied success (``paid``). Each batch overlays them on the stored tables,
    applies its new events (redeliveries of an event id already seen are
    skipped), and writes the next state, the events it saw and the transitions
    it applied under its own batch id. A replayed batch id rewrites the same
    folders from the same previous state, so restarts neither lose nor
    double-apply events.
    """
    spark = events.sparkSession
    pstate_schema = "payment_id long, payment_status string, failure_reason string, processed_at timestamp"

    def state_before(batch_id: int):
        if batch_id == 0:
            return (spark.createDataFrame([], pstate_schema), spark.createDataFrame([], "order_id long"), None)
        prev = batch_id - 1
        pstate = spark.read.parquet(f"{workdir}/pstate/batch={prev}")
        paid = spark.read.parquet(f"{workdir}/paid/batch={prev}")
        seen = spark.read.parquet(f"{workdir}/seen").filter(F.col("batch") <= prev).select("event_id")
        return pstate, paid, seen

    def write(batch: DataFrame, batch_id: int) -> None:
        pstate, paid, seen = state_before(batch_id)
        fresh = batch.dropDuplicates(["seq"])
        if seen is not None:
            fresh = fresh.join(seen, "event_id", "left_anti")
        # The batch's new events are written first and read back: later steps and replays use the same rows.
        fresh.write.mode("overwrite").parquet(f"{workdir}/events/batch={batch_id}")
        fresh = spark.read.parquet(f"{workdir}/events/batch={batch_id}")
        result = P.settle_gateway_events(fresh, P.apply_payment_state(payments, pstate),
                                         P.apply_order_state(orders, paid))
        # An event counts as seen once a whole delivery of it was read.
        (fresh.select("event_id").distinct().join(result.reports["unparsable"], "event_id", "left_anti")
         .write.mode("overwrite").parquet(f"{workdir}/seen/batch={batch_id}"))
        changed = result.results.select("payment_id", "payment_status", "failure_reason", "processed_at")
        (pstate.join(changed.select("payment_id"), "payment_id", "left_anti").unionByName(changed)
         .write.mode("overwrite").parquet(f"{workdir}/pstate/batch={batch_id}"))
        applied = result.reports["applied_successes"]
        (paid.unionByName(applied.select("order_id")).distinct()
         .write.mode("overwrite").parquet(f"{workdir}/paid/batch={batch_id}"))
        result.results.write.mode("overwrite").parquet(f"{workdir}/touched/batch={batch_id}")
        applied.write.mode("overwrite").parquet(f"{workdir}/transitions/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", f"{workdir}/checkpoint")
    return _run(writer, trigger, wait)


def settlement_view(spark: SparkSession, workdir: str, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Final state of every payment touched so far, with its order's state."""
    newest = spark.read.parquet(f"{workdir}/pstate").agg(F.max("batch")).first()[0]
    pstate = spark.read.parquet(f"{workdir}/pstate/batch={newest}")
    paid = spark.read.parquet(f"{workdir}/paid/batch={newest}")
    owners = payments.select(F.col("id").alias("payment_id"), "order_id")
    o = P.apply_order_state(orders, paid).select(F.col("id").alias("order_id"), F.col("status").alias("order_status"),
                                                 F.col("payment_status").alias("order_payment_status"))
    return pstate.join(owners, "payment_id").join(o, "order_id", "left").select(
        "payment_id", "order_id", "payment_status", "failure_reason", "processed_at", "order_status",
        "order_payment_status")
