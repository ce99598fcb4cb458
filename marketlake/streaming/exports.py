"""Structured Streaming jobs over landing folders of raw exports.

Each export batch lands as Parquet files in a folder (text columns plus the
``ingested_at`` landing time). Every job runs with a checkpoint folder, so a
restart resumes where the last committed micro-batch ended:

* appends go to file sinks, whose commit log makes them exactly-once;
* running results live in the state store (stateful aggregation in update
  mode); ``foreachBatch`` writes only the keys a batch changed, into a folder
  named by the micro-batch id, so a replayed batch rewrites the same rows and
  each batch costs its own size, not the table's.

Deduplication across batches keeps the seen rows in the state store (use the
RocksDB state store provider for large state); where a watermark can bound it,
state is evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from marketlake.functions.casts import lenient_double
from marketlake.functions.common import count_rows
from marketlake.functions.money import exact_sum, rounded
from marketlake.functions.timeparse import elapsed_hours, try_parse_wall_clock
from marketlake.operators.cleaning import has_required
from marketlake.operators.customers import CURRENT_STATE_COLUMNS, current_order_status
from marketlake.sources.bronze import INGESTED_AT
from marketlake.sources.snapshots import ChangeLog
from marketlake.specs import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, TableSpec

# How long after its purchase hour closes an order record still counts.
HOURLY_CUTOFF_HOURS = 48
# Records landing more than this many days after the order's last event are late.
LATE_AFTER_DAYS = 7

# An order is unpaid if no payment record lands within this many days after it.
PAID_WITHIN_DAYS = 7

UNPAID_COLUMNS = ["order_id", "first_seen_at", "first_paid_at"]
SELLER_REVENUE_COLUMNS = ["seller_id", "order_lines", "revenue_exact"]


def landed_schema(spec: TableSpec) -> StructType:
    return StructType(spec.raw_schema().fields + [StructField(INGESTED_AT, TimestampNTZType())])


def read_landing(spark: SparkSession, landing_dir: str, spec: TableSpec,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landed_schema(spec))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


# Fold a change log into its base every this many micro-batches.
COMPACT_EVERY = 50


def _change_writer(log: ChangeLog, keys: list[str], columns: list[str],
                   compact_every: int | None = None):
    """foreachBatch function: write the batch's changed keys, and every
    `compact_every` batches (default COMPACT_EVERY) fold the log into a new base."""
    def write(batch: DataFrame, batch_id: int) -> None:
        every = COMPACT_EVERY if compact_every is None else compact_every
        log.write(batch, batch_id)
        if every and batch_id > 0 and batch_id % every == 0:
            log.compact(keys, columns, batch_id)

    return write


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Silver orders, continuously.

def start_silver_orders(spark: SparkSession, landing_dir: str, silver_dir: str,
                        quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Two appends from one landing folder: silver orders (rows with order_id and
    customer_id) and quarantined rows (missing either), each deduplicated over
    all batches so an exact resend arriving later adds nothing."""
    rows = read_landing(spark, landing_dir, ORDERS, max_files_per_trigger).select(
        *ORDERS.column_names)
    kept = rows.where(has_required(ORDERS)).dropDuplicates()
    rejected = rows.where(~has_required(ORDERS)).dropDuplicates()
    queries = []
    for df, path, name in ((kept, silver_dir, "silver"), (rejected, quarantine_dir, "quarantine")):
        writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
        queries.append(_start(writer, f"{checkpoint_dir}/{name}", available_now))
    return queries


def read_silver_orders(spark: SparkSession, silver_dir: str) -> DataFrame:
    return spark.read.schema(ORDERS.raw_schema()).parquet(silver_dir)


# Late arrivals, as a side output.

def late_order_records(rows: DataFrame) -> DataFrame:
    """Records landing more than seven days after the order's last event."""
    events = [try_parse_wall_clock(c) for c in (
        "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date")]
    with_last = rows.withColumn("last_event_at", F.greatest(*events))
    deadline = F.col("last_event_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return with_last.where(F.col("last_event_at").isNotNull() & (F.col(INGESTED_AT) > deadline))


def start_late_arrivals(spark: SparkSession, landing_dir: str, late_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every late record as it is read. No state is kept, so none can be lost to
    files that land out of order; readers drop exact copies."""
    late = late_order_records(read_landing(spark, landing_dir, ORDERS, max_files_per_trigger))
    writer = late.writeStream.format("parquet").option("path", late_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


def read_late_arrivals(spark: SparkSession, late_dir: str) -> DataFrame:
    """One row per distinct late record."""
    return spark.read.parquet(late_dir).distinct().select(
        "order_id", "order_status", "last_event_at", INGESTED_AT,
        elapsed_hours("last_event_at", INGESTED_AT).alias("lag_hours"))


# Current order state, kept in the state store; changed keys land per batch.

def start_current_order_status(spark: SparkSession, landing_dir: str, state_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per order_id the row with the greatest landing time (then the
    greatest other columns) in the state store, and write the orders a batch
    changed. The choice is a max, so late records with older landing times never
    replace newer rows and replaying a batch changes nothing."""
    log = ChangeLog(spark, state_dir)
    rows = read_landing(spark, landing_dir, ORDERS, max_files_per_trigger)
    changed = current_order_status(rows)
    writer = changed.writeStream.outputMode("update").foreachBatch(
        _change_writer(log, ["order_id"], CURRENT_STATE_COLUMNS))
    return _start(writer, checkpoint_dir, available_now)


def read_current_order_status(spark: SparkSession, state_dir: str) -> DataFrame:
    return ChangeLog(spark, state_dir).current(["order_id"], CURRENT_STATE_COLUMNS)


# Orders without a payment in time.

def start_unpaid_orders(spark: SparkSession, orders_dir: str, payments_dir: str, state_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep when each order and its first payment landed, whichever comes first. Both are
    minimums, so neither reading order nor repeated rows matter."""
    def landed(path, spec, name, other):
        rows = read_landing(spark, path, spec, max_files_per_trigger)
        return rows.where(F.col("order_id").isNotNull()).select(
            "order_id", F.col(INGESTED_AT).alias(name), F.lit(None).cast("timestamp_ntz").alias(other))

    both = landed(orders_dir, ORDERS, "first_seen_at", "first_paid_at").unionByName(
        landed(payments_dir, ORDER_PAYMENTS, "first_paid_at", "first_seen_at"))
    first = both.groupBy("order_id").agg(
        F.min("first_seen_at").alias("first_seen_at"), F.min("first_paid_at").alias("first_paid_at"))
    writer = first.writeStream.outputMode("update").foreachBatch(
        _change_writer(ChangeLog(spark, state_dir), ["order_id"], UNPAID_COLUMNS))
    return _start(writer, checkpoint_dir, available_now)


def read_unpaid_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders without a payment, or with the first one later than seven days after them."""
    first = ChangeLog(spark, state_dir).current(["order_id"], UNPAID_COLUMNS)
    in_time = F.col("first_paid_at") <= F.col("first_seen_at") + F.expr(f"INTERVAL {PAID_WITHIN_DAYS} DAYS")
    return first.where(F.col("first_seen_at").isNotNull() & ~F.coalesce(in_time, F.lit(False)))


# Per-seller running revenue.

def start_seller_running_revenue(spark: SparkSession, landing_dir: str, state_dir: str,
                                 checkpoint_dir: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean order lines as they land (dedupe over all batches, required ids,
    lenient price) and keep running lines and exact revenue per seller in the
    state store; each batch writes the sellers it changed."""
    log = ChangeLog(spark, state_dir)
    lines = (
        read_landing(spark, landing_dir, ORDER_ITEMS, max_files_per_trigger)
        .select(*ORDER_ITEMS.column_names)
        .where(has_required(ORDER_ITEMS))
        .dropDuplicates()
        .where(F.col("seller_id").isNotNull())
        .withColumn("price", lenient_double("price"))
    )
    running = lines.groupBy("seller_id").agg(
        count_rows().alias("order_lines"), exact_sum("price").alias("revenue_exact"))
    writer = running.writeStream.outputMode("update").foreachBatch(
        _change_writer(log, ["seller_id"], SELLER_REVENUE_COLUMNS))
    return _start(writer, checkpoint_dir, available_now)


def read_seller_running_revenue(table_dir: str, spark: SparkSession) -> DataFrame:
    current = ChangeLog(spark, table_dir).current(["seller_id"], SELLER_REVENUE_COLUMNS)
    return current.select("seller_id", "order_lines", rounded(F.col("revenue_exact")).alias("revenue"))


# Orders per purchase hour with a landing cutoff.

def hour_start(ts: str) -> F.Column:
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def start_hourly_orders(spark: SparkSession, landing_dir: str, counted_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the hour and order of every record that landed at most 48 hours after its
    purchase hour closed. The rule looks at each record alone, so neither mistyped
    purchase dates nor files that land out of order can make others drop out."""
    rows = (
        read_landing(spark, landing_dir, ORDERS, max_files_per_trigger)
        .where(F.col("order_id").isNotNull())
        .withColumn("_at", try_parse_wall_clock("order_purchase_timestamp"))
        .where(F.col("_at").isNotNull())
        .select("order_id", hour_start("_at").alias("window_start"), INGESTED_AT)
    )
    counted = rows.where(F.col(INGESTED_AT) <= _closes_at())
    writer = counted.writeStream.format("parquet").option("path", counted_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


def _closes_at() -> F.Column:
    return F.col("window_start") + F.expr(f"INTERVAL {HOURLY_CUTOFF_HOURS + 1} HOURS")


def read_hourly_orders(spark: SparkSession, counted_dir: str, input_ended: bool = True) -> DataFrame:
    """Distinct orders per purchase hour. While input goes on, only hours that closed 48
    hours before the latest landing are published; a record read after that corrects
    its hour."""
    counted = spark.read.parquet(counted_dir)
    if not input_ended:
        latest = counted.agg(F.max(INGESTED_AT).alias("latest"))
        counted = counted.join(F.broadcast(latest), _closes_at() <= F.col("latest"))  # one row
    return counted.select("window_start", "order_id").distinct().groupBy("window_start").agg(
        count_rows().alias("orders"))
