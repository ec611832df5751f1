"""Jobs over the live register feed.

The feed is read as a stream in arrival order.  Delivery is at least once: a
message (``msg_id``) can arrive again, identical but for a later
``arrived_at``, and counts once with the content of its first arrival.

Every job first lands its batch.  The landed table holds each message once,
however long after its first delivery it comes again, and only new messages go
on.  What a job makes of them is written to the batch's own ``batch_id``
partition.  No earlier row is ever replaced, so a crash loses nothing and a
batch replayed after a restart changes nothing.

Closed windows and closed sessions are the exception: they are final once the
latest sale is a given time past them, keep Spark's state only until then, and
leave out messages that come later.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import REGISTER_FEED_SCHEMA
from tillroll.streaming.common import (
    add_by_key,
    as_instant,
    as_wall_clock,
    newest_rows,
    read_or_empty,
    run_to_end,
    write_batch_partition,
)

FEED_COLUMNS = tuple(REGISTER_FEED_SCHEMA.fieldNames())

# Landed messages: the feed's columns plus the sale date and the batch that landed them.
LANDED_SCHEMA = T.StructType(
    list(REGISTER_FEED_SCHEMA.fields)
    + [
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_month", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream, with an instant version of the sale time."""
    reader = spark.readStream.schema(REGISTER_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumn("_sold_ts", as_instant("sold_at"))


def _month(day: str) -> F.Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("undated"))


# Landing: the exactly-once message table -------------------------------------


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest copy of each message within one batch."""
    row = F.struct(*FEED_COLUMNS)
    first = batch.groupBy("msg_id").agg(F.min_by(row, "arrived_at").alias("_m"))
    return first.select("_m.*")


def land_batch(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Writes the batch's new messages to the landed table and returns them
    (persisted; the caller unpersists when done).

    A message already landed by an earlier batch is dropped.  Landed rows are
    partitioned by sale month and batch and sorted by sale date inside each
    file, so the lookup of earlier messages reads only the months this batch
    holds and skips row groups of other days (a redelivery has the sale time
    of its original).  The batch's sale dates are collected; one batch spans
    a handful of days.
    """
    spark = batch.sparkSession
    firsts = (
        first_arrivals(batch)
        .withColumn("sale_date", F.to_date("sold_at"))
        .withColumn("sale_month", _month("sold_at"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .persist()
    )
    days = firsts.select("sale_date", "sale_month").distinct().collect()
    dates, months = sorted({r[0] for r in days if r[0] is not None}), sorted({r[1] for r in days})
    same_day = F.col("sale_date").isin(dates) | F.col("sale_date").isNull()
    earlier = (
        read_or_empty(spark, table_path, LANDED_SCHEMA)
        .where(F.col("sale_month").isin(months) & same_day & (F.col("batch_id") < batch_id))
        .select("msg_id")
    )
    new = firsts.join(earlier, "msg_id", "left_anti").persist()
    ordered = new.repartitionByRange("sale_month", "sale_date", "msg_id").sortWithinPartitions(
        "sale_month", "sale_date", "msg_id"
    )
    write_batch_partition(ordered, table_path, ["sale_month", "batch_id"])
    firsts.unpersist()
    return new


def landed_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table with the feed's columns."""
    return read_or_empty(spark, table_path, LANDED_SCHEMA).select(*FEED_COLUMNS)


def land_feed(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
              max_files_per_trigger: int | None = None) -> None:
    """Lands every message of the feed once, resuming from ``checkpoint_path``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, table_path).unpersist()

    feed = read_feed(spark, feed_path, max_files_per_trigger).select(*FEED_COLUMNS)
    run_to_end(feed.writeStream.foreachBatch(per_batch), checkpoint_path)


# What a job stores for the new messages of a batch: (messages, batch_id, table_path).
Store = Callable[[DataFrame, int, str], None]


def apply_batch(batch: DataFrame, batch_id: int, out_root: str, store: Store) -> None:
    """Lands a batch in ``out_root``/messages and stores what its new messages
    give in ``out_root``/result."""
    new = land_batch(batch, batch_id, f"{out_root}/messages")
    try:
        store(new, batch_id, f"{out_root}/result")
    finally:
        new.unpersist()


def _run(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
         max_files_per_trigger: int | None, store: Store, schema: str) -> DataFrame:
    """Applies all waiting batches and returns the rows stored so far."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out_root, store)

    feed = read_feed(spark, feed_path, max_files_per_trigger).select(*FEED_COLUMNS)
    run_to_end(feed.writeStream.foreachBatch(per_batch), checkpoint_path)
    return read_or_empty(spark, f"{out_root}/result", schema)


def _store_rows(rows: DataFrame, batch_id: int, table_path: str) -> None:
    write_batch_partition(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), table_path, ["batch_id"])


# Results whose parts are put together when read --------------------------------

LATE_SCHEMA = (
    "register_id string, sale_date date, late_messages long, max_delay_s long, batch_id long"
)


def store_late_arrivals(messages: DataFrame, batch_id: int, table_path: str, threshold_s: int = 3600) -> None:
    """Per register and sale date, the messages delayed more than
    ``threshold_s`` seconds and their largest delay in whole seconds."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("arrived_at"))
    late = messages.withColumn("_delay_s", F.floor(delay_us / F.lit(1_000_000)).cast("long")).where(
        delay_us > F.lit(threshold_s * 1_000_000)
    )
    counted = late.groupBy("register_id", "sale_date").agg(
        F.count(F.lit(1)).alias("late_messages"), F.max("_delay_s").alias("max_delay_s")
    )
    _store_rows(counted, batch_id, table_path)


def run_late_arrivals(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages that came more than an hour after their sale, per register and sale date."""
    parts = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_late_arrivals, LATE_SCHEMA)
    return parts.groupBy("register_id", "sale_date").agg(
        F.sum("late_messages").alias("late_messages"), F.max("max_delay_s").alias("max_delay_s")
    )


RECEIPT_SCHEMA = (
    "receipt_id string, register_id string, lines long, units long, amount long, "
    "first_sold_at timestamp_ntz, last_sold_at timestamp_ntz, batch_id long"
)


def store_receipt_parts(messages: DataFrame, batch_id: int, table_path: str) -> None:
    """What the batch's lines add to each receipt."""
    parts = messages.groupBy("receipt_id").agg(
        F.min("register_id").alias("register_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("item_count").cast("long")).alias("units"),
        F.sum(F.col("total_price").cast("long")).alias("amount"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    _store_rows(parts, batch_id, table_path)


def run_receipt_totals(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts assembled from their messages.  Receipts keep coming for ever,
    so a batch writes only its own parts and never looks up earlier receipts."""
    parts = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_receipt_parts,
                 RECEIPT_SCHEMA)
    return parts.groupBy("receipt_id").agg(
        F.min("register_id").alias("register_id"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
    )


# Gap above which a register's next sale starts a new busy period; a gap of
# exactly thirty minutes stays in the same period.
SESSION_GAP = "30 minutes"
SESSION_GAP_US = 30 * 60 * 1_000_000

SESSION_SCHEMA = (
    "register_id string, session_start timestamp_ntz, session_end timestamp_ntz, messages long, revenue long"
)


def sale_runs(messages: DataFrame) -> DataFrame:
    """Sales of a register within the same half hour, which always belong to
    one session.  A register has at most 48 a day, however many its sales."""
    runs = messages.groupBy("register_id", F.window("sold_at", SESSION_GAP).alias("_half_hour")).agg(
        F.min("sold_at").alias("session_start"),
        F.max("sold_at").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("total_price").cast("long")).alias("revenue"),
    )
    return runs.drop("_half_hour")


def join_runs(runs: DataFrame) -> DataFrame:
    """Sessions from runs of sales, which may overlap: a run that starts more
    than the gap after all earlier ones ended begins a new session."""
    order = Window.partitionBy("register_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", ended, F.col("session_start"))
    starts = runs.withColumn("_new", F.when(gap.isNull() | (gap > SESSION_GAP_US), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("register_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("revenue").alias("revenue"),
    ).drop("_session")


def store_sale_runs(messages: DataFrame, batch_id: int, table_path: str) -> None:
    _store_rows(sale_runs(messages), batch_id, table_path)


def run_register_sessions(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Busy periods of each register, counting every message however late."""
    schema = f"{SESSION_SCHEMA}, batch_id long"
    return join_runs(
        _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_sale_runs, schema)
    )


# Totals kept current by key -----------------------------------------------------


def _sums(messages: DataFrame, *keys: F.Column | str) -> DataFrame:
    return messages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("item_count").cast("long")).alias("units"),
        F.sum(F.col("total_price").cast("long")).alias("revenue"),
    )


ITEM_TOTALS_SCHEMA = "jan_code string, messages long, units long, revenue long, batch_id long"


def store_item_totals(messages: DataFrame, batch_id: int, table_path: str) -> None:
    """New totals of the barcodes that the batch sold."""
    add_by_key(_sums(messages, "jan_code"), batch_id, table_path, ITEM_TOTALS_SCHEMA, ["jan_code"])


def run_item_running_totals(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per barcode."""
    totals = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_item_totals,
                  ITEM_TOTALS_SCHEMA)
    return newest_rows(totals, ["jan_code"]).drop("batch_id")


HOURLY_SCHEMA = (
    "category_name string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "messages long, units long, revenue long, sale_month string, batch_id long"
)
HOURLY_KEYS = ["sale_month", "category_name", "window_start", "window_end"]


def store_hourly_sales(messages: DataFrame, batch_id: int, table_path: str) -> None:
    """New totals of the category hours that the batch reached, late ones included."""
    hourly = _sums(messages, "category_name", F.window("sold_at", "1 hour").alias("w")).select(
        "category_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "messages", "units", "revenue",
    )
    add_by_key(hourly.withColumn("sale_month", _month("window_start")), batch_id, table_path, HOURLY_SCHEMA,
               HOURLY_KEYS, "sale_month")


def run_hourly_category_sales(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Totals per category and clock hour of sale time, however late a message."""
    totals = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_hourly_sales,
                  HOURLY_SCHEMA)
    return newest_rows(totals, HOURLY_KEYS).drop("sale_month", "batch_id")


DAILY_ITEM_SCHEMA = (
    "sale_date date, jan_code string, units long, revenue long, messages long, sale_month string, batch_id long"
)
DAILY_ITEM_KEYS = ["sale_month", "sale_date", "jan_code"]


def store_daily_items(messages: DataFrame, batch_id: int, table_path: str) -> None:
    """New totals of the days and barcodes that the batch reached."""
    add_by_key(_sums(messages, *DAILY_ITEM_KEYS), batch_id, table_path, DAILY_ITEM_SCHEMA, DAILY_ITEM_KEYS,
               "sale_month")


def run_daily_item_upsert(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Units, revenue and messages per sale date and barcode."""
    totals = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store_daily_items,
                  DAILY_ITEM_SCHEMA)
    return newest_rows(totals, DAILY_ITEM_KEYS).select("sale_date", "jan_code", "units", "revenue", "messages")


# Enrichment ---------------------------------------------------------------------

ENRICHED_SCHEMA = (
    "msg_id long, jan_code string, master_category string, list_price int, price_gap long, batch_id long"
)


def enrich_with_master(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Each message with its master category and list price (NULL when the
    barcode is unknown) and the gap between amount and count x list price."""
    master = products.select("jan_code", F.col("category_name").alias("master_category"), "list_price")
    gap = F.col("total_price").cast("long") - F.col("item_count").cast("long") * F.col("list_price").cast("long")
    return messages.join(master, "jan_code", "left").select(
        "msg_id", "jan_code", "master_category", "list_price", gap.alias("price_gap")
    )


def run_enrich_with_master(spark: SparkSession, feed_path: str, products: DataFrame, out_root: str,
                           checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    def store(messages: DataFrame, batch_id: int, table_path: str) -> None:
        _store_rows(enrich_with_master(messages, products), batch_id, table_path)

    return _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger, store, ENRICHED_SCHEMA).drop(
        "batch_id"
    )


# Results that close behind the latest sale ---------------------------------------


def _on_time(feed: DataFrame, lateness: str) -> DataFrame:
    return feed.withWatermark("_sold_ts", lateness).dropDuplicatesWithinWatermark(["msg_id"])


def watermarked_hourly_sales(feed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly category revenue whose windows close ``delay`` behind the latest
    sale time seen; messages for closed windows are dropped.  Append mode."""
    windowed = _sums(_on_time(feed, delay), "category_name", F.window("_sold_ts", "1 hour").alias("w"))
    return windowed.select(
        "category_name",
        as_wall_clock("w.start").alias("window_start"),
        as_wall_clock("w.end").alias("window_end"),
        "messages",
        "units",
        "revenue",
    )


def run_watermarked_hourly_sales(spark: SparkSession, feed_path: str, out_path: str, checkpoint_path: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed windows go to a Parquet sink, which commits each batch exactly once."""
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    writer = watermarked_hourly_sales(feed).writeStream.outputMode("append").format("parquet").option("path", out_path)
    run_to_end(writer, checkpoint_path)
    return spark.read.parquet(out_path)


def closed_sessions(feed: DataFrame, lateness: str) -> DataFrame:
    """Busy periods that no sale within ``lateness`` of the latest can change.
    Messages later than that are dropped.  Append mode."""
    sessions = _on_time(feed, lateness).groupBy("register_id", F.session_window("_sold_ts", SESSION_GAP).alias("_w")).agg(
        F.min("sold_at").alias("session_start"),
        F.max("sold_at").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("total_price").cast("long")).alias("revenue"),
    )
    return sessions.drop("_w")


def run_closed_sessions(spark: SparkSession, feed_path: str, out_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, lateness: str = "4 days") -> DataFrame:
    """Closed sessions go to a Parquet sink, which commits each batch exactly once."""
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    writer = closed_sessions(feed, lateness).writeStream.outputMode("append").format("parquet").option("path", out_path)
    run_to_end(writer, checkpoint_path)
    return read_or_empty(spark, out_path, SESSION_SCHEMA)


# Sales per store, following registers as they move --------------------------------

STORE_DAY = ("store_id", "location", "sale_date")
STORE_DAILY_SCHEMA = (
    "store_id string, location string, sale_date date, receipts long, messages long, units long, revenue long, batch_id long"
)
STORE_RECEIPTS_SCHEMA = "store_id string, location string, sale_date date, receipt_id string, sale_month string, batch_id long"


def register_stays(moves: DataFrame) -> DataFrame:
    """Where each register stood, from ``moved_at`` until ``left_at`` (open for the last stay).

    Of moves at the same time, the one written last counts."""
    where = moves.groupBy("register_id", "moved_at").agg(F.max_by(F.struct("store_id", "location"), "move_id").alias("_at"))
    following = F.lead("moved_at").over(Window.partitionBy("register_id").orderBy("moved_at"))
    return where.select("register_id", "moved_at", following.alias("left_at"), "_at.*")


def store_daily_sales(messages: DataFrame, batch_id: int, table_path: str, moves: DataFrame) -> None:
    """What the batch adds to each store's days.

    A receipt counts for a day when its first message comes.  The receipts seen
    are kept beside the result by month, and only the batch's months are read."""
    stays = register_stays(moves).withColumnRenamed("register_id", "_register")
    there = (F.col("register_id") == F.col("_register")) & (F.col("sold_at") >= F.col("moved_at"))
    placed = messages.join(stays, there & (F.col("left_at").isNull() | (F.col("sold_at") < F.col("left_at"))), "left")
    receipts = _sums(placed, *STORE_DAY, "receipt_id").withColumn("sale_month", _month("sale_date")).persist()
    months = [r[0] for r in receipts.select("sale_month").distinct().collect()]
    earlier = read_or_empty(messages.sparkSession, f"{table_path}_receipts", STORE_RECEIPTS_SCHEMA)
    earlier = earlier.where(F.col("sale_month").isin(months) & (F.col("batch_id") < batch_id)).alias("earlier")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in (*STORE_DAY, "receipt_id")]
    new = receipts.alias("new").join(earlier, same, "left_anti").select(*STORE_DAY, "receipt_id", "sale_month")
    new = new.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    write_batch_partition(new, f"{table_path}_receipts", ["sale_month", "batch_id"])
    both = receipts.unionByName(new.withColumn("receipts", F.lit(1)), allowMissingColumns=True)
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("receipts", "messages", "units", "revenue")]
    _store_rows(both.groupBy(*STORE_DAY).agg(*amounts), batch_id, table_path)
    new.unpersist()
    receipts.unpersist()


def run_store_daily_sales(spark: SparkSession, feed_path: str, out_root: str, checkpoint_path: str, moves: DataFrame,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts, messages, units and revenue per store and day of sale, however late a message.

    A sale belongs to the store in which its register then stood; ``moves`` is
    complete before the feed starts.  Sales of registers without a move by then
    have no store."""
    parts = _run(spark, feed_path, out_root, checkpoint_path, max_files_per_trigger,
                 partial(store_daily_sales, moves=moves), STORE_DAILY_SCHEMA)
    return parts.groupBy(*STORE_DAY).agg(*(F.sum(c).alias(c) for c in ("receipts", "messages", "units", "revenue")))
