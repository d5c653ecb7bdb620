"""Streaming pipelines.

Each ``*_job`` function takes a streaming DataFrame and output locations and
returns a ``DataStreamWriter``; ``runner.start`` adds the checkpoint and the
trigger.  The query functions of ``(spark, base)`` run a job once over the
landed tables in ``base`` (read as a file stream) and return its output
table read back.

Sinks are idempotent per micro-batch: file sinks are exactly-once through
their commit log, and ``foreachBatch`` writers either upsert by key with a
version or replace the partition of the batch id, so a batch replayed after
a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.streaming import DataStreamWriter

from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.operators import orders as O
from shopstream.operators import changes as C
from shopstream.plans import activity as plans_activity
from shopstream.plans import orders as plans_orders
from shopstream.plans.sql import with_logs
from shopstream.schemas import ALERT, DAILY_ACTIVE, DAILY_ACTIVE_COLUMNS, ORDER_TABLE, SEEN_DEVICES, struct_of
from shopstream.functions.time import DAY_MS
from shopstream.session import work_dir
from shopstream.sinks import firsts
from shopstream.sinks import tables as T
from shopstream.sources import tables
from shopstream.streaming import compaction, ingest, runner

KEY = ["mid", "logDate"]


def _logs(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return runner.landed_logs(spark, base, "log_payloads.parquet", max_files, tables.input_tasks(spark))


def _changes(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return runner.change_log(spark, base, "change_entries.parquet", max_files, tables.input_tasks(spark))


def _event_time(df: DataFrame, ms: str = "ts") -> DataFrame:
    return df.withColumn("event_time", F.timestamp_millis(F.col(ms)))


# --- read_topic -----------------------------------------------------------------------

def topic_records(stream: DataFrame) -> DataFrame:
    """Landed records as (payload_id, landed_at, value), every delivery kept."""
    return stream.select("payload_id", "landed_at", F.col("body").alias("value"))


def read_topic_job(stream: DataFrame, out: str) -> DataStreamWriter:
    return topic_records(stream).writeStream.format("parquet").option("path", out).outputMode("append")


def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every landed record delivered once, read back from an exactly-once file sink."""
    root = work_dir(spark, "read-topic")
    runner.run_until_done(read_topic_job(_logs(spark, base), f"{root}/out"), f"{root}/checkpoint")
    return spark.read.schema("payload_id bigint, landed_at timestamp, value string").parquet(f"{root}/out")


# --- daily active, earliest startup per day -----------------------------------------

def daily_active_earliest(stream: DataFrame, watermark: str = "4 days") -> DataFrame:
    """Per (mid, UTC day) the earliest startup so far, as a streaming aggregation.

    Grouping by a one-day event-time window lets the watermark evict days
    that can no longer change; copies of a payload do not affect a minimum.
    """
    startups = _event_time(L.decode_startups(stream, dedup=False)).withWatermark("event_time", watermark)
    order = A.startup_order()
    names = [f"o{i}" for i in range(len(order))]
    carried = [c for c in DAILY_ACTIVE_COLUMNS if c != "mid"]
    best = F.min(F.struct(*[c.alias(n) for c, n in zip(order, names)], *[F.col(c) for c in carried]))
    agg = startups.groupBy(F.window("event_time", "1 day"), "mid").agg(best.alias("best"))
    return agg.select("mid", *[F.col(f"best.{c}").alias(c) for c in carried]).select(*DAILY_ACTIVE_COLUMNS)


def daily_active_stream_job(stream: DataFrame, table: str, watermark_days: int = 4) -> DataStreamWriter:
    """Add each micro-batch's improved (mid, logDate) rows to the daily-active table.

    Days behind the watermark are folded.  ``firsts.read_firsts`` reads the table.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        firsts.add_firsts(batch, table, batch_id, watermark_days * DAY_MS)
    return (daily_active_earliest(stream, f"{watermark_days} days").writeStream.outputMode("update").foreachBatch(add))


def daily_active_stream(spark: SparkSession, base: str) -> DataFrame:
    """Earliest startup per device and day, kept by a watermarked streaming job."""
    root = work_dir(spark, "dau-stream")
    runner.run_until_done(daily_active_stream_job(_logs(spark, base), f"{root}/table"), f"{root}/checkpoint")
    return firsts.read_firsts(spark, f"{root}/table")


# --- daily active, first arrival ------------------------------------------------------

#: Startups that passed the seen filter, by landing hour and micro-batch.
UNSEEN_COUNTS = struct_of("batch_hour timestamp, unseen_startups bigint, batch_id bigint")


def first_arrival_job(stream: DataFrame, table: str, seen: str, counts: str | None = None) -> DataStreamWriter:
    """Per micro-batch: drop seen device-days, keep the first startup per key, store, mark seen.

    The table is written before the seen set, so a stop in between is
    repaired by replaying the batch: its keys are still unseen, the same rows
    are upserted again and then marked.  With ``counts`` each micro-batch also
    prints how many startups passed the filter and keeps the numbers there.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            _first_arrival_batch(batch, batch_id, table, seen, counts)
    return stream.writeStream.foreachBatch(process)


def _keep_counts(unseen: DataFrame, batch_id: int, counts: str) -> None:
    """Store a micro-batch's counts; those of a replay come too late, as its devices may be marked seen."""
    stored = T.read_or_empty(unseen.sparkSession, counts, UNSEEN_COUNTS).where(F.col("batch_id") == batch_id)
    if stored.isEmpty():
        T.replace_partitions(unseen.withColumn("batch_id", F.lit(batch_id).cast("long")), counts, ["batch_id"], UNSEEN_COUNTS)
    total = stored.sparkSession.read.schema(UNSEEN_COUNTS).parquet(counts).where(F.col("batch_id") == batch_id)
    print(f"-- micro-batch {batch_id}: {total.agg(F.sum('unseen_startups')).first()[0] or 0} unseen startups")


def _first_arrival_batch(batch: DataFrame, batch_id: int, table: str, seen: str, counts: str | None) -> None:
    spark = batch.sparkSession
    startups = T.stage(L.decode_startups(batch, extra=(A.batch_hour(F.col("landed_at")).alias("batch_hour"),)),
                       "first-arrival-startups")
    # Only the seen-set days that this batch's startups fall on can match.
    days = T.partition_values(startups, "logDate")
    seen_set = T.read_partitions(spark, seen, SEEN_DEVICES, "log_date", days)
    if counts:
        _keep_counts(A.count_unseen(startups, seen_set), batch_id, counts)
    rows = T.stage(A.first_arrival(startups, seen_set).select(*DAILY_ACTIVE_COLUMNS), "first-arrival")
    T.upsert_partitioned(rows, table, KEY, "logDate", DAILY_ACTIVE)
    T.add_missing(A.seen_pairs(rows), seen, ["log_date", "mid"], "log_date", SEEN_DEVICES)


def daily_active_first_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Daily-active rows under the first-arriving-batch rule, starting from the stored seen set."""
    root = work_dir(spark, "first-arrival")
    plans_activity.load_seen(spark, spark.read.schema(SEEN_DEVICES).parquet(f"{base}/seen_devices.parquet"),
                             f"{root}/seen")
    runner.run_until_done(first_arrival_job(_logs(spark, base), f"{root}/table", f"{root}/seen"),
                          f"{root}/checkpoint")
    return T.read_or_empty(spark, f"{root}/table", DAILY_ACTIVE).select(*DAILY_ACTIVE_COLUMNS)


DAILY_ACTIVE_FIRST_ARRIVAL_SQL = with_logs("""
SELECT mid, uid, appid, area, os, ch, type, vs, logDate, logHour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, logDate
                               ORDER BY date_trunc('hour', landed_at AT TIME ZONE 'UTC'), ts,
                                        uid NULLS LAST, appid NULLS LAST, area NULLS LAST,
                                        os NULLS LAST, ch NULLS LAST, vs NULLS LAST) AS rn
  FROM startups s
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices d WHERE d.log_date = s.logDate AND d.mid = s.mid))
WHERE rn = 1
""")

DEDUP_LATE_ARRIVALS_SQL = with_logs("""
SELECT mid, logDate, ts, first_landed_hour,
       CAST(date_diff('day', CAST(logDate AS DATE), CAST(first_landed_hour AS DATE)) AS INTEGER) AS days_late
FROM (
  SELECT *, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS first_landed_hour,
         row_number() OVER (PARTITION BY mid, logDate
                            ORDER BY date_trunc('hour', landed_at AT TIME ZONE 'UTC'), ts,
                                     uid NULLS LAST, appid NULLS LAST, area NULLS LAST,
                                     os NULLS LAST, ch NULLS LAST, vs NULLS LAST) AS rn
  FROM startups s
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices d WHERE d.log_date = s.logDate AND d.mid = s.mid))
WHERE rn = 1 AND CAST(first_landed_hour AS DATE) > CAST(logDate AS DATE)
""")


# --- hourly active devices -------------------------------------------------------------

def hourly_active(stream: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Exact distinct devices per UTC hour of receive time.

    Two chained window aggregations: first one row per (hour, device), then
    a count per hour, so no state row ever holds a whole hour's device set.
    """
    logs = _event_time(_decode_all_stream(stream))
    per_device = (logs.withWatermark("event_time", watermark)
                  .groupBy(F.window("event_time", "1 hour").alias("hour"), "mid").agg(F.count(F.lit(1)).alias("n")))
    per_hour = per_device.groupBy("hour").agg(F.count(F.lit(1)).alias("devices"))
    return per_hour.select(F.col("hour.start").alias("hour_start"), "devices")


def _decode_all_stream(stream: DataFrame) -> DataFrame:
    parsed = L.parse_logs(stream)
    return parsed.where(F.col("accepted") & F.col("log.mid").isNotNull()).select(
        F.col("log.mid").alias("mid"), F.col("received_ms").alias("ts"))


def hourly_active_job(stream: DataFrame, out: str, watermark: str = "2 hours") -> DataStreamWriter:
    return hourly_active(stream, watermark).writeStream.format("parquet").option("path", out).outputMode("append")


def hourly_active_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active devices per hour, emitted once each hour is past the watermark."""
    root = work_dir(spark, "hourly-active")
    runner.run_until_done(hourly_active_job(_logs(spark, base), f"{root}/out"), f"{root}/checkpoint")
    return spark.read.schema("hour_start timestamp, devices bigint").parquet(f"{root}/out")


# --- coupon alerts -------------------------------------------------------------------

def coupon_alerts_streaming(stream: DataFrame, window: str = "30 seconds", slide: str = "5 seconds",
                            min_accounts: int = 3, watermark: str = "10 minutes",
                            claim: str = "coupon", block: str = "clickItem") -> DataFrame:
    """Alerting (device, window) rows, each emitted once after the watermark passes the window.

    An event counts in every window that is still open when it lands.  A step before the
    windows that keeps state of its own would drop it once the watermark passes the event,
    so copies of a payload are told apart within each window.
    """
    events = (_event_time(L.decode_events(stream, dedup=False)).where(F.col("evid").isNotNull())
              .withWatermark("event_time", watermark))
    is_claim = F.col("evid") == F.lit(claim)
    agg = events.groupBy(F.window("event_time", window, slide).alias("w"), "mid").agg(
        F.collect_set(F.when(is_claim, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(is_claim, F.col("itemid"))).alias("itemIds"),
        F.collect_set(F.struct("ts", "evid", "payload_id")).alias("evs"),
        F.max("ts").alias("ts"),
        F.max(F.col("evid") == F.lit(block)).alias("blocked"))
    return (agg.where((F.size("uids") >= min_accounts) & ~F.col("blocked"))
            .select("mid", F.array_sort("uids").alias("uids"), F.array_sort("itemIds").alias("itemIds"),
                    F.transform(F.array_sort("evs"), lambda e: e["evid"]).alias("events"), "ts",
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))


def coupon_alerts_job(stream: DataFrame, out: str, **rule) -> DataStreamWriter:
    return (coupon_alerts_streaming(stream, **rule).writeStream.format("parquet")
            .option("path", out).outputMode("append"))


def coupon_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the streaming alert job once all landed logs are read."""
    root = work_dir(spark, "alerts-stream")
    runner.run_until_done(coupon_alerts_job(_logs(spark, base), f"{root}/out"), f"{root}/checkpoint")
    return spark.read.schema(ALERT).parquet(f"{root}/out")


# --- orders -----------------------------------------------------------------------------

def order_etl_job(stream: DataFrame, table: str, rejects: str) -> DataStreamWriter:
    """Upsert each micro-batch's new orders by id, the higher (seq, pos) winning; add its new rejects."""
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            plans_orders.upsert_order_rows(batch.sparkSession, batch, table, rejects)
    return stream.writeStream.foreachBatch(process)


def order_etl_stream(spark: SparkSession, base: str) -> DataFrame:
    """The order table kept by the streaming order job."""
    root = work_dir(spark, "orders-stream")
    runner.run_until_done(order_etl_job(_changes(spark, base), f"{root}/orders", f"{root}/rejects"),
                          f"{root}/checkpoint")
    return plans_orders.read_orders(spark, f"{root}/orders")


# --- sale detail ---------------------------------------------------------------------

def sale_detail_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sale detail kept by the streaming interval join of lines and orders."""
    from shopstream.streaming.sale_detail import run_sale_detail
    root = work_dir(spark, "sale-detail-stream")
    return run_sale_detail(spark, _changes(spark, base), root)


# --- ingest as a stream, and the generic runner ------------------------------------

def ingest_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every payload once, accepted or rejected, as the continuous ingest job wrote it."""
    out = work_dir(spark, "ingest-stream")
    ingest.run_ingest(spark, base, out, pattern="log_payloads.parquet", max_files_per_trigger=max_files_per_trigger,
                      tasks=tables.input_tasks(spark))
    return ingest.read_results(spark, out)


#: Jobs that ``run_job`` knows: each takes the session, the folder of landed tables and the job's own folder.
JOBS = {
    "ingest": lambda spark, base, root: ingest.ingest_job(_logs(spark, base), root),
    "daily_active": lambda spark, base, root: daily_active_stream_job(_logs(spark, base), f"{root}/table"),
    "first_arrival": lambda spark, base, root: first_arrival_job(_logs(spark, base), f"{root}/table", f"{root}/seen",
                                                                 f"{root}/counts"),
    "hourly_active": lambda spark, base, root: hourly_active_job(_logs(spark, base), f"{root}/table"),
    "coupon_alerts": lambda spark, base, root: coupon_alerts_job(_logs(spark, base), f"{root}/table"),
    "orders": lambda spark, base, root: order_etl_job(_changes(spark, base), f"{root}/table", f"{root}/rejects"),
}


def run_job(spark: SparkSession, base: str, root: str, job: str = "ingest", trigger: str | None = None) -> None:
    """Run one of ``JOBS`` over what has landed in ``base``, keeping its tables and checkpoint in ``root``.

    With a ``trigger`` such as ``"5 seconds"`` micro-batches start on that interval;
    without one all input is processed at once.  A later run goes on where this one ended.
    """
    writer = JOBS[job](spark, base, root)
    if trigger:
        runner.run_on_interval(writer, f"{root}/checkpoint", trigger, job)
    else:
        runner.run_until_done(writer, f"{root}/checkpoint", job)


def run_stream(spark: SparkSession, base: str, trigger: str | None = "1 second") -> DataFrame:
    """Run the ingest job on an interval over the landed logs; one row for every micro-batch."""
    out = work_dir(spark, "run-stream")
    run_job(spark, base, out, "ingest", trigger)
    return ingest.read_batches(spark, out)


#: Bytes of a row group of landed logs; one task reads a row group at least.
LANDED_BLOCK = 2 << 20


def land_in_order(payloads: DataFrame, folder: str, files: int) -> None:
    """Write landed logs to ``folder`` as so many files in landing order, to be replayed in micro-batches.

    The files have small row groups, so that many tasks share a micro-batch of a single large file.
    """
    payloads.repartitionByRange(files, "landed_at").write.option("parquet.block.size", LANDED_BLOCK).parquet(folder)


def compact_archive(spark: SparkSession, base: str, files: int = 24) -> DataFrame:
    """Lines and files per day of an archive ingested in many micro-batches, after compaction."""
    landing, out = work_dir(spark, "compact-landing"), work_dir(spark, "compact-archive")
    land_in_order(tables.log_payloads(spark, base), landing, files)
    ingest.run_ingest(spark, landing, out, max_files_per_trigger=1)
    compaction.compact(spark, out)
    lines = compaction.read_lines(spark, out).groupBy("log_date").agg(F.count("*").alias("lines"))
    held = compaction.archive_files(spark, f"{out}/archive").groupBy("log_date").agg(F.count("*").alias("files"))
    return lines.join(held, "log_date")


def console_preview(stream: DataFrame, rows: int = 20) -> DataStreamWriter:
    """Print the first ``rows`` rows of each micro-batch of any stream to the console."""
    return stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")


#: Masked order rows with their place in the change log and their micro-batch.
PREVIEW = Ty.StructType([*struct_of("seq bigint, pos int, event_type string, executed_ms bigint").fields,
                         *ORDER_TABLE.fields, *struct_of("batch_id int").fields])


def order_preview_job(stream: DataFrame, out: str, rows: int = 20) -> DataStreamWriter:
    """Print the first masked order rows of each micro-batch and keep them per batch.

    Only rows that already went through phone masking are ever shown.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            shop = batch.where(F.col("database") == C.SHOP)
            first = O.order_versions(shop).orderBy("seq", "pos").limit(rows)
            first = T.stage(first.withColumn("batch_id", F.lit(batch_id)), "preview")
            print(f"-- micro-batch {batch_id}")
            first.drop("batch_id").show(rows, truncate=False)
            (first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(out))
    return stream.writeStream.foreachBatch(process)


def preview_batches(spark: SparkSession, base: str, rows: int = 20) -> DataFrame:
    """The first masked order rows of each micro-batch of the order stream, as printed."""
    root = work_dir(spark, "preview")
    runner.run_until_done(order_preview_job(_changes(spark, base), f"{root}/out", rows), f"{root}/checkpoint")
    return T.read_or_empty(spark, f"{root}/out", PREVIEW)
