"""Jobs that read and write message topics.

A topic is one of a message broker (``fmt="kafka"``) or a folder of text files with
one message a line (``fmt="text"``).  Messages have no key.  A job that reads a topic
knows each message's text and its place; a later place means a later message.
Files are in the order of their names, numbers in them compared as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.streaming import DataStreamWriter

from shopstream.functions import json as J
from shopstream.functions.text import to_amount
from shopstream.functions.time import DAY_MS, add_log_time, day_text
from shopstream.operators import activity as A
from shopstream.operators import changes as C
from shopstream.operators import logs as L
from shopstream.operators import orders as O
from shopstream.plans.sql import day_sql, hour_sql, with_logs
from shopstream.schemas import (DAILY_ACTIVE, DAILY_ACTIVE_COLUMNS, ORDER_FIELDS, ORDER_TABLE, ORDER_TABLE_COLUMNS,
                                STARTUP_FIELDS, struct_of)
from shopstream.session import work_dir
from shopstream.sinks import firsts
from shopstream.sinks import tables as T
from shopstream.sources.tables import input_tasks
from shopstream.streaming import ingest, runner

#: The place of a message: its file or broker time, the file's block or the partition, and the row or offset.
PLACE = struct_of("place_file string, place_start bigint, place_row bigint")
PUBLISHED = struct_of("seq bigint, pos int, day string, batch_id bigint")
ORDER_STORE = Ty.StructType([*ORDER_TABLE.fields, *PLACE.fields, Ty.StructField("day_folder", Ty.StringType())])
#: The last instant whose date has a four-digit year in every zone.
LAST_MS = 2_932_895 * DAY_MS


def read_messages(spark: SparkSession, source: str, fmt: str = "text", options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of the topic named ``source``, or of that folder, as a stream from the earliest one on.

    A folder that does not exist yet is made, so that a job can start before its publisher.
    """
    if fmt == "kafka":
        found = (spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**(options or {}))
                 .option("subscribe", source).load())
        sent = F.lpad(F.unix_millis("timestamp").cast("string"), 20, "0")
        return found.select(F.col("value").cast("string").alias("value"), sent.alias("place_file"),
                            F.col("partition").cast("long").alias("place_start"), F.col("offset").alias("place_row"))
    T.make_folder(spark, source)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    longer = F.regexp_replace("_metadata.file_path", r"(\d+)", "0" * 20 + "$1")
    return reader.text(source).select(
        "value", F.regexp_replace(longer, r"\d*(\d{20})", "$1").alias("place_file"),
        F.col("_metadata.file_block_start").alias("place_start"), F.lit(None).cast("long").alias("place_row"))


def _parsed(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Each message's place, text fields and, if it is not one JSON object, the reason."""
    schema = Ty.StructType([Ty.StructField(f, Ty.StringType()) for f in [*fields, J.CORRUPT]])
    # Rows of one block of a file are read in order by one task.
    placed = messages.withColumn("place_row", F.coalesce("place_row", F.monotonically_increasing_id()))
    parsed = L.parse_logs(placed.withColumnRenamed("value", "body"), schema)
    return parsed.select(*PLACE.names, "body", *[F.col(f"log.{f}").alias(f) for f in fields],
                         J.reject_reason(F.col("body"), F.col("accepted")).alias("reason"))


def _put(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the micro-batch's own folder; a replay after a stop replaces it."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# --- daily active devices ---------------------------------------------------------------

def daily_active_job(messages: DataFrame, table: str, rejects: str, tz: str = "UTC", keep_days: int = 4) -> DataStreamWriter:
    """Keep each device's earliest startup per day of ``tz``, however late a message comes.

    Days are folded after ``keep_days``, and again if a message comes later still;
    ``firsts.read_firsts`` reads the table.
    Messages that are not JSON objects or lack a device or a time go to ``rejects``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            _daily_active_batch(batch, batch_id, table, rejects, tz, keep_days)
    return messages.writeStream.foreachBatch(process)


def _daily_active_batch(batch: DataFrame, batch_id: int, table: str, rejects: str, tz: str, keep_days: int) -> None:
    rows = _parsed(batch, [*STARTUP_FIELDS, "ts"]).withColumn("ts", F.col("ts").try_cast("long"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("mid").isNull(), "missing_mid")
              .when(~F.coalesce(F.col("ts").between(0, LAST_MS), F.lit(False)), "missing_ts"))
    rows = T.stage(rows.withColumn("reason", reason).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))),
                   "topic-startups")
    _put(rows.where(F.col("reason").isNotNull()).select(*PLACE.names, "body", "reason"), rejects, batch_id)
    firsts.add_firsts(A.first_per_device_day(add_log_time(rows.where(F.col("reason").isNull()), tz)), table, batch_id,
                      keep_days * DAY_MS)


#: Zone of the local calendar in the query below.
LOCAL_TZ = "America/New_York"


def daily_active_from_topic(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each device's first startup per local day, kept from the startup topic that ingest publishes."""
    root = work_dir(spark, "dau-topic")
    ingest.run_ingest(spark, base, f"{root}/ingest", pattern="log_payloads.parquet", tasks=input_tasks(spark))
    messages = read_messages(spark, f"{root}/ingest/streams/topic={L.STARTUP}")
    runner.run_until_done(daily_active_job(messages, f"{root}/table", f"{root}/rejects", tz), f"{root}/checkpoint")
    return firsts.read_firsts(spark, f"{root}/table")


DAILY_ACTIVE_FROM_TOPIC_SQL = with_logs(f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT mid, uid, appid, area, os, ch, type, vs, {day_sql('wall')} AS logDate, {hour_sql('wall')} AS logHour, ts,
         row_number() OVER (PARTITION BY mid, {day_sql('wall')}
                            ORDER BY ts, uid NULLS LAST, appid NULLS LAST, area NULLS LAST,
                                     os NULLS LAST, ch NULLS LAST, vs NULLS LAST) AS rn
  FROM (SELECT *, ts - CASE WHEN ts < epoch_ms(TIMESTAMP '2026-03-08 07:00:00') THEN 5 ELSE 4 END * 3600000 AS wall
        FROM startups))
WHERE rn = 1
""")


# --- orders -------------------------------------------------------------------------------

def publish_changes_job(changes: DataFrame, topics: str, state: str, fmt: str = "text",
                        options: dict | None = None) -> DataStreamWriter:
    """Publish new orders and user changes to the topics ``order`` and ``user``, in (seq, pos) order.

    ``topics`` is the folder of text topics, or the prefix of the broker's topic names.
    ``state`` lists what is published, by commit day, so that copies of a change-log
    entry that come in later micro-batches are left out.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            _publish_batch(batch, batch_id, topics, state, fmt, options or {})
    return changes.writeStream.foreachBatch(process)


def _publish_batch(batch: DataFrame, batch_id: int, topics: str, state: str, fmt: str, options: dict) -> None:
    spark = batch.sparkSession
    dated = batch.withColumn("day", day_text(F.col("executed_ms")))
    routed = T.stage(C.route_changes(dated, extra=("day",)), "routed")
    known = T.read_partitions(spark, state, PUBLISHED, "day", T.partition_values(routed, "day"))
    new = T.stage(routed.join(known.where(F.col("batch_id") < batch_id), ["seq", "pos"], "left_anti"), "publish")
    for topic in sorted({topic for *_, topic in C.ROUTES}):
        texts = new.where(F.col("topic") == topic).orderBy("seq", "pos").select(F.col("json").alias("value"))
        if fmt == "kafka":
            texts.write.format("kafka").options(**options).option("topic", f"{topics}{topic}").save()
        else:
            texts.write.mode("overwrite").text(f"{topics}/topic={topic}/batch_id={batch_id}")
    (new.select("seq", "pos", "day").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(state))


def orders_job(messages: DataFrame, table: str, rejects: str) -> DataStreamWriter:
    """Keep the order table from order messages alone: per id the one published last.

    Phone numbers are masked before anything is written; ``rejects`` hold no message text.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            _orders_batch(batch, batch_id, table, rejects)
    return messages.writeStream.foreachBatch(process)


def _orders_batch(batch: DataFrame, batch_id: int, table: str, rejects: str) -> None:
    rows = _parsed(batch, ORDER_FIELDS).drop("body").withColumn("total_amount", to_amount(F.col("total_amount")))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("id").isNull(), "missing_id")
              .when(F.col("create_time").isNull(), "missing_create_time"))
    rows = T.stage(O.enrich_orders(rows).withColumn("reason", reason), "topic-orders")
    _put(rows.where(F.col("reason").isNotNull()).select(*PLACE.names, "id", "reason"), rejects, batch_id)
    orders = rows.where(F.col("reason").isNull()).withColumn("day_folder", F.concat(F.lit("day-"), "create_date"))
    T.upsert_partitioned(orders, table, ["id"], "day_folder", ORDER_STORE, version=PLACE.names,
                         filters=f"{table}-ids")


def orders_from_topic(spark: SparkSession, base: str) -> DataFrame:
    """The order table, kept from the order topic that the change log is published to."""
    root = work_dir(spark, "orders-topic")
    changes = runner.change_log(spark, base, "change_entries.parquet", spread=input_tasks(spark))
    runner.run_until_done(publish_changes_job(changes, f"{root}/topics", f"{root}/published"), f"{root}/checkpoint-out")
    messages = read_messages(spark, f"{root}/topics/topic=order")
    runner.run_until_done(orders_job(messages, f"{root}/orders", f"{root}/rejects"), f"{root}/checkpoint-in")
    return T.read_or_empty(spark, f"{root}/orders", ORDER_STORE).select(*ORDER_TABLE_COLUMNS)
