"""Per-device ordered scans that stay balanced under a hot device.

A device can send a large share of all logs, so nothing here windows over a
whole device.  Rows are windowed per (device, time bucket); what a bucket
needs from earlier buckets (the previous log time, the current session or
startup) comes from small per-bucket summaries, which are themselves
windowed per device.  The result equals a scan over each device's full
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Default time bucket of the scans, in milliseconds (ten minutes): small
#: enough that even a device sending a third of all logs splits into many
#: modest tasks, large enough that per-bucket summaries stay few.
BUCKET_MS = 600_000


def _bucketed(df: DataFrame, bucket_ms: int) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("ts") / bucket_ms))


def sessions(logs: DataFrame, gap_ms: int = 30 * 60_000, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per session: a new session starts where the gap exceeds ``gap_ms``.

    ``logs`` has ``mid``, ``ts`` and ``is_startup``.  Returns ``mid``,
    ``session_start``, ``last_ts``, ``logs`` and ``startups``.
    """
    rows = _bucketed(logs, bucket_ms)
    in_bucket = Window.partitionBy("mid", "bucket").orderBy("ts")
    stats = rows.groupBy("mid", "bucket").agg(F.max("ts").alias("bucket_max"))
    by_bucket = Window.partitionBy("mid").orderBy("bucket")
    stats = stats.withColumn("prev_bucket_max", F.lag("bucket_max").over(by_bucket))
    rows = (rows.join(stats.select("mid", "bucket", "prev_bucket_max"), on=["mid", "bucket"])
            .withColumn("prev_ts", F.coalesce(F.lag("ts").over(in_bucket), F.col("prev_bucket_max")))
            .withColumn("is_start", F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms)))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start_here", F.max(F.when(F.col("is_start"), F.col("ts"))).over(upto))
    starts = (rows.groupBy("mid", "bucket")
              .agg(F.max(F.when(F.col("is_start"), F.col("ts"))).alias("last_start")))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("carried", F.last("last_start", ignorenulls=True).over(before))
    rows = (rows.join(starts.select("mid", "bucket", "carried"), on=["mid", "bucket"])
            .withColumn("session_start", F.coalesce("start_here", "carried")))
    return (rows.groupBy("mid", "session_start")
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("logs"),
                 F.count(F.when(F.col("is_startup"), True)).alias("startups")))


def events_per_startup(startups: DataFrame, events: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For each startup, the device's events from its ts up to the next startup.

    Startups are ordered by (ts, payload_id); at equal ts a startup comes
    before events, so of several startups with the same ts only the last
    one gets the events.  Events before a device's first startup count for
    none.  Returns ``payload_id``, ``mid``, ``ts``, ``events``.
    """
    marks = (startups.select("mid", "ts", "payload_id", F.lit(0).alias("kind"))
             .unionByName(events.select("mid", "ts", "payload_id", F.lit(1).alias("kind"))))
    rows = _bucketed(marks, bucket_ms)
    owner = F.struct(F.col("ts").alias("s_ts"), F.col("payload_id").alias("s_id"))
    upto = (Window.partitionBy("mid", "bucket").orderBy("ts", "kind", "payload_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("owner_here", F.max(F.when(F.col("kind") == 0, owner)).over(upto))
    per_bucket = rows.groupBy("mid", "bucket").agg(F.max(F.when(F.col("kind") == 0, owner)).alias("last_owner"))
    before = Window.partitionBy("mid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("carried", F.last("last_owner", ignorenulls=True).over(before))
    owned = (rows.where(F.col("kind") == 1)
             .join(carried.select("mid", "bucket", "carried"), on=["mid", "bucket"])
             .select(F.coalesce("owner_here", "carried")["s_id"].alias("payload_id"))
             .where(F.col("payload_id").isNotNull()))
    # Startups with their own row and a zero, events as ones on their owner.
    counted = (startups.select("payload_id", "mid", "ts", F.lit(0).alias("n"))
               .unionByName(owned.select("payload_id", F.lit(None).cast("string").alias("mid"),
                                         F.lit(None).cast("long").alias("ts"), F.lit(1).alias("n"))))
    return (counted.groupBy("payload_id")
            .agg(F.max("mid").alias("mid"), F.max("ts").alias("ts"), F.sum("n").cast("long").alias("events"))
            .select("payload_id", "mid", "ts", "events"))


def latest_before(moments: DataFrame, states: DataFrame, bucket: int = BUCKET_MS) -> DataFrame:
    """For each moment of an account, the account's latest state at or before it, however long before.

    ``moments`` has ``id``, ``uid`` and ``ts``, none of them NULL; ``states`` has ``uid``,
    ``ts`` and a struct ``state`` that begins with ``ts``.  Of several states with the same
    ``ts`` the largest counts.  ``ts`` may be any growing number, and ``bucket`` is the
    stretch of it that one task scans.  Returns ``id`` and ``state``, NULL where there is none.
    """
    marks = (states.where(F.col("uid").isNotNull()).select("uid", "ts", "state")
             .unionByName(moments.select("uid", "ts", "id"), allowMissingColumns=True))
    rows = _bucketed(marks, bucket)
    # The frame ends with all rows of the same ts.
    rows = rows.withColumn("here", F.max("state").over(Window.partitionBy("uid", "bucket").orderBy("ts")))
    before = Window.partitionBy("uid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("uid", "bucket").agg(F.max("state").alias("last"))
               .select("uid", "bucket", F.max("last").over(before).alias("carried")))
    return (rows.where(F.col("id").isNotNull()).join(carried, ["uid", "bucket"])
            .select("id", F.coalesce("here", "carried").alias("state")))


def latest_startup_before(moments: DataFrame, startups: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For each moment of an account, its latest ``startup`` (``ts``, ``payload_id``, ``ch``) at or before it."""
    states = startups.select("uid", "ts", F.struct("ts", "payload_id", "ch").alias("state"))
    return latest_before(moments, states, bucket_ms).withColumnRenamed("state", "startup")
