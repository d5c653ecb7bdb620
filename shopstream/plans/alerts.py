"""Coupon-abuse alerts over sliding event-time windows.

The alert job reads the event stream (never the startup stream), decodes
it with a fixed schema of text fields and appends one alert per device and
window where at least ``min_accounts`` accounts claim a coupon and no item
is clicked.  Window length, slide, threshold and both actions are
arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.time import day_text, instant_millis
from shopstream.operators import logs as L
from shopstream.operators import windows as W
from shopstream.plans.sql import with_logs
from shopstream.schemas import ALERT, LOG_PAYLOADS
from shopstream.session import work_dir
from shopstream.sinks.tables import scratch_scope, stage, upsert_partitioned
from shopstream.sources import tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    return L.decode_events(tables.log_payloads(spark, base))


def _staged_events(payloads: DataFrame) -> DataFrame:
    """Decoded events written once: the alert rule reads them in several branches."""
    cols = ["payload_id", "mid", "uid", "evid", "itemid", "ts"]
    return stage(L.decode_events(payloads).where(F.col("evid").isNotNull()).select(*cols), "alert-events")


def _window_sql(window_ms: int, slide_ms: int) -> str:
    return f"""
win AS (
  SELECT e.*, s AS window_start_ms FROM events e,
    unnest(range(e.ts - e.ts % {slide_ms} - {((window_ms - 1) // slide_ms) * slide_ms},
                 e.ts - e.ts % {slide_ms} + 1, {slide_ms})) AS t(s)
  WHERE evid IS NOT NULL AND s + {window_ms} > e.ts
)"""


def sliding_window(spark: SparkSession, base: str) -> DataFrame:
    """Each event once per 30-second window (sliding by 5 seconds) holding it."""
    return W.sliding_window(_events(spark, base), 30, 5)


SLIDING_WINDOW_SQL = with_logs("""
SELECT payload_id, mid, evid, ts, make_timestamp(window_start_ms * 1000) AS window_start,
       make_timestamp((window_start_ms + 30000) * 1000) AS window_end
FROM win
""", extra=_window_sql(30_000, 5_000))


def device_window_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per device and 30-second window: coupon accounts and items, actions in order."""
    # The operator leaves out copies itself, so the events are moved once.
    return W.device_window_activity(L.decode_events(tables.log_payloads(spark, base), dedup=False), 30, 5)


def _activity_sql(window_ms: int, claim: str = "coupon", block: str = "clickItem") -> str:
    return f"""
act AS (
  SELECT mid, window_start_ms,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = '{claim}' AND uid IS NOT NULL))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = '{claim}' AND itemid IS NOT NULL))), []) AS itemIds,
         list(evid ORDER BY ts, evid) AS events,
         max(ts) AS ts,
         bool_or(evid = '{block}') AS has_click
  FROM win GROUP BY mid, window_start_ms
)"""


DEVICE_WINDOW_ACTIVITY_SQL = with_logs("""
SELECT mid, make_timestamp(window_start_ms * 1000) AS window_start,
       make_timestamp((window_start_ms + 30000) * 1000) AS window_end,
       uids, itemIds, events, ts, CAST(len(uids) AS INTEGER) AS coupon_accounts, has_click
FROM act
""", extra=_window_sql(30_000, 5_000) + ",\n" + _activity_sql(30_000))


def _alert_sql(window_ms: int, slide_ms: int, min_accounts: int) -> str:
    return with_logs(f"""
SELECT mid, uids, itemIds, events, ts, make_timestamp(window_start_ms * 1000) AS window_start,
       make_timestamp((window_start_ms + {window_ms}) * 1000) AS window_end
FROM act WHERE len(uids) >= {min_accounts} AND NOT has_click
""", extra=_window_sql(window_ms, slide_ms) + ",\n" + _activity_sql(window_ms))


#: Settings of the rule-tuning example: a longer window and a higher threshold.
TUNED_WINDOW_S, TUNED_SLIDE_S, TUNED_MIN_ACCOUNTS = 60, 10, 4


def flag_coupon_abuse(spark: SparkSession, base: str, window_s: float = TUNED_WINDOW_S,
                      slide_s: float = TUNED_SLIDE_S, min_accounts: int = TUNED_MIN_ACCOUNTS) -> DataFrame:
    """The coupon-abuse rule with a chosen window, slide and account threshold."""
    return W.flag_coupon_abuse(_staged_events(tables.log_payloads(spark, base)), window_s, slide_s, min_accounts)


FLAG_COUPON_ABUSE_SQL = _alert_sql(60_000, 10_000, 4)


ALERT_STORE = T.StructType(ALERT.fields + [T.StructField("alert_date", T.StringType())])


def run_coupon_alerts(spark: SparkSession, source: str, alerts: str, window_s: float = 30,
                      slide_s: float = 5, min_accounts: int = 3, claim: str = W.CLAIM,
                      block: str = W.BLOCK) -> DataFrame:
    """Alert job entry point: landed logs at ``source``, alerts kept at ``alerts``.

    Alerts are keyed by device and window, so a rerun adds none twice.

    Only the event stream is read: payloads whose ``type`` is not
    ``startup``.  Returns the alerts of this run.
    """
    payloads = tables.read_feed(spark, source, LOG_PAYLOADS)
    found = W.flag_coupon_abuse(_staged_events(payloads), window_s, slide_s, min_accounts, claim, block)
    found = found.withColumn("alert_date", day_text(instant_millis(F.col("window_start"))))
    upsert_partitioned(found, alerts, ["mid", "window_start", "alert_date"], "alert_date", ALERT_STORE)
    return found.drop("alert_date")


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(ALERT_STORE).parquet(alerts).select(*ALERT.fieldNames())


def coupon_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alert table after one run of the alert job over all landed logs."""
    path = f"{work_dir(spark, 'alerts')}/alerts"
    with scratch_scope(spark):
        run_coupon_alerts(spark, tables.table_path(base, "log_payloads"), path)
    return read_alerts(spark, path)


COUPON_ALERTS_SQL = _alert_sql(30_000, 5_000, 3)


def alert_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per UTC day of the window start: windows, devices and accounts."""
    alerts = stage(W.flag_coupon_abuse(_staged_events(tables.log_payloads(spark, base)), 30, 5, 3),
                   "daily-alerts")
    day = day_text(instant_millis(F.col("window_start"))).alias("alert_date")
    per_day = alerts.groupBy(day).agg(F.count(F.lit(1)).alias("alert_windows"),
                                      F.count_distinct("mid").alias("devices"))
    accounts = (alerts.select(day, F.explode("uids").alias("uid"))
                .groupBy("alert_date").agg(F.count_distinct("uid").alias("accounts")))
    return (per_day.join(accounts, on="alert_date", how="left")
            .select("alert_date", "alert_windows", "devices",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


ALERT_DAILY_SUMMARY_SQL = with_logs("""
SELECT CAST(CAST(make_timestamp(window_start_ms * 1000) AS DATE) AS VARCHAR) AS alert_date,
       count(*) AS alert_windows, count(DISTINCT mid) AS devices,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(a2.uids) AS u FROM act a2
          WHERE len(a2.uids) >= 3 AND NOT a2.has_click
            AND CAST(make_timestamp(a2.window_start_ms * 1000) AS DATE) = CAST(make_timestamp(any_value(a.window_start_ms) * 1000) AS DATE))) AS accounts
FROM act a WHERE len(uids) >= 3 AND NOT has_click GROUP BY 1
""", extra=_window_sql(30_000, 5_000) + ",\n" + _activity_sql(30_000))
