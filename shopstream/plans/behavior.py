"""Behaviour reports over decoded app logs: actions, pages, items, sessions.

All counts are over distinct payloads; client retries under new payload
ids count again, as they are separate deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.time import log_date
from shopstream.operators import conversion
from shopstream.operators import graph as G
from shopstream.operators import logs as L
from shopstream.operators import sessions as S
from shopstream.plans.sql import day_sql, with_logs
from shopstream.sinks import tables as T
from shopstream.sources import tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    return L.decode_events(tables.log_payloads(spark, base))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Page-to-next-page transitions with distinct devices."""
    return (_events(spark, base).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
            .groupBy("pgid", "npgid")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("mid").alias("devices")))


PAGE_TRANSITIONS_SQL = with_logs("""
SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM events WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL
""")


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return (_events(spark, base).where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
            .groupBy("logDate", "itemid").agg(F.count(F.lit(1)).alias("clicks")))


def top_items_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked items of each day (ties by item id text)."""
    rank = F.row_number().over(Window.partitionBy("logDate").orderBy(F.desc("clicks"), F.asc("itemid")))
    return (_clicks(spark, base).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("logDate", F.col("rank").cast("int"), "itemid", "clicks"))


TOP_ITEMS_DAILY_SQL = with_logs("""
SELECT logDate, CAST(rank AS INTEGER) AS rank, itemid, clicks FROM (
  SELECT logDate, itemid, clicks, row_number() OVER (PARTITION BY logDate ORDER BY clicks DESC, itemid) AS rank
  FROM (SELECT logDate, itemid, count(*) AS clicks FROM events
        WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
""")


def event_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    """Events per day and action, with distinct devices and accounts.

    Copies of a payload are left out by counting payloads, so no task has to hold
    whole events and their devices and accounts at once.
    """
    events = L.decode_events(tables.log_payloads(spark, base), dedup=False)
    return (events.groupBy("logDate", "evid")
            .agg(F.count_distinct("payload_id").alias("events"), F.count_distinct("mid").alias("devices"),
                 F.count_distinct("uid").alias("accounts")))


EVENT_MIX_DAILY_SQL = with_logs("""
SELECT logDate, evid, count(*) AS events, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM events GROUP BY ALL
""")


def coupon_claims_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Coupon claims per item and day, with distinct devices and accounts."""
    return (_events(spark, base).where(F.col("evid") == "coupon")
            .groupBy("logDate", "itemid")
            .agg(F.count(F.lit(1)).alias("claims"), F.count_distinct("mid").alias("devices"),
                 F.count_distinct("uid").alias("accounts")))


COUPON_CLAIMS_BY_ITEM_SQL = with_logs("""
SELECT logDate, itemid, count(*) AS claims, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM events WHERE evid = 'coupon' GROUP BY ALL
""")


def _all_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.decode_all(tables.log_payloads(spark, base))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per device, split where the gap between logs exceeds 30 minutes."""
    return S.sessions(_all_logs(spark, base)).select("mid", "session_start", "last_ts", "logs", "startups")


DEVICE_SESSIONS_SQL = with_logs("""
SELECT mid, min(ts) AS session_start, max(ts) AS last_ts, count(*) AS logs,
       count(*) FILTER (WHERE is_startup) AS startups
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY mid ORDER BY ts, payload_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY ts, payload_id) AS prev FROM logs))
GROUP BY mid, sid
""", extra="""
logs AS (SELECT payload_id, mid, ts, true AS is_startup FROM startups
         UNION ALL SELECT payload_id, mid, ts, false FROM events)""")


def session_depth(spark: SparkSession, base: str) -> DataFrame:
    """Events each startup leads to before the device's next startup."""
    logs = T.stage(_all_logs(spark, base).select("payload_id", "mid", "ts", "is_startup"), "log-marks")
    return S.events_per_startup(logs.where("is_startup"), logs.where("NOT is_startup"))


_DEPTH_SQL = """
SELECT s.payload_id, s.mid, s.ts, count(e.payload_id) AS events
FROM (SELECT payload_id, mid, ts,
             lead(ts) OVER (PARTITION BY mid ORDER BY ts, payload_id) AS next_ts
      FROM startups) s
LEFT JOIN events e ON e.mid = s.mid AND e.ts >= s.ts AND (s.next_ts IS NULL OR e.ts < s.next_ts)
GROUP BY ALL
"""
SESSION_DEPTH_SQL = with_logs(_DEPTH_SQL)


def session_depth_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the startup, how many startups led to how many events."""
    return (session_depth(spark, base).groupBy(log_date(F.col("ts")).alias("log_date"), "events")
            .agg(F.count(F.lit(1)).alias("startups")))


SESSION_DEPTH_BY_DAY_SQL = with_logs(f"""
SELECT {day_sql('ts')} AS log_date, events, count(*) AS startups FROM ({_DEPTH_SQL}) GROUP BY ALL
""")

#: How long after a first click an add-to-cart still counts, in milliseconds.
CART_WINDOW_MS = 30 * 60_000


def click_to_cart_conversion(spark: SparkSession, base: str, within_ms: int = CART_WINDOW_MS) -> DataFrame:
    """Per day, share of (device, item) clicks followed by an add-to-cart within 30 minutes."""
    steps = _events(spark, base).where(F.col("evid").isin("clickItem", "addCart") & F.col("itemid").isNotNull())
    steps = T.stage(steps.select("mid", "itemid", "evid", "ts", "logDate"), "cart-steps")
    return conversion.click_to_cart(steps, within_ms)


CLICK_TO_CART_CONVERSION_SQL = with_logs("""
SELECT logDate, count(*) AS click_pairs, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate
FROM (SELECT p.logDate, EXISTS (SELECT 1 FROM events c WHERE c.evid = 'addCart' AND c.mid = p.mid
                                  AND c.itemid = p.itemid AND c.ts BETWEEN p.first_click AND p.first_click + 1800000) AS conv
      FROM (SELECT mid, itemid, logDate, min(ts) AS first_click FROM events
            WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL) p)
GROUP BY ALL
""")


def approx_daily_devices(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day (HyperLogLog++), with exact log counts."""
    return (_all_logs(spark, base).groupBy("logDate")
            .agg(F.approx_count_distinct("mid", rsd).alias("devices_est"), F.count(F.lit(1)).alias("logs")))


def approx_top_items(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Items clicked at least ``share`` of a day's clicks.

    Counts come from a grouped count per (day, item), combined on the map
    side and spilled when large, so memory per task stays bounded; the
    reported counts are exact, well inside the allowed error.
    """
    clicks = _clicks(spark, base)
    totals = clicks.groupBy("logDate").agg(F.sum("clicks").alias("day_clicks"))
    return (clicks.join(totals, on="logDate")
            .where(F.col("clicks") >= F.col("day_clicks") * F.lit(share))
            .select("logDate", "itemid", F.col("clicks").alias("est_clicks")))


def device_account_rings(spark: SparkSession, base: str) -> DataFrame:
    """Devices and accounts grouped into connected rings by shared use.

    Nodes are keyed so that every device sorts before every account; the
    smallest key of a component is then its smallest device.
    """
    logs = _all_logs(spark, base).where(F.col("uid").isNotNull())
    edges = logs.select(F.concat(F.lit("0"), "mid").alias("a"), F.concat(F.lit("1"), "uid").alias("b")).distinct()
    labels = G.connected_components(edges)
    typed = labels.select(
        F.when(F.col("node").startswith("0"), "mid").otherwise("uid").alias("node_type"),
        F.expr("substring(node, 2)").alias("node"), F.expr("substring(label, 2)").alias("component"))
    sizes = typed.groupBy("component").agg(
        F.count(F.when(F.col("node_type") == "mid", True)).alias("devices"),
        F.count(F.when(F.col("node_type") == "uid", True)).alias("accounts"))
    return typed.join(sizes, on="component").select("node_type", "node", "component", "devices", "accounts")


def page_rank_transitions(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of pages over the page-to-next-page transition counts."""
    edges = (_events(spark, base).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
             .groupBy(F.col("pgid").alias("src"), F.col("npgid").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return G.pagerank(edges).select(F.col("node").alias("pgid"), "rank")
