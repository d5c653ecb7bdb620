"""Daily-active devices: the batch job, its table maintenance and DAU reports.

The daily-active table holds one row per (mid, logDate): the device's first
startup of the day.  It is partitioned by ``logDate``.  The seen set holds
the (log_date, mid) pairs already counted, partitioned by ``log_date``.  The
job writes the table before it marks devices seen, so a stop between the
two writes can only leave stored-but-unseen pairs, which
``rebuild_seen_set`` repairs from the table itself.
"""

from __future__ import annotations

import calendar
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import DAY_MS, day_text, instant_millis
from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.plans.sql import with_logs
from shopstream.schemas import DAILY_ACTIVE, DAILY_ACTIVE_COLUMNS, LOG_PAYLOADS, SEEN_DEVICES
from shopstream.session import work_dir
from shopstream.sinks import tables as T
from shopstream.sources import tables

KEY = ["mid", "logDate"]
SEEN_KEY = ["log_date", "mid"]


# --- the job ---------------------------------------------------------------------------

def run_daily_active(spark: SparkSession, source: str, table: str, seen: str,
                     tz: str = "UTC", rejects: str | None = None) -> DataFrame:
    """Daily-active entry point: landed payloads at ``source`` into ``table`` and ``seen``.

    New rows are the first startups of device-days not yet in the seen set.
    They are upserted into the table by (mid, logDate), and only then added
    to the seen set.  Payloads that are not JSON objects or lack ``mid`` go
    to ``rejects`` with a reason.  Returns the new rows.
    """
    payloads = tables.read_feed(spark, source, LOG_PAYLOADS)
    parsed = L.startups_and_rejects(payloads, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        startups = parsed.where(F.col("reason").isNull()).drop("reason")
        # Only the seen-set days that the startups fall on can match.
        seen_set = T.read_partitions(spark, seen, SEEN_DEVICES, "log_date",
                                     T.partition_values(startups, "logDate"))
        new_rows = T.stage(A.first_per_device_day(A.filter_unseen(startups, seen_set)), "dau-new")
        T.upsert_partitioned(new_rows, table, KEY, "logDate", DAILY_ACTIVE, staged=True)
        # The new keys passed the seen filter above, so they are not in the set yet.
        T.append_table(A.seen_pairs(new_rows), seen, ["log_date"], SEEN_DEVICES)
        if rejects:
            (parsed.where(F.col("reason").isNotNull()).select("payload_id", "received_ms", "reason")
             .write.mode("append").parquet(rejects))
    finally:
        parsed.unpersist()
    return new_rows


def load_daily_active(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Create the daily-active table at ``table`` from existing rows."""
    T.create_table(rows, table, ["logDate"], DAILY_ACTIVE)


def load_seen(spark: SparkSession, pairs: DataFrame, seen: str) -> None:
    """Create the seen set at ``seen`` from existing pairs (as a set)."""
    T.create_table(pairs.select(*SEEN_KEY).distinct(), seen, ["log_date"], SEEN_DEVICES)


def read_daily_active(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAILY_ACTIVE).parquet(table).select(*DAILY_ACTIVE_COLUMNS)


def read_seen(spark: SparkSession, seen: str) -> DataFrame:
    return spark.read.schema(SEEN_DEVICES).parquet(seen).select(*SEEN_KEY)


def _workspace(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    table, seen = f"{root}/daily_active", f"{root}/seen"
    load_daily_active(spark, tables.active_device_days(spark, base), table)
    load_seen(spark, tables.seen_devices(spark, base), seen)
    return table, seen


def daily_active(spark: SparkSession, base: str) -> DataFrame:
    """The daily-active table after one run of the job over all landed logs."""
    table, seen = _workspace(spark, base, "daily-active")
    with T.scratch_scope(spark):
        run_daily_active(spark, tables.table_path(base, "log_payloads"), table, seen,
                         rejects=f"{table}_rejects")
    return read_daily_active(spark, table)


DAILY_ACTIVE_SQL = with_logs("""
SELECT * FROM new_rows
UNION ALL
SELECT a.* FROM active_device_days a
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.mid = a.mid AND n.logDate = a.logDate)
""", extra="""
new_rows AS (
  SELECT f.* FROM first_startups f
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.log_date = f.logDate AND s.mid = f.mid)
)""")


# --- building blocks ----------------------------------------------------------------

def _startups(spark: SparkSession, base: str, **kw) -> DataFrame:
    return L.decode_startups(tables.log_payloads(spark, base), **kw)


def first_per_device_day(spark: SparkSession, base: str) -> DataFrame:
    """Each device's first startup of each UTC day."""
    return A.first_per_device_day(_startups(spark, base))


FIRST_PER_DEVICE_DAY_SQL = with_logs("SELECT * FROM first_startups")


def filter_unseen(spark: SparkSession, base: str) -> DataFrame:
    """Startups whose device is not yet marked seen for the startup's day."""
    rows = A.filter_unseen(_startups(spark, base), tables.seen_devices(spark, base))
    return rows.select("payload_id", *DAILY_ACTIVE_COLUMNS)


FILTER_UNSEEN_SQL = with_logs("""
SELECT payload_id, mid, uid, appid, area, os, ch, type, vs, logDate, logHour, ts FROM startups s
WHERE NOT EXISTS (SELECT 1 FROM seen_devices d WHERE d.log_date = s.logDate AND d.mid = s.mid)
""")


def filter_unseen_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """The seen filter with the seen set cut to the startups' days and broadcast when small."""
    # The startups' days are read first, so the logs are parsed into a narrow table.
    startups = T.stage(_startups(spark, base).select("payload_id", *DAILY_ACTIVE_COLUMNS), "unseen-startups")
    rows = A.filter_unseen_broadcast(startups, tables.seen_devices(spark, base))
    return rows.select("payload_id", *DAILY_ACTIVE_COLUMNS)


FILTER_UNSEEN_BROADCAST_SQL = FILTER_UNSEEN_SQL


def _hourly_startups(spark: SparkSession, base: str) -> DataFrame:
    return _startups(spark, base, extra=(A.batch_hour(F.col("landed_at")).alias("batch_hour"),))


def count_unseen(spark: SparkSession, base: str) -> DataFrame:
    """Per landed hour, startups passing the seen filter before one-per-device-day."""
    startups = T.stage(_hourly_startups(spark, base).select(*A.KEY, "batch_hour"), "hourly-startups")
    return A.count_unseen(startups, tables.seen_devices(spark, base))


COUNT_UNSEEN_SQL = with_logs("""
SELECT h.batch_hour, count(u.mid) AS unseen_startups
FROM (SELECT DISTINCT batch_hour FROM hs) h
LEFT JOIN (SELECT u.* FROM unseen u JOIN firsts f USING (mid, logDate) WHERE u.batch_hour = f.first_hour) u
  USING (batch_hour)
GROUP BY ALL
""", extra="""
hs AS (SELECT *, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS batch_hour FROM startups),
unseen AS (
  SELECT * FROM hs WHERE NOT EXISTS (SELECT 1 FROM seen_devices d WHERE d.log_date = hs.logDate AND d.mid = hs.mid)
),
firsts AS (SELECT mid, logDate, min(batch_hour) AS first_hour FROM unseen GROUP BY ALL)""")


def first_arrival_rows(spark: SparkSession, base: str) -> DataFrame:
    """Daily-active rows under the first-landed-batch rule, with their batch hour."""
    return A.first_arrival(_hourly_startups(spark, base), tables.seen_devices(spark, base))


def dedup_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Startups that open a daily-active row for an already past day."""
    rows = first_arrival_rows(spark, base)
    landed_day = day_text(instant_millis(F.col("batch_hour")))
    late = F.datediff(F.to_date(landed_day), F.to_date("logDate"))
    return (rows.select("mid", "logDate", "ts", F.col("batch_hour").alias("first_landed_hour"),
                        late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= 1))


# --- table maintenance ------------------------------------------------------------

def upsert_dau(spark: SparkSession, base: str) -> DataFrame:
    """Merge first startups of all logs into the existing daily-active table."""
    root = work_dir(spark, "upsert-dau")
    table = f"{root}/daily_active"
    load_daily_active(spark, tables.active_device_days(spark, base), table)
    with T.scratch_scope(spark):
        new_rows = T.stage(A.first_per_device_day(_startups(spark, base)), "upsert-dau-new")
        T.upsert_partitioned(new_rows, table, KEY, "logDate", DAILY_ACTIVE, staged=True)
    return read_daily_active(spark, table)


UPSERT_DAU_SQL = with_logs("""
SELECT * FROM first_startups
UNION ALL
SELECT a.* FROM active_device_days a
WHERE NOT EXISTS (SELECT 1 FROM first_startups n WHERE n.mid = a.mid AND n.logDate = a.logDate)
""")


def record_seen(spark: SparkSession, base: str) -> DataFrame:
    """Add every startup's (logDate, mid) to the seen set; return the set."""
    seen = f"{work_dir(spark, 'record-seen')}/seen"
    load_seen(spark, tables.seen_devices(spark, base), seen)
    with T.scratch_scope(spark):
        T.add_missing(A.seen_pairs(_startups(spark, base)), seen, SEEN_KEY, "log_date", SEEN_DEVICES)
    return read_seen(spark, seen)


RECORD_SEEN_SQL = with_logs("""
SELECT DISTINCT log_date, mid FROM (
  SELECT log_date, mid FROM seen_devices UNION ALL SELECT logDate, mid FROM startups)
""")


def rebuild_seen(spark: SparkSession, table_rows: DataFrame, seen: str) -> DataFrame:
    """Replace the seen set for the days present in ``table_rows`` by their pairs."""
    pairs = T.stage(A.seen_pairs(table_rows), "rebuild-seen")
    T.replace_partitions(pairs, seen, ["log_date"], SEEN_DEVICES)
    return pairs


def rebuild_seen_set(spark: SparkSession, base: str) -> DataFrame:
    """The seen set re-derived from the daily-active table, for the days it holds."""
    seen = f"{work_dir(spark, 'rebuild-seen')}/seen"
    load_seen(spark, tables.seen_devices(spark, base), seen)
    rows = tables.active_device_days(spark, base)
    days = rows.select(F.col("logDate").alias("log_date")).distinct()
    with T.scratch_scope(spark):
        rebuild_seen(spark, rows, seen)
    return read_seen(spark, seen).join(days, on="log_date", how="left_semi")


REBUILD_SEEN_SET_SQL = "SELECT DISTINCT logDate AS log_date, mid FROM active_device_days"


def seen_dau_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Device-days marked seen but not stored, and stored but not marked seen."""
    return A.reconcile_seen(tables.seen_devices(spark, base), tables.active_device_days(spark, base))


SEEN_DAU_RECONCILE_SQL = """
SELECT log_date, mid, 'seen_not_stored' AS problem FROM (
  SELECT log_date, mid FROM seen_devices EXCEPT SELECT logDate, mid FROM active_device_days)
UNION ALL
SELECT log_date, mid, 'stored_not_seen' FROM (
  SELECT logDate AS log_date, mid FROM active_device_days EXCEPT SELECT log_date, mid FROM seen_devices)
"""

BACKFILL_FROM, BACKFILL_TO = "2026-03-02", "2026-03-08"


def backfill(spark: SparkSession, source: str, table: str, seen: str, from_date: str, to_date: str,
             tz: str = "UTC") -> DataFrame:
    """Recompute the daily-active table for [from_date, to_date] from the logs.

    Exactly the partitions of the range are replaced; range days left
    without rows are cleared.  The seen set for the range is then rebuilt
    from the result.
    """
    # A zone's day starts less than a day away from the UTC day of the same name.
    first, last = (calendar.timegm(time.strptime(d, "%Y-%m-%d")) * 1000 for d in (from_date, to_date))
    payloads = tables.read_feed(spark, source, LOG_PAYLOADS).where(
        F.col("received_ms").between(first - DAY_MS, last + 2 * DAY_MS))
    in_range = F.col("logDate").between(F.lit(from_date), F.lit(to_date))
    new_rows = T.stage(A.first_per_device_day(L.decode_startups(payloads, tz).where(in_range)), "backfill")
    T.replace_partitions(new_rows, table, ["logDate"], DAILY_ACTIVE)
    old_days = T.read_or_empty(spark, table, DAILY_ACTIVE).where(in_range).select("logDate").distinct()
    emptied = [r[0] for r in old_days.join(new_rows.select("logDate").distinct(), on="logDate",
                                           how="left_anti").collect()]
    T.clear_partitions(spark, table, DAILY_ACTIVE, "logDate", emptied)
    pairs = rebuild_seen(spark, new_rows, seen)
    seen_days = T.read_or_empty(spark, seen, SEEN_DEVICES).where(
        F.col("log_date").between(F.lit(from_date), F.lit(to_date))).select("log_date").distinct()
    stale = [r[0] for r in seen_days.join(pairs.select("log_date").distinct(), on="log_date",
                                          how="left_anti").collect()]
    T.clear_partitions(spark, seen, SEEN_DEVICES, "log_date", stale)
    return new_rows


def backfill_daily_active(spark: SparkSession, base: str, from_date: str = BACKFILL_FROM,
                          to_date: str = BACKFILL_TO) -> DataFrame:
    """The daily-active table after recomputing a date range from the logs."""
    table, seen = _workspace(spark, base, "backfill")
    with T.scratch_scope(spark):
        backfill(spark, tables.table_path(base, "log_payloads"), table, seen, from_date, to_date)
    return read_daily_active(spark, table)


BACKFILL_DAILY_ACTIVE_SQL = with_logs(f"""
SELECT * FROM active_device_days WHERE NOT (logDate BETWEEN '{BACKFILL_FROM}' AND '{BACKFILL_TO}')
UNION ALL
SELECT * FROM first_startups WHERE logDate BETWEEN '{BACKFILL_FROM}' AND '{BACKFILL_TO}'
""")

EXPIRE_AS_OF, EXPIRE_RETENTION_DAYS = "2026-03-03", 2


def expire_seen(spark: SparkSession, seen: str, as_of: str, retention_days: int) -> list[str]:
    """Clear seen-set partitions older than ``retention_days`` days before ``as_of``."""
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), retention_days - 1)
    days = T.read_or_empty(spark, seen, SEEN_DEVICES).select("log_date").distinct()
    expired = [r[0] for r in days.where(F.try_to_date("log_date") < cutoff).collect()]
    T.clear_partitions(spark, seen, SEEN_DEVICES, "log_date", expired)
    return expired


def expire_seen_set(spark: SparkSession, base: str, as_of: str = EXPIRE_AS_OF,
                    retention_days: int = EXPIRE_RETENTION_DAYS) -> DataFrame:
    """The seen set after dropping days older than the retention period."""
    seen = f"{work_dir(spark, 'expire-seen')}/seen"
    load_seen(spark, tables.seen_devices(spark, base), seen)
    expire_seen(spark, seen, as_of, retention_days)
    return read_seen(spark, seen)


EXPIRE_SEEN_SET_SQL = f"""
SELECT DISTINCT log_date, mid FROM seen_devices
WHERE CAST(log_date AS DATE) >= DATE '{EXPIRE_AS_OF}' - INTERVAL {EXPIRE_RETENTION_DAYS - 1} DAY
"""


# --- reports ----------------------------------------------------------------------

def dau_by_day_hour(spark: SparkSession, base: str) -> DataFrame:
    """Daily-active devices per day and hour of their first startup."""
    return (A.first_per_device_day(_startups(spark, base))
            .groupBy("logDate", "logHour").agg(F.count(F.lit(1)).alias("devices")))


DAU_BY_DAY_HOUR_SQL = with_logs("SELECT logDate, logHour, count(*) AS devices FROM first_startups GROUP BY ALL")


def dau_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Daily-active devices per day and area, with the matching province."""
    firsts = A.first_per_device_day(_startups(spark, base))
    per_area = firsts.groupBy("logDate", "area").agg(F.count(F.lit(1)).alias("devices"))
    prov = tables.provinces(spark, base).select(F.col("name").alias("area"), "province_id", "region")
    return (per_area.join(prov, on="area", how="left")
            .select("logDate", "area", "province_id", "region", "devices"))


DAU_BY_AREA_SQL = with_logs("""
SELECT f.logDate, f.area, p.province_id, p.region, count(*) AS devices
FROM first_startups f LEFT JOIN provinces p ON p.name = f.area
GROUP BY ALL
""")


def dau_by_channel_version(spark: SparkSession, base: str) -> DataFrame:
    """Daily-active devices per day, os, channel and version of the first startup."""
    return (A.first_per_device_day(_startups(spark, base))
            .groupBy("logDate", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("devices")))


DAU_BY_CHANNEL_VERSION_SQL = with_logs(
    "SELECT logDate, os, ch, vs, count(*) AS devices FROM first_startups GROUP BY ALL")


def new_devices_daily(spark: SparkSession, base: str) -> DataFrame:
    """Devices seen for the first time per day, counting the earlier table too."""
    old = tables.active_device_days(spark, base).select("mid", "logDate")
    new = _startups(spark, base).select("mid", "logDate")
    firsts = old.unionByName(new).groupBy("mid").agg(F.min("logDate").alias("first_date"))
    return firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("new_devices"))


NEW_DEVICES_DAILY_SQL = with_logs("""
SELECT first_date, count(*) AS new_devices FROM (
  SELECT mid, min(logDate) AS first_date FROM (
    SELECT mid, logDate FROM active_device_days UNION ALL SELECT mid, logDate FROM startups)
  GROUP BY mid)
GROUP BY ALL
""")


def _device_days(spark: SparkSession, base: str) -> DataFrame:
    return _startups(spark, base).select("mid", F.to_date("logDate").alias("day")).distinct()


def _day_bounds(days: DataFrame) -> tuple:
    row = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return row["lo"], row["hi"]


def weekly_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Daily and 7-day rolling active devices and their ratio, for every day of the span.

    Each device-day is fanned out to the seven days whose rolling week holds
    it, so the weekly count is one grouped distinct count, not a window over
    all rows.
    """
    days = T.stage(_device_days(spark, base), "device-days")
    lo, hi = _day_bounds(days)
    if lo is None:
        return spark.createDataFrame([], "logDate string, dau bigint, wau bigint, stickiness double")
    span = (spark.range((hi - lo).days + 1)
            .select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day")))
    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    fanned = days.select("mid", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"))
    wau = fanned.groupBy("day").agg(F.count_distinct("mid").alias("wau"))
    out = span.join(dau, "day", "left").join(wau, "day", "left")
    dau_c, wau_c = F.coalesce("dau", F.lit(0)), F.coalesce("wau", F.lit(0))
    return out.select(F.col("day").cast("string").alias("logDate"), dau_c.cast("long").alias("dau"),
                      wau_c.cast("long").alias("wau"),
                      F.when(wau_c == 0, F.lit(0.0)).otherwise(dau_c / wau_c).alias("stickiness"))


WEEKLY_ACTIVE_DEVICES_SQL = with_logs("""
SELECT logDate, dau, wau, CASE WHEN wau = 0 THEN 0.0 ELSE dau / wau END AS stickiness FROM (
  SELECT CAST(s.day AS VARCHAR) AS logDate,
         (SELECT count(*) FROM dd WHERE dd.day = s.day) AS dau,
         (SELECT count(DISTINCT mid) FROM dd WHERE dd.day BETWEEN s.day - 6 AND s.day) AS wau
  FROM span s)
""", extra="""
dd AS (SELECT DISTINCT mid, CAST(logDate AS DATE) AS day FROM startups),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dd)""")


def device_retention(spark: SparkSession, base: str, max_day: int = 7) -> DataFrame:
    """Day-N retention of each day's new devices, N from 1 to ``max_day``."""
    days = T.stage(_device_days(spark, base), "device-days")
    _, last = _day_bounds(days)
    if last is None:
        return spark.createDataFrame(
            [], "cohort_date string, day_n int, cohort_devices bigint, retained bigint, rate double")
    cohorts = days.groupBy("mid").agg(F.min("day").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_devices"))
    grid = (sizes.select("cohort", "cohort_devices",
                         F.explode(F.sequence(F.lit(1), F.lit(max_day))).alias("day_n"))
            .where(F.date_add("cohort", F.col("day_n")) <= F.lit(last)))
    back = (days.join(cohorts, on="mid")
            .select("cohort", F.datediff("day", "cohort").alias("day_n"))
            .where(F.col("day_n").between(1, max_day))
            .groupBy("cohort", "day_n").agg(F.count(F.lit(1)).alias("retained")))
    out = grid.join(back, on=["cohort", "day_n"], how="left")
    retained = F.coalesce("retained", F.lit(0)).cast("long")
    return out.select(F.col("cohort").cast("string").alias("cohort_date"), F.col("day_n").cast("int"),
                      F.col("cohort_devices").cast("long"), retained.alias("retained"),
                      (retained / F.col("cohort_devices")).alias("rate"))


DEVICE_RETENTION_SQL = with_logs("""
SELECT cohort_date, day_n, cohort_devices, retained, retained / cohort_devices AS rate FROM (
  SELECT CAST(g.cohort AS VARCHAR) AS cohort_date, CAST(g.day_n AS INTEGER) AS day_n,
         any_value(g.cohort_devices) AS cohort_devices, count(dd.mid) AS retained
  FROM grid g
  LEFT JOIN c ON c.cohort = g.cohort
  LEFT JOIN dd ON dd.mid = c.mid AND dd.day = g.cohort + CAST(g.day_n AS INTEGER)
  WHERE g.cohort + CAST(g.day_n AS INTEGER) <= (SELECT max(day) FROM dd)
  GROUP BY g.cohort, g.day_n)
""", extra="""
dd AS (SELECT DISTINCT mid, CAST(logDate AS DATE) AS day FROM startups),
c AS (SELECT mid, min(day) AS cohort FROM dd GROUP BY mid),
sizes AS (SELECT cohort, count(*) AS cohort_devices FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_devices, unnest(range(1, 8)) AS day_n FROM sizes)""")
