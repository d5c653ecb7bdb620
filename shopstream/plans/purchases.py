"""Reports on buyers and baskets, and the history of user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from shopstream.operators import logs as L
from shopstream.operators import orders as O
from shopstream.operators import purchases as P
from shopstream.operators import sessions as S
from shopstream.plans.orders import LINES_USERS
from shopstream.plans.sql import with_both, with_changes
from shopstream.session import work_dir
from shopstream.sinks import tables as T
from shopstream.sources import tables


def order_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day, how many orders get paid and shipped, and how long each step takes."""
    return P.lead_times(tables.change_entries(spark, base))


ORDER_LEAD_TIMES_SQL = with_changes("""
SELECT o.create_date, count(*) AS orders, count(t.paid) AS paid, count(t.shipped) AS shipped,
       median(t.paid - t.start) / 1000 AS median_pay_s, median(t.shipped - t.start) / 1000 AS median_ship_s
FROM orders o JOIN (
  SELECT id, min(executed_ms) FILTER (WHERE event_type = 'INSERT' AND create_time IS NOT NULL) AS start,
         min(executed_ms) FILTER (WHERE order_status = '1002') AS paid,
         min(executed_ms) FILTER (WHERE order_status = '1004') AS shipped
  FROM (SELECT event_type, executed_ms,
               list_extract(list_filter(r, lambda p: p.name = 'id'), -1).value AS id,
               list_extract(list_filter(r, lambda p: p.name = 'create_time'), -1).value AS create_time,
               list_extract(list_filter(r, lambda p: p.name = 'order_status'), -1).value AS order_status
        FROM (SELECT event_type, executed_ms, unnest(after_rows) AS r FROM entries
              WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'
                AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
  GROUP BY id) t ON t.id = o.id
GROUP BY o.create_date
""")

#: Times such as ``2026-03-02 9:05:00``.
ORDER_TIME = r"^\d{4}-\d\d-\d\d \d{1,2}:\d\d:\d\d\z"


def channel_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per day and install channel of the buyer's latest app start before the order."""
    text = F.col("create_time")
    at = F.when(text.rlike(ORDER_TIME), F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp")))
    orders = T.stage(O.order_table(tables.change_entries(spark, base)).select(
        "id", F.col("user_id").alias("uid"), at.alias("ts"), "create_date", "total_amount"), "channel-orders")
    startups = L.decode_startups(tables.log_payloads(spark, base))
    found = S.latest_startup_before(orders.where("uid IS NOT NULL AND ts IS NOT NULL"), startups)
    return (orders.join(found, "id", "left").groupBy("create_date", F.col("startup.ch").alias("ch"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))


CHANNEL_REVENUE_DAILY_SQL = with_both(r"""
SELECT create_date, ch, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT o.id, o.create_date, o.total_amount, s.ch,
             row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC NULLS LAST, s.payload_id DESC) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(create_time, '\d{4}-\d\d-\d\d \d{1,2}:\d\d:\d\d')
                           THEN epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) END AS ms FROM orders) o
      LEFT JOIN startups s ON s.uid = o.user_id AND s.ts <= o.ms)
WHERE rn = 1 GROUP BY ALL
""")


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For each product the ten products most often bought in the same order."""
    entries = tables.change_entries(spark, base)
    lines = O.order_lines(entries).where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    orders = O.order_table(entries).select(F.col("id").alias("order_id"))
    return P.bought_together(T.stage(lines.join(orders, "order_id", "left_semi"), "baskets"))


BOUGHT_TOGETHER_SQL = with_changes("""
SELECT p.sku_id, CAST(p.rank AS INTEGER) AS rank, p.other_sku_id, p.orders_together,
       p.orders_together / s.orders AS share
FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY orders_together DESC, other_sku_id) AS rank
      FROM (SELECT a.sku_id, b.sku_id AS other_sku_id, count(DISTINCT a.order_id) AS orders_together
            FROM sale a JOIN sale b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL)) p
JOIN (SELECT sku_id, count(DISTINCT order_id) AS orders FROM sale GROUP BY ALL) s ON s.sku_id = p.sku_id
WHERE p.rank <= 10
""", extra=LINES_USERS)


# --- user history -----------------------------------------------------------------------

#: Fields whose change opens a new version of a profile.
PROFILE = ["login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender"]
HISTORY_COLUMNS = ["id", "version", *PROFILE, "valid_from", "valid_to"]
HISTORY_STORE = Ty.StructType(
    [Ty.StructField("id", Ty.StringType()), Ty.StructField("version", Ty.IntegerType()),
     *[Ty.StructField(c, Ty.StringType()) for c in PROFILE],
     Ty.StructField("valid_from", Ty.TimestampType()), Ty.StructField("valid_to", Ty.TimestampType()),
     Ty.StructField("seq", Ty.LongType()), Ty.StructField("pos", Ty.IntegerType()),
     Ty.StructField("bucket", Ty.StringType())])
HISTORY_BUCKETS = 64


def extend_user_history(entries: DataFrame, table: str) -> None:
    """Add the profile versions that ``entries`` open to the history at ``table``.

    A version keeps the (seq, pos) of the change that opened it.  Changes up to the one
    that opened a user's latest version are known already, so loading a range again
    changes nothing.  Only hash buckets of users in ``entries`` are rewritten, and
    closed versions are carried over as they are.
    """
    spark = entries.sparkSession
    bucket = F.pmod(F.xxhash64("id"), F.lit(HISTORY_BUCKETS)).cast("string")
    changes = T.stage(O.user_versions(entries).where(F.col("id").isNotNull()).select(
        "id", *PROFILE, F.timestamp_millis("executed_ms").alias("valid_from"), "seq", "pos", bucket.alias("bucket")),
        "profile-changes")
    stored = T.read_partitions(spark, table, HISTORY_STORE, "bucket", T.partition_values(changes, "bucket"))
    latest = stored.where(F.col("valid_to").isNull())
    known = latest.select("id", F.struct("seq", "pos").alias("known"))
    new = (changes.join(known, "id", "left")
           .where(F.col("known").isNull() | (F.struct("seq", "pos") > F.col("known"))).drop("known"))
    by_change = Window.partitionBy("id").orderBy("seq", "pos")
    profile = F.struct(*PROFILE)
    rows = (latest.drop("valid_to").unionByName(new, allowMissingColumns=True)
            .withColumn("opens", (F.row_number().over(by_change) == 1) | ~profile.eqNullSafe(F.lag(profile).over(by_change)))
            .withColumn("first_version", F.coalesce(F.first("version").over(by_change), F.lit(1)))
            .where("opens"))
    versions = (rows.withColumn("version", F.col("first_version") + F.row_number().over(by_change) - 1)
                .withColumn("valid_to", F.lead("valid_from").over(by_change)))
    merged = stored.where(F.col("valid_to").isNotNull()).unionByName(versions.drop("opens", "first_version"))
    T.replace_partitions(T.stage(merged, "user-history"), table, ["bucket"], HISTORY_STORE)


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user's profile with the time in which it was valid."""
    table = f"{work_dir(spark, 'user-history')}/versions"
    with T.scratch_scope(spark):
        extend_user_history(tables.change_entries(spark, base), table)
    return spark.read.schema(HISTORY_STORE).parquet(table).select(*HISTORY_COLUMNS)


USER_HISTORY_SQL = with_changes(f"""
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(PROFILE)},
       make_timestamp(executed_ms * 1000) AS valid_from, lead(make_timestamp(executed_ms * 1000)) OVER w AS valid_to
FROM (SELECT *, row_number() OVER v = 1 OR row({', '.join(PROFILE)}) IS DISTINCT FROM lag(row({', '.join(PROFILE)})) OVER v
             AS opens
      FROM (SELECT seq, pos, executed_ms, """ + ", ".join(
    f"list_extract(list_filter(r, lambda p: p.name = '{c}'), -1).value AS {c}" for c in ["id", *PROFILE]) + """
            FROM (SELECT seq, executed_ms, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
                  WHERE entry_type = 'ROWDATA' AND table_name = 'user_info'
                    AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
      WHERE id IS NOT NULL WINDOW v AS (PARTITION BY id ORDER BY seq, pos))
WHERE opens WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
""")
