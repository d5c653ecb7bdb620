"""Order job and order reports from the shop database's change log.

The order job keeps new-order inserts of database ``shop``: one row per
order id (the highest (seq, position) wins), amount as a decimal, phone
masked, creation day and hour split from the creation text.  The phone is
masked before anything is written or shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import mask_phone
from shopstream.operators import changes as C
from shopstream.operators import orders as O
from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.plans.sql import with_both, with_changes
from shopstream.schemas import (CHANGE_ENTRIES, ORDER_FIELDS, ORDER_TABLE, ORDER_TABLE_COLUMNS,
                                USER_FIELDS, USER_TABLE)
from shopstream.session import work_dir
from shopstream.sinks import tables as T
from shopstream.sinks.logs import publish
from shopstream.sources import tables

from pyspark.sql import types as Ty

#: The stored order table carries the version that wrote each row.  Its folders are
#: named by a copy of the creation date that is never empty, whatever the date text.
ORDER_STORE = Ty.StructType(ORDER_TABLE.fields + [Ty.StructField("last_seq", Ty.LongType()),
                                                   Ty.StructField("last_pos", Ty.IntegerType()),
                                                   Ty.StructField("day_folder", Ty.StringType())])
ORDER_REJECTS = Ty.StructType([Ty.StructField("seq", Ty.LongType()), Ty.StructField("pos", Ty.IntegerType()),
                               Ty.StructField("id", Ty.StringType()), Ty.StructField("reason", Ty.StringType())])
USER_STORE = Ty.StructType(USER_TABLE.fields + [Ty.StructField("last_pos", Ty.IntegerType())])


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return tables.change_entries(spark, base)


# --- change-log steps ---------------------------------------------------------------

def read_changes(spark: SparkSession, base: str, database: str = C.SHOP) -> DataFrame:
    """All change-log entries of one database."""
    return C.read_changes(_entries(spark, base), database)


READ_CHANGES_SQL = """
SELECT DISTINCT ON (seq) seq, table_name, entry_type, event_type, executed_ms, after_rows
FROM change_entries WHERE database = 'shop'
"""


def filter_row_changes(spark: SparkSession, base: str) -> DataFrame:
    """Row-data entries with decodable rows."""
    return C.filter_row_changes(_entries(spark, base)).select("seq", "table_name", "event_type", "after_rows")


FILTER_ROW_CHANGES_SQL = """
SELECT DISTINCT ON (seq) seq, table_name, event_type, after_rows FROM change_entries
WHERE database = 'shop' AND entry_type = 'ROWDATA' AND after_rows IS NOT NULL
"""


def filter_new_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order-creation entries only."""
    return C.filter_new_orders(_entries(spark, base)).select("seq", "executed_ms", "after_rows")


FILTER_NEW_ORDERS_SQL = """
SELECT DISTINCT ON (seq) seq, executed_ms, after_rows FROM change_entries
WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
  AND event_type = 'INSERT' AND after_rows IS NOT NULL
"""


def flatten_changes(spark: SparkSession, base: str) -> DataFrame:
    """One record per changed row of each row-data entry."""
    return (C.flatten_changes(C.filter_row_changes(_entries(spark, base)))
            .select("seq", "table_name", "event_type", "pos", "pairs"))


FLATTEN_CHANGES_SQL = """
SELECT seq, table_name, event_type, CAST(generate_subscripts(after_rows, 1) - 1 AS INTEGER) AS pos,
       unnest(after_rows) AS pairs
FROM (SELECT DISTINCT ON (seq) * FROM change_entries
      WHERE database = 'shop' AND entry_type = 'ROWDATA' AND after_rows IS NOT NULL)
"""


def after_image_json(spark: SparkSession, base: str) -> DataFrame:
    """Each changed row's pairs as one JSON object of text values."""
    return C.after_image_json(C.flatten_changes(C.filter_row_changes(_entries(spark, base))))


def publish_changes(entries: DataFrame, topics: str) -> DataFrame:
    """Publish order inserts and user changes as JSON messages to their topics in ``topics``; returns what was sent."""
    routed = T.stage(C.route_changes(entries).select("seq", "pos", "topic", "json"), "routed-changes")
    publish(routed.withColumnRenamed("json", "value"), topics)
    return routed


def route_changes(spark: SparkSession, base: str) -> DataFrame:
    """Order inserts and user changes with the topic that each was published to."""
    return publish_changes(_entries(spark, base), work_dir(spark, "change-topics"))


def decode_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed new-order records (phone not masked here)."""
    rows = O.decode_orders(O.order_inserts(_entries(spark, base)))
    return rows.select("seq", F.col("pos").cast("int"), *ORDER_FIELDS)


DECODE_ORDERS_SQL = with_changes("""
SELECT seq, CAST(pos AS INTEGER) AS pos, id, province_id, consignee, order_comment, consignee_tel,
       order_status, payment_way, user_id, img_url,
       CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(round(CAST(total_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body
FROM order_elems WHERE id IS NOT NULL AND create_time IS NOT NULL
""")


def add_order_time(spark: SparkSession, base: str) -> DataFrame:
    """Creation day and hour split from each order element's creation text."""
    rows = O.order_inserts(_entries(spark, base))
    from shopstream.functions.time import add_order_time as split_time
    return split_time(rows).select("seq", F.col("pos").cast("int"), "create_time", "create_date", "create_hour")


ADD_ORDER_TIME_SQL = with_changes("""
SELECT seq, CAST(pos AS INTEGER) AS pos, create_time, split_part(create_time, ' ', 1) AS create_date,
       CASE WHEN strpos(create_time, ' ') > 0
            THEN split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) END AS create_hour
FROM order_elems
""")


def mask_phones(spark: SparkSession, base: str) -> DataFrame:
    """Masked consignee phone of every order element."""
    rows = O.order_inserts(_entries(spark, base))
    return rows.select("seq", F.col("pos").cast("int"), mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


MASK_PHONES_SQL = with_changes("""
SELECT seq, CAST(pos AS INTEGER) AS pos,
       CASE WHEN consignee_tel IS NULL THEN NULL ELSE '*******' || substr(consignee_tel, 8) END AS consignee_tel
FROM order_elems
""")


# --- the order job --------------------------------------------------------------------

def run_order_etl(spark: SparkSession, feed: str, table: str, rejects: str | None = None,
                  database: str = C.SHOP) -> DataFrame:
    """Order job entry point: change log at ``feed`` into the order table at ``table``.

    Reads only ``database``; upserts by id (the higher (seq, pos) wins, so a
    rerun changes nothing), partitioned by creation day; orders without id
    or creation time go to ``rejects``.  Returns the upserted rows.
    """
    entries = tables.read_feed(spark, feed, CHANGE_ENTRIES)
    return upsert_order_rows(spark, entries, table, rejects, database)


def upsert_order_rows(spark: SparkSession, entries: DataFrame, table: str, rejects: str | None = None,
                      database: str = C.SHOP) -> DataFrame:
    shop = entries.where(F.col("database") == F.lit(database))
    rows = O.order_table(shop, keep_version=True)
    rows = rows.withColumn("day_folder", F.concat(F.lit("day-"), "create_date"))
    merged = T.upsert_partitioned(rows, table, ["id"], "day_folder", ORDER_STORE,
                                  version=["last_seq", "last_pos"], filters=f"{table}-ids")
    if rejects:
        add_order_rejects(O.order_rejects(O.order_inserts(shop)), rejects)
    return merged


def add_order_rejects(rejects: DataFrame, table: str) -> None:
    """Append the rejects that are not in the table yet, told apart by (seq, pos).

    Of the table only the seq range of the new rejects is read.
    """
    new = T.stage(rejects, "order-rejects")
    first, last = new.agg(F.min("seq"), F.max("seq")).first()
    known = T.read_or_empty(rejects.sparkSession, table, ORDER_REJECTS).where(F.col("seq").between(first, last))
    T.append_table(new.join(known, ["seq", "pos"], "left_anti"), table, [], ORDER_REJECTS)


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    return T.read_or_empty(spark, table, ORDER_STORE).select(*ORDER_TABLE_COLUMNS)


def order_etl(spark: SparkSession, base: str) -> DataFrame:
    """The order table after one run of the order job over the whole change log."""
    root = work_dir(spark, "order-etl")
    with T.scratch_scope(spark):
        run_order_etl(spark, tables.table_path(base, "change_entries"), f"{root}/orders", f"{root}/rejects")
    return read_orders(spark, f"{root}/orders")


ORDER_ETL_SQL = with_changes("SELECT * FROM orders")



def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The reject table of the order job: every new order that it could not store, with the reason."""
    root = work_dir(spark, "order-rejects")
    with T.scratch_scope(spark):
        run_order_etl(spark, tables.table_path(base, "change_entries"), f"{root}/orders", f"{root}/rejects")
    return spark.read.schema(ORDER_REJECTS).parquet(f"{root}/rejects")


ORDER_REJECTS_SQL = with_changes("""
SELECT seq, CAST(pos AS INTEGER) AS pos, id,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'missing_create_time' END AS reason
FROM order_elems WHERE id IS NULL OR create_time IS NULL
""")

#: Number of seq ranges the change log is split into for the batched upsert.
UPSERT_BATCHES = 4


def upsert_orders(spark: SparkSession, base: str, batches: int = UPSERT_BATCHES) -> DataFrame:
    """Write the order rows in consecutive seq ranges, each an upsert by id.

    The ranges are cut at seq quantiles, so each batch holds a similar share
    of the log.
    """
    entries = _entries(spark, base)
    cuts = entries.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None] + sorted(set(int(c) for c in cuts)) + [None]
    table = f"{work_dir(spark, 'upsert-orders')}/orders"
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = entries
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        with T.scratch_scope(spark):
            upsert_order_rows(spark, part, table)
    return read_orders(spark, table)


UPSERT_ORDERS_SQL = ORDER_ETL_SQL


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return O.order_table(_entries(spark, base))


# --- reports --------------------------------------------------------------------------

def order_revenue_by_day_hour(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per creation day and hour."""
    return (_orders(spark, base).groupBy("create_date", "create_hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.count(F.when(F.col("total_amount").isNull(), True)).alias("orders_without_amount")))


ORDER_REVENUE_BY_DAY_HOUR_SQL = with_changes("""
SELECT create_date, create_hour, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue,
       count(*) FILTER (WHERE total_amount IS NULL) AS orders_without_amount
FROM orders GROUP BY ALL
""")


def revenue_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per province, unmatched orders in one extra row."""
    prov = tables.provinces(spark, base)
    keyed = prov.select("province_id", "name", "region",
                        F.col("province_id").cast("string").alias("pid_text"))
    orders = _orders(spark, base).select(F.col("province_id").alias("pid_text"), "total_amount")
    per = orders.groupBy("pid_text").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("total_amount").alias("revenue"))
    joined = per.join(keyed, on="pid_text", how="full_outer")
    out = (joined.groupBy("province_id", "name", "region")
           .agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    return out.select("province_id", "name", "region", F.col("orders").cast("long"),
                      F.col("revenue").cast("decimal(28,2)"))


REVENUE_BY_PROVINCE_SQL = with_changes("""
SELECT p.province_id, p.name, p.region, count(o.id) AS orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM provinces p LEFT JOIN orders o ON o.province_id = CAST(p.province_id AS VARCHAR)
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, NULL, count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2))
FROM orders o WHERE NOT EXISTS (SELECT 1 FROM provinces p WHERE o.province_id = CAST(p.province_id AS VARCHAR))
HAVING count(*) > 0
""")


def new_buyers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Users placing their first order on each day."""
    firsts = (_orders(spark, base).where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
              .groupBy("user_id").agg(F.min("create_date").alias("create_date")))
    return firsts.groupBy("create_date").agg(F.count(F.lit(1)).alias("new_buyers"))


NEW_BUYERS_DAILY_SQL = with_changes("""
SELECT create_date, count(*) AS new_buyers FROM (
  SELECT user_id, min(create_date) AS create_date FROM orders
  WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY user_id)
GROUP BY ALL
""")


def order_status_current(spark: SparkSession, base: str) -> DataFrame:
    """Current status of each order from its insert and later updates."""
    return O.order_status_current(_entries(spark, base))


ORDER_STATUS_CURRENT_SQL = with_changes("""
SELECT id, order_status, operate_time, tracking_no, seq AS last_seq, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM (SELECT seq, pos,
               list_extract(list_filter(r, lambda p: p.name = 'id'), -1).value AS id,
               list_extract(list_filter(r, lambda p: p.name = 'order_status'), -1).value AS order_status,
               list_extract(list_filter(r, lambda p: p.name = 'operate_time'), -1).value AS operate_time,
               list_extract(list_filter(r, lambda p: p.name = 'tracking_no'), -1).value AS tracking_no
        FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
              WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'
                AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
  WHERE id IS NOT NULL)
WHERE rn = 1
""")


def order_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Change-log entries and changed rows per UTC hour, table and kind of change."""
    from shopstream.functions.time import hour_start
    rows = (_entries(spark, base).where((F.col("database") == C.SHOP) & (F.col("entry_type") == C.ROWDATA))
            .select("seq", "executed_ms", "table_name", "event_type",
                    F.when(F.col("after_rows").isNull(), 0).otherwise(F.size("after_rows")).cast("long").alias("rows"))
            .dropDuplicates(["seq"]))
    return (rows.groupBy(hour_start(F.col("executed_ms")).alias("hour"), "table_name", "event_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("rows").alias("changed_rows")))


ORDER_CHANGE_AUDIT_SQL = with_changes("""
SELECT make_timestamp(CAST((executed_ms - executed_ms % 3600000) * 1000 AS BIGINT)) AS hour,
       table_name, event_type, count(*) AS entries,
       CAST(sum(coalesce(len(after_rows), 0)) AS BIGINT) AS changed_rows
FROM entries WHERE entry_type = 'ROWDATA' GROUP BY ALL
""")


def order_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Order elements per data-quality problem."""
    return O.order_quality(O.order_inserts(_entries(spark, base)))


ORDER_QUALITY_REPORT_SQL = with_changes("""
SELECT reason, count(*) AS elements FROM (
  SELECT 'missing_id' AS reason FROM order_elems WHERE id IS NULL
  UNION ALL SELECT 'missing_create_time' FROM order_elems WHERE create_time IS NULL
  UNION ALL SELECT 'bad_amount' FROM order_elems
    WHERE total_amount IS NOT NULL AND NOT regexp_full_match(total_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  UNION ALL SELECT 'short_phone' FROM order_elems WHERE consignee_tel IS NOT NULL AND length(consignee_tel) < 8
  UNION ALL SELECT 'no_time_part' FROM order_elems WHERE create_time IS NOT NULL AND strpos(create_time, ' ') = 0)
GROUP BY ALL
""")


def approx_order_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order amounts per creation day.

    ``percentile_approx`` keeps a bounded summary per group and day; its
    rank error is at most ``n / accuracy``.
    """
    qs = [0.25, 0.5, 0.75, 0.99]
    rows = _orders(spark, base).where(F.col("total_amount").isNotNull())
    agg = rows.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", qs, accuracy).alias("q"))
    return agg.select("create_date", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                                             for i, name in enumerate(["p25", "p50", "p75", "p99"])])


#: Hash buckets of the user table: an upsert rewrites only the buckets it touches.
USER_BUCKETS = 64
USER_STORE_BUCKETED = Ty.StructType(USER_STORE.fields + [Ty.StructField("bucket", Ty.StringType())])


def upsert_users(rows: DataFrame, table: str, buckets: int = USER_BUCKETS) -> DataFrame:
    """Upsert user rows by id into a table partitioned by a hash bucket of the id.

    The bucket is a function of the id, so a user never changes partition
    and only the touched buckets are read and rewritten; the higher
    (seq, pos) version wins.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("string")
    return T.upsert_partitioned(rows.withColumn("bucket", bucket), table, ["id", "bucket"], "bucket",
                                USER_STORE_BUCKETED, version=["last_seq", "last_pos"])


def user_table_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """The current user table, maintained by upserting user changes by id."""
    table = f"{work_dir(spark, 'users')}/users"
    versions = O.user_versions(_entries(spark, base))
    latest = C.latest_by(versions, "id", USER_FIELDS)
    with T.scratch_scope(spark):
        upsert_users(latest, table)
    return spark.read.schema(USER_STORE_BUCKETED).parquet(table).select(*USER_FIELDS, "last_seq")


USER_TABLE_FROM_CHANGES_SQL = with_changes("""
SELECT id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender, create_time,
       operate_time, seq AS last_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM (
    SELECT seq, pos, """ + ", ".join(
    f"list_extract(list_filter(r, lambda p: p.name = '{c}'), -1).value AS {c}" for c in USER_FIELDS) + """
    FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
          WHERE entry_type = 'ROWDATA' AND table_name = 'user_info'
            AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
  WHERE id IS NOT NULL)
WHERE rn = 1
""")


def _sale_detail(spark: SparkSession, base: str) -> DataFrame:
    entries = _entries(spark, base)
    return O.sale_detail(O.order_lines(entries), O.order_table(entries), O.user_table(entries))


def sale_detail(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their orders and current buyers, written by creation day."""
    return write_sale_detail(_sale_detail(spark, base), f"{work_dir(spark, 'sale-detail')}/sale_detail")


def write_sale_detail(rows: DataFrame, path: str) -> DataFrame:
    """Write sale-detail rows in folders by ``create_date`` and read them back."""
    rows.write.partitionBy("create_date").parquet(path)
    schema = ("detail_id string, order_id string, sku_id string, sku_name string, sku_num int, "
              "order_price decimal(18,2), user_id string, user_level string, user_gender string, "
              "province_id string, total_amount decimal(18,2), create_hour string, create_date string")
    # Every order has a creation date, but an empty one has no folder name of its own.
    return (rows.sparkSession.read.schema(schema).parquet(path)
            .withColumn("create_date", F.coalesce("create_date", F.lit(""))).select(*O.SALE_DETAIL_COLUMNS))


#: Order lines, current users and their join, for the SQL of sale reports.
LINES_USERS = """
lines AS (
  SELECT id AS detail_id, order_id, sku_id, sku_name,
         CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
         CASE WHEN regexp_full_match(order_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(round(CAST(order_price AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS order_price
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM (
          SELECT seq, pos, """ + ", ".join(
    f"list_extract(list_filter(r, lambda p: p.name = '{c}'), -1).value AS {c}"
    for c in ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num"]) + """
          FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
                WHERE entry_type = 'ROWDATA' AND table_name = 'order_detail' AND event_type = 'INSERT'
                  AND after_rows IS NOT NULL))
        WHERE id IS NOT NULL)
  WHERE rn = 1
),
users AS (
  SELECT id, user_level, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM (
      SELECT seq, pos, """ + ", ".join(
    f"list_extract(list_filter(r, lambda p: p.name = '{c}'), -1).value AS {c}" for c in ["id", "user_level", "gender"]) + """
      FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
            WHERE entry_type = 'ROWDATA' AND table_name = 'user_info'
              AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
    WHERE id IS NOT NULL)
  WHERE rn = 1
),
sale AS (
  SELECT l.detail_id, l.order_id, l.sku_id, l.sku_name, l.sku_num, l.order_price, o.user_id,
         u.user_level, u.gender AS user_gender, o.province_id, o.total_amount, o.create_date, o.create_hour
  FROM lines l JOIN orders o ON o.id = l.order_id LEFT JOIN users u ON u.id = o.user_id
)"""

SALE_DETAIL_SQL = with_changes("SELECT * FROM sale", extra=LINES_USERS)


def sku_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Units and sales value per product and creation day."""
    rows = _sale_detail(spark, base)
    value = F.when(F.col("sku_num").isNotNull() & F.col("order_price").isNotNull(),
                   F.col("order_price") * F.col("sku_num"))
    return (rows.groupBy("create_date", "sku_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("sku_num").cast("long")), F.lit(0)).alias("units"),
                 F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("sales"),
                 F.count_distinct("order_id").alias("orders")))


SKU_SALES_DAILY_SQL = with_changes("""
SELECT create_date, sku_id, count(*) AS lines, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(order_price * sku_num), 0) AS DECIMAL(38, 2)) AS sales,
       count(DISTINCT order_id) AS orders
FROM sale GROUP BY ALL
""", extra=LINES_USERS)


def buyer_app_activity(spark: SparkSession, base: str) -> DataFrame:
    """Whether each order's buyer started the app on the order's creation day."""
    orders = _orders(spark, base).where(F.col("user_id").isNotNull()).select("id", "user_id", "create_date")
    startups = L.decode_startups(tables.log_payloads(spark, base))
    active = (startups.where(F.col("uid").isNotNull())
              .groupBy(F.col("uid").alias("user_id"), F.col("logDate").alias("create_date"))
              .agg(F.count_distinct("mid").alias("devices_that_day")))
    out = orders.join(active, on=["user_id", "create_date"], how="left")
    devices = F.coalesce("devices_that_day", F.lit(0)).cast("long")
    return out.select("id", "user_id", "create_date", (devices > 0).alias("active_same_day"),
                      devices.alias("devices_that_day"))


BUYER_APP_ACTIVITY_SQL = with_both("""
SELECT o.id, o.user_id, o.create_date, count(DISTINCT s.mid) > 0 AS active_same_day,
       count(DISTINCT s.mid) AS devices_that_day
FROM orders o LEFT JOIN startups s ON s.uid = o.user_id AND s.logDate = o.create_date
WHERE o.user_id IS NOT NULL GROUP BY ALL
""")


def province_activity_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per day and province: active devices beside orders and revenue, zeros included."""
    prov = tables.provinces(spark, base).select("province_id", "name")
    firsts = A.first_per_device_day(L.decode_startups(tables.log_payloads(spark, base)))
    devices = (firsts.join(prov, firsts["area"] == prov["name"])
               .groupBy(F.col("logDate").alias("day"), "province_id")
               .agg(F.count(F.lit(1)).alias("active_devices")))
    orders = _orders(spark, base)
    pid = prov.select("province_id", F.col("province_id").cast("string").alias("pid_text"))
    ords = (orders.join(pid, orders["province_id"] == pid["pid_text"])
            .groupBy(F.col("create_date").alias("day"), pid["province_id"])
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    days = devices.select("day").union(ords.select("day")).distinct()
    # The province list is a fixed reference table of a few dozen rows; each
    # day is paired with every province id by exploding that list.
    ids = sorted(r[0] for r in prov.select("province_id").distinct().collect())
    grid = days.select("day", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("province_id"))
    out = grid.join(devices, ["day", "province_id"], "left").join(ords, ["day", "province_id"], "left")
    return out.select("day", "province_id",
                      F.coalesce("active_devices", F.lit(0)).cast("long").alias("active_devices"),
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


PROVINCE_ACTIVITY_ORDERS_SQL = with_both("""
SELECT d.day, p.province_id,
       (SELECT count(*) FROM first_startups f WHERE f.area = p.name AND f.logDate = d.day) AS active_devices,
       (SELECT count(*) FROM orders o WHERE o.province_id = CAST(p.province_id AS VARCHAR) AND o.create_date = d.day) AS orders,
       CAST(coalesce((SELECT sum(total_amount) FROM orders o WHERE o.province_id = CAST(p.province_id AS VARCHAR)
                      AND o.create_date = d.day), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT f.logDate AS day FROM first_startups f JOIN provinces p ON f.area = p.name
      UNION SELECT o.create_date FROM orders o JOIN provinces p ON o.province_id = CAST(p.province_id AS VARCHAR)) d,
     provinces p
""")


#: Order status codes of the shop database.
STATUS_NAMES = {"1001": "created", "1002": "paid", "1003": "cancelled", "1004": "shipped"}


def order_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day, orders by their current status, with revenue of paid or shipped ones.

    Orders are the order table's rows; the current status comes from the
    latest insert or update of each order in the change log (an order never
    updated keeps its inserted status).  Statuses outside the four known
    codes count as ``other``.
    """
    entries = _entries(spark, base)
    orders = O.order_table(entries).select("id", "create_date", "total_amount")
    status = O.order_status_current(entries).select("id", "order_status")
    rows = orders.join(status, on="id", how="left")
    counts = [F.count(F.when(F.col("order_status") == code, True)).alias(name) for code, name in STATUS_NAMES.items()]
    known = F.col("order_status").isin(*STATUS_NAMES)
    settled = F.col("order_status").isin("1002", "1004")
    return (rows.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), *counts,
                 F.count(F.when(~known | F.col("order_status").isNull(), True)).alias("other"),
                 F.coalesce(F.sum(F.when(settled, F.col("total_amount"))), F.lit(0))
                 .cast("decimal(28,2)").alias("settled_revenue")))


ORDER_FUNNEL_DAILY_SQL = with_changes("""
SELECT o.create_date, count(*) AS orders,
       count(*) FILTER (WHERE s.order_status = '1001') AS created,
       count(*) FILTER (WHERE s.order_status = '1002') AS paid,
       count(*) FILTER (WHERE s.order_status = '1003') AS cancelled,
       count(*) FILTER (WHERE s.order_status = '1004') AS shipped,
       count(*) FILTER (WHERE s.order_status IS NULL OR s.order_status NOT IN ('1001', '1002', '1003', '1004')) AS other,
       CAST(coalesce(sum(o.total_amount) FILTER (WHERE s.order_status IN ('1002', '1004')), 0) AS DECIMAL(28, 2))
         AS settled_revenue
FROM orders o LEFT JOIN (
  SELECT id, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM (
      SELECT seq, pos, list_extract(list_filter(r, lambda p: p.name = 'id'), -1).value AS id,
             list_extract(list_filter(r, lambda p: p.name = 'order_status'), -1).value AS order_status
      FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
            WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'
              AND event_type IN ('INSERT', 'UPDATE') AND after_rows IS NOT NULL))
    WHERE id IS NOT NULL)
  WHERE rn = 1) s ON s.id = o.id
GROUP BY o.create_date
""")


def coupon_to_order_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per day, accounts that claimed a coupon in the app and how many of them ordered that day.

    Claims are decoded events with action exactly ``coupon`` and a non-NULL
    account, on the UTC day of receipt; orders are the order table's rows
    with a buyer, on their creation day (text).  Both sides are reduced to
    distinct (account, day) pairs before they meet, so a busy account or
    buyer adds one row per day.
    """
    events = L.decode_events(tables.log_payloads(spark, base))
    claimers = (events.where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
                .select(F.col("uid").alias("user_id"), F.col("logDate").alias("day")).distinct())
    buyers = (_orders(spark, base).where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
              .select("user_id", F.col("create_date").alias("day")).distinct()
              .withColumn("ordered", F.lit(True)))
    joined = claimers.join(buyers, on=["user_id", "day"], how="left")
    per_day = joined.groupBy("day").agg(F.count(F.lit(1)).alias("claiming_accounts"),
                                        F.count("ordered").alias("ordering_accounts"))
    return per_day.select(F.col("day").alias("logDate"), "claiming_accounts", "ordering_accounts",
                          (F.col("ordering_accounts") / F.col("claiming_accounts")).alias("rate"))


COUPON_TO_ORDER_CONVERSION_SQL = with_both("""
SELECT c.day AS logDate, count(*) AS claiming_accounts, count(b.user_id) AS ordering_accounts,
       count(b.user_id) / count(*) AS rate
FROM (SELECT DISTINCT uid AS user_id, logDate AS day FROM events WHERE evid = 'coupon' AND uid IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT user_id, create_date AS day FROM orders
           WHERE user_id IS NOT NULL AND create_date IS NOT NULL) b
  ON b.user_id = c.user_id AND b.day = c.day
GROUP BY c.day
""")
