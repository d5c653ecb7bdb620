"""Streaming sale detail: order lines joined to orders within a time bound.

One streaming query reads the change log once.  Order lines and new orders
meet in a stream-stream join bounded by one hour of commit time on either
side; both sides are watermarked, so join state older than the bound is
dropped.  The joined pairs travel in the same micro-batch as the user
changes and the line and order versions of that batch (a union of
streams), and ``foreachBatch`` stores each kind in a table of its own.

Every joined (line version, order version) pair is kept; reading the table
keeps a pair only while both are the latest versions of their ids, so a
later correction of an order or line replaces, or removes, its earlier
pairs.  Reading also looks up each buyer as of the larger of the line's and
the order's seq: a micro-batch reads no history, and a user change that
arrives after a later sale still counts.  Each micro-batch writes only its
own ``batch_id`` partitions, so a replay after a restart rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.pairs import pick_fields
from shopstream.functions.text import to_amount, to_int
from shopstream.operators import changes as C
from shopstream.operators import orders as O
from shopstream.operators.sessions import latest_before
from shopstream.schemas import ORDER_DETAIL_FIELDS, ORDER_FIELDS, struct_of
from shopstream.sinks import tables as T
from shopstream.streaming import runner

BOUND = "1 hour"
DETAIL = ["detail_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price", "line_seq", "line_pos"]
ORDER = ["user_id", "province_id", "total_amount", "create_date", "create_hour", "order_seq", "order_pos"]
TYPES = dict(detail_id="string", order_id="string", sku_id="string", sku_name="string", sku_num="int",
             order_price="decimal(18,2)", line_seq="long", line_pos="int", user_id="string",
             province_id="string", total_amount="decimal(18,2)", create_date="string",
             create_hour="string", order_seq="long", order_pos="int", id="string", user_level="string",
             gender="string", seq="long", pos="int")
ALL = DETAIL + ORDER + ["id", "user_level", "gender", "seq", "pos"]


def _rows(stream: DataFrame, table: str, kinds: tuple[str, ...], fields: list[str]) -> DataFrame:
    entries = stream.where((F.col("database") == C.SHOP) & (F.col("entry_type") == C.ROWDATA)
                           & F.col("after_rows").isNotNull() & (F.col("table_name") == table)
                           & F.col("event_type").isin(*kinds))
    flat = entries.select("seq", "executed_ms", F.posexplode("after_rows").alias("pos", "pairs"))
    return flat.select("seq", "pos", F.timestamp_millis("executed_ms").alias("etime"),
                       *pick_fields(F.col("pairs"), fields))


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"),
                     *[(F.col(c) if c in df.columns else F.lit(None)).cast(TYPES[c]).alias(c) for c in ALL])


def joined_and_versions(stream: DataFrame) -> DataFrame:
    """Tagged rows: ``sale`` pairs from the join, ``user`` versions, ``line``/``order`` versions."""
    lines = (_rows(stream, "order_detail", ("INSERT",), ORDER_DETAIL_FIELDS)
             .where(F.col("id").isNotNull())
             .select(F.col("id").alias("detail_id"), "order_id", "sku_id", "sku_name",
                     to_int(F.col("sku_num")).alias("sku_num"),
                     to_amount(F.col("order_price")).alias("order_price"),
                     F.col("seq").alias("line_seq"), F.col("pos").alias("line_pos"),
                     F.col("etime").alias("line_time")))
    orders = O.enrich_orders(O.decode_orders(_rows(stream, "order_info", ("INSERT",), ORDER_FIELDS)))
    orders = orders.select(F.col("id").alias("oid"), "user_id", "province_id", "total_amount",
                           "create_date", "create_hour", F.col("seq").alias("order_seq"),
                           F.col("pos").alias("order_pos"), F.col("etime").alias("order_time"))
    sale = lines.withWatermark("line_time", BOUND).join(
        orders.withWatermark("order_time", BOUND),
        F.expr(f"order_id = oid AND line_time BETWEEN order_time - INTERVAL {BOUND} "
               f"AND order_time + INTERVAL {BOUND}"))
    users = _rows(stream, "user_info", ("INSERT", "UPDATE"), ["id", "user_level", "gender"]).where(
        F.col("id").isNotNull())
    line_versions = lines.select(F.col("detail_id").alias("id"), F.col("line_seq").alias("seq"),
                                 F.col("line_pos").alias("pos"))
    order_versions = orders.select(F.col("oid").alias("id"), F.col("order_seq").alias("seq"),
                                   F.col("order_pos").alias("pos"))
    return (_tagged(sale, "sale").unionByName(_tagged(users, "user"))
            .unionByName(_tagged(line_versions, "line")).unionByName(_tagged(order_versions, "order")))


SALE_STORE = struct_of(
    "detail_id string, order_id string, sku_id string, sku_name string, sku_num int, "
    "order_price decimal(18,2), line_seq bigint, line_pos int, user_id string, province_id string, "
    "total_amount decimal(18,2), create_date string, create_hour string, order_seq bigint, "
    "order_pos int, batch_id bigint")
USER_STORE = struct_of(
    "id string, user_level string, gender string, seq bigint, pos int, batch_id bigint")
VERSION_STORE = struct_of("id string, seq bigint, pos int, batch_id bigint")
#: Changes of one user within so many log entries are scanned by one task.
SEQ_BUCKET = 10_000


def _put(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def sale_detail_job(stream: DataFrame, root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        with T.scratch_scope(batch.sparkSession):
            _sale_batch(T.stage(batch, "sale-batch"), batch_id, root)
    return joined_and_versions(stream).writeStream.foreachBatch(process)


def _sale_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    _put(batch.where(F.col("kind") == "user").select("id", "user_level", "gender", "seq", "pos"),
         f"{root}/user_versions", batch_id)
    _put(batch.where(F.col("kind") == "line").select("id", "seq", "pos"), f"{root}/line_versions", batch_id)
    _put(batch.where(F.col("kind") == "order").select("id", "seq", "pos"), f"{root}/order_versions", batch_id)
    _put(batch.where(F.col("kind") == "sale").select(*DETAIL, *ORDER), f"{root}/pairs", batch_id)


def read_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose line and order versions are both the latest of their ids, with the buyer as known then."""
    def newest(path: str, names: list[str]) -> DataFrame:
        v = T.read_or_empty(spark, path, VERSION_STORE)
        best = v.groupBy("id").agg(F.max(F.struct("seq", "pos")).alias("b"))
        return best.select(F.col("id").alias(names[0]), F.col("b.seq").alias(names[1]),
                           F.col("b.pos").alias(names[2]))
    # An entry delivered twice yields the same pair twice.
    pairs = (T.read_or_empty(spark, f"{root}/pairs", SALE_STORE)
             .dropDuplicates(["detail_id", "line_seq", "line_pos", "order_seq", "order_pos"]))
    kept = (pairs.join(newest(f"{root}/line_versions", ["detail_id", "line_seq", "line_pos"]),
                       on=["detail_id", "line_seq", "line_pos"], how="left_semi")
            .join(newest(f"{root}/order_versions", ["order_id", "order_seq", "order_pos"]),
                  on=["order_id", "order_seq", "order_pos"], how="left_semi"))
    users = T.read_or_empty(spark, f"{root}/user_versions", USER_STORE)
    states = users.select(F.col("id").alias("uid"), F.col("seq").alias("ts"),
                          F.struct("seq", "pos", "user_level", "gender").alias("state"))
    moments = kept.where(F.col("user_id").isNotNull()).select(
        F.col("detail_id").alias("id"), F.col("user_id").alias("uid"), (F.greatest("line_seq", "order_seq") - 1).alias("ts"))
    buyers = latest_before(moments, states, SEQ_BUCKET).select(
        F.col("id").alias("detail_id"), F.col("state.user_level").alias("user_level"), F.col("state.gender").alias("user_gender"))
    return kept.join(buyers, "detail_id", "left").select(*O.SALE_DETAIL_COLUMNS)


def run_sale_detail(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    runner.run_until_done(sale_detail_job(stream, root), f"{root}/checkpoint")
    return read_sale_detail(spark, root)


def _latest_sql(table: str, kinds: str, fields: list[str]) -> str:
    cols = ", ".join(f"list_extract(list_filter(r, lambda p: p.name = '{c}'), -1).value AS {c}" for c in fields)
    return f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM (
      SELECT seq, pos, executed_ms, {cols}
      FROM (SELECT seq, executed_ms, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r
            FROM entries WHERE entry_type = 'ROWDATA' AND table_name = '{table}'
              AND event_type IN ({kinds}) AND after_rows IS NOT NULL))
    WHERE id IS NOT NULL {{extra}})
  WHERE rn = 1)"""


SALE_DETAIL_STREAM_SQL = f"""
WITH entries AS (SELECT DISTINCT ON (seq) * FROM change_entries WHERE database = 'shop'),
lines AS {_latest_sql('order_detail', "'INSERT'", ['id', 'order_id', 'sku_id', 'sku_name', 'order_price', 'sku_num']).replace('{extra}', '')},
ords AS {_latest_sql('order_info', "'INSERT'", ['id', 'user_id', 'province_id', 'total_amount', 'create_time']).replace('{extra}', 'AND create_time IS NOT NULL')},
uv AS (
  SELECT seq, pos, id, user_level, gender FROM (
    SELECT seq, pos, list_extract(list_filter(r, lambda p: p.name = 'id'), -1).value AS id,
           list_extract(list_filter(r, lambda p: p.name = 'user_level'), -1).value AS user_level,
           list_extract(list_filter(r, lambda p: p.name = 'gender'), -1).value AS gender
    FROM (SELECT seq, generate_subscripts(after_rows, 1) AS pos, unnest(after_rows) AS r FROM entries
          WHERE entry_type = 'ROWDATA' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
            AND after_rows IS NOT NULL))
  WHERE id IS NOT NULL
),
pairs AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.sku_name,
         CASE WHEN regexp_full_match(l.sku_num, '[+-]?[0-9]+') THEN TRY_CAST(l.sku_num AS INTEGER) END AS sku_num,
         CASE WHEN regexp_full_match(l.order_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(round(CAST(l.order_price AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS order_price,
         o.user_id, o.province_id,
         CASE WHEN regexp_full_match(o.total_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(round(CAST(o.total_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS total_amount,
         split_part(o.create_time, ' ', 1) AS create_date,
         CASE WHEN strpos(o.create_time, ' ') > 0
              THEN split_part(substr(o.create_time, strpos(o.create_time, ' ') + 1), ':', 1) END AS create_hour,
         greatest(l.seq, o.seq) AS as_of
  FROM lines l JOIN ords o ON o.id = l.order_id AND abs(l.executed_ms - o.executed_ms) <= 3600000
)
SELECT p.detail_id, p.order_id, p.sku_id, p.sku_name, p.sku_num, p.order_price, p.user_id,
       u.user_level, u.gender AS user_gender, p.province_id, p.total_amount, p.create_date, p.create_hour
FROM pairs p LEFT JOIN (
  SELECT * FROM (SELECT p2.detail_id, uv.user_level, uv.gender,
                        row_number() OVER (PARTITION BY p2.detail_id ORDER BY uv.seq DESC, uv.pos DESC) AS rn
                 FROM pairs p2 JOIN uv ON uv.id = p2.user_id AND uv.seq < p2.as_of) WHERE rn = 1
) u USING (detail_id)
"""
