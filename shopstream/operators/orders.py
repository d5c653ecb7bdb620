"""Order, user and sale-detail tables built from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import is_amount_text, mask_phone, to_amount, to_int
from shopstream.functions.time import order_date, order_hour
from shopstream.operators.changes import changed_rows, latest_by
from shopstream.schemas import ORDER_DETAIL_FIELDS, ORDER_FIELDS, ORDER_TABLE_COLUMNS, USER_FIELDS


def order_inserts(entries: DataFrame) -> DataFrame:
    """Every element of an order INSERT, with the 18 order fields as text."""
    return changed_rows(entries, "order_info", ("INSERT",), ORDER_FIELDS)


def decode_orders(inserts: DataFrame) -> DataFrame:
    """Typed orders: elements with id and create_time, amount as a decimal."""
    return (inserts.where(F.col("id").isNotNull() & F.col("create_time").isNotNull())
            .withColumn("total_amount", to_amount(F.col("total_amount"))))


def order_rejects(inserts: DataFrame) -> DataFrame:
    """Order elements that cannot be keyed, with the reason (phone never included)."""
    reason = (F.when(F.col("id").isNull(), F.lit("missing_id"))
              .when(F.col("create_time").isNull(), F.lit("missing_create_time")))
    return (inserts.select("seq", "pos", "id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Mask the phone and add create_date and create_hour from the creation text."""
    t = F.col("create_time")
    return (orders.withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))
            .withColumn("create_date", order_date(t))
            .withColumn("create_hour", order_hour(t)))


def order_versions(entries: DataFrame) -> DataFrame:
    """Masked, typed order rows with their (seq, pos) version, before keying by id."""
    return enrich_orders(decode_orders(order_inserts(entries)))


def order_table(entries: DataFrame, keep_version: bool = False) -> DataFrame:
    """The order table: one row per id, the highest (seq, pos) insert wins."""
    latest = latest_by(order_versions(entries), "id", ORDER_TABLE_COLUMNS)
    cols = ORDER_TABLE_COLUMNS + (["last_seq", "last_pos"] if keep_version else [])
    return latest.select(*cols)


def order_quality(inserts: DataFrame) -> DataFrame:
    """Count order elements per data-quality problem; each problem counted on its own."""
    checks = [
        ("missing_id", F.col("id").isNull()),
        ("missing_create_time", F.col("create_time").isNull()),
        ("bad_amount", F.col("total_amount").isNotNull() & ~is_amount_text(F.col("total_amount"))),
        ("short_phone", F.col("consignee_tel").isNotNull() & (F.length("consignee_tel") < 8)),
        ("no_time_part", F.col("create_time").isNotNull() & (F.instr("create_time", " ") == 0)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (inserts.select(F.explode(F.array_compact(flags)).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("elements")))


def order_status_current(entries: DataFrame) -> DataFrame:
    """Current status of each order from its insert and all later updates."""
    rows = changed_rows(entries, "order_info", ("INSERT", "UPDATE"),
                        ["id", "order_status", "operate_time", "tracking_no"])
    latest = latest_by(rows, "id", ["id", "order_status", "operate_time", "tracking_no"],
                       count_versions=True)
    return latest.select("id", "order_status", "operate_time", "tracking_no", "last_seq", "versions")


def user_versions(entries: DataFrame) -> DataFrame:
    return changed_rows(entries, "user_info", ("INSERT", "UPDATE"), USER_FIELDS)


def user_table(entries: DataFrame) -> DataFrame:
    """Current user table: one row per id, the highest (seq, pos) insert or update."""
    return latest_by(user_versions(entries), "id", USER_FIELDS).select(*USER_FIELDS, "last_seq")


def order_lines(entries: DataFrame) -> DataFrame:
    """Current order lines: one per line id, the highest (seq, pos) insert."""
    rows = changed_rows(entries, "order_detail", ("INSERT",), ORDER_DETAIL_FIELDS)
    return latest_by(rows, "id", ORDER_DETAIL_FIELDS).select(*ORDER_DETAIL_FIELDS, "last_seq")


SALE_DETAIL_COLUMNS = ["detail_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price",
                       "user_id", "user_level", "user_gender", "province_id", "total_amount",
                       "create_date", "create_hour"]


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order lines joined to their orders, then to the buyer's current profile.

    Lines without an order are dropped (inner join); buyers are optional
    (left join).  Both are equi-joins planned by Catalyst; adaptive execution
    broadcasts a side only when its runtime size is small.
    """
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id", "total_amount",
                      "create_date", "create_hour")
    u = users.select(F.col("id").alias("user_id"), "user_level", F.col("gender").alias("user_gender"))
    line = lines.select(F.col("id").alias("detail_id"), "order_id", "sku_id", "sku_name",
                        to_int(F.col("sku_num")).alias("sku_num"),
                        to_amount(F.col("order_price")).alias("order_price"))
    return (line.join(o, on="order_id").join(u, on="user_id", how="left")
            .select(*SALE_DETAIL_COLUMNS))
