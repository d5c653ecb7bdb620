"""Schemas of the raw feeds and of the tables the jobs keep."""

from __future__ import annotations

import re

from pyspark.sql import types as T

LOG_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PAIR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
AFTER_ROWS = T.ArrayType(T.ArrayType(PAIR))

CHANGE_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("executed_ms", T.LongType()),
    T.StructField("after_rows", AFTER_ROWS),
])

PROVINCES = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("area_code", T.StringType()),
])

SEEN_DEVICES = T.StructType([
    T.StructField("log_date", T.StringType()),
    T.StructField("mid", T.StringType()),
])

#: Text fields of a startup log, in the order the daily-active table keeps them.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
#: Text fields of an event log.
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
#: Columns of the daily-active table (one row per device and day).
DAILY_ACTIVE_COLUMNS = STARTUP_FIELDS + ["logDate", "logHour", "ts"]
#: Fields that break ties between startups of equal ts, ascending, NULLs last.
STARTUP_TIE_BREAK = ["uid", "appid", "area", "os", "ch", "vs"]

DAILY_ACTIVE = T.StructType(
    [T.StructField(name, T.StringType()) for name in STARTUP_FIELDS]
    + [T.StructField("logDate", T.StringType()), T.StructField("logHour", T.StringType()),
       T.StructField("ts", T.LongType())]
)

#: Text fields of an order after-image, in the order the order table keeps them.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_TABLE_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]
AMOUNT = T.DecimalType(18, 2)
ORDER_TABLE = T.StructType(
    [T.StructField(name, AMOUNT if name == "total_amount" else T.StringType())
     for name in ORDER_TABLE_COLUMNS]
)

#: Fields of a user after-image kept in the user table.
USER_FIELDS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
               "birthday", "gender", "create_time", "operate_time"]
USER_TABLE = T.StructType(
    [T.StructField(name, T.StringType()) for name in USER_FIELDS]
    + [T.StructField("last_seq", T.LongType())]
)

#: Fields of an order line after-image.
ORDER_DETAIL_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price",
                       "sku_num", "create_time"]

#: Columns of a coupon alert row.
ALERT = T.StructType([
    T.StructField("mid", T.StringType()),
    T.StructField("uids", T.ArrayType(T.StringType())),
    T.StructField("itemIds", T.ArrayType(T.StringType())),
    T.StructField("events", T.ArrayType(T.StringType())),
    T.StructField("ts", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

_SIMPLE = {
    "string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "decimal(18,2)": AMOUNT, "decimal(28,2)": T.DecimalType(28, 2),
}


def struct_of(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text, built without a session."""
    fields = []
    for part in re.split(r",(?![^()]*\))", spec):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE[kind]))
    return T.StructType(fields)
