"""Order field rules and the order table, on change entries built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.text import mask_phone, to_amount
from shopstream.functions.time import order_date, order_hour
from shopstream.operators import orders as O
from shopstream.plans import orders as plans
from shopstream.session import work_dir


def test_mask_phone(spark):
    cases = [("55500001234", "*******1234"), ("+1055500001234", "*******0001234"),
             ("12345", "*******"), ("", "*******"), (None, None), ("+8613012345678", "*******2345678"),
             ("ééééééé1", "*******1")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "tel string")
    got = [r[0] for r in df.select(mask_phone(F.col("tel"))).collect()]
    assert got == [want for _, want in cases]


def test_create_time_split(spark):
    cases = [("2024-01-01 09:05:00", "2024-01-01", "09"), ("2024-01-01 9:05:00", "2024-01-01", "9"),
             ("2024-01-01", "2024-01-01", None), (None, None, None), ("2024-01-01 10", "2024-01-01", "10")]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "t string")
    got = [tuple(r) for r in df.select(order_date(F.col("t")), order_hour(F.col("t"))).collect()]
    assert got == [(d, h) for _, d, h in cases]


def test_amount_parsing(spark):
    cases = [("12.50", Decimal("12.50")), ("", None), (None, None), ("12,50", None), ("-3", Decimal("-3.00")),
             ("1.005", Decimal("1.01")), ("abc", None), ("1e3", None), (" 5", None), ("1.00\n", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "a string")
    got = [r[0] for r in df.select(to_amount(F.col("a"))).collect()]
    assert got == [want for _, want in cases]


def _entry(seq, db, table, etype, kind, rows):
    return (seq, db, table, etype, kind, 1_700_000_000_000 + seq, rows)


def test_order_table_keeps_latest_insert_only(spark):
    def order(i, amount, t, tel="13000000000"):
        return [("id", i), ("total_amount", amount), ("create_time", t), ("consignee_tel", tel),
                ("id", i)]
    entries = [
        _entry(1, "shop", "order_info", "ROWDATA", "INSERT", [order("1", "1.00", "2024-01-01 09:00:00"),
                                                              order("2", "2,00", "2024-01-02 10:00:00")]),
        _entry(1, "shop", "order_info", "ROWDATA", "INSERT", [order("1", "1.00", "2024-01-01 09:00:00"),
                                                              order("2", "2,00", "2024-01-02 10:00:00")]),
        _entry(2, "shop", "order_info", "ROWDATA", "UPDATE", [order("1", "9.00", "2024-01-01 09:00:00")]),
        _entry(3, "crm_shadow", "order_info", "ROWDATA", "INSERT", [order("3", "3.00", "2024-01-03 10:00:00")]),
        _entry(4, "shop", "order_info", "ROWDATA", "INSERT", [order("1", "1.50", "2024-01-05 11:00:00")]),
        _entry(5, "shop", "order_info", "ROWDATA", "INSERT", [[("id", None), ("create_time", "2024-01-01")]]),
        _entry(6, "shop", None, "TRANSACTIONEND", None, None),
        _entry(7, "shop", "order_info", "ROWDATA", "DELETE", [[]]),
    ]
    schema = ("seq bigint, database string, table_name string, entry_type string, event_type string, "
              "executed_ms bigint, after_rows array<array<struct<name:string,value:string>>>")
    df = spark.createDataFrame(entries, schema)
    got = {r.id: r for r in O.order_table(df.where(F.col("database") == "shop")).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].total_amount, got["1"].create_date, got["1"].create_hour) == (Decimal("1.50"), "2024-01-05", "11")
    assert got["2"].total_amount is None
    assert got["1"].consignee_tel == "*******0000"
    rejects = O.order_rejects(O.order_inserts(df)).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(5, "missing_id")]


def test_upsert_keeps_orders_whose_creation_time_starts_empty(spark):
    schema = ("seq bigint, database string, table_name string, entry_type string, event_type string, "
              "executed_ms bigint, after_rows array<array<struct<name:string,value:string>>>")
    table = f"{work_dir(spark, 'orders')}/table"

    def upsert(seq, orders):
        rows = [[("id", i), ("create_time", t)] for i, t in orders]
        entries = spark.createDataFrame([_entry(seq, "shop", "order_info", "ROWDATA", "INSERT", rows)], schema)
        plans.upsert_order_rows(spark, entries, table)
        return sorted((r.id, r.create_date) for r in plans.read_orders(spark, table).collect())

    assert upsert(1, [("1", ""), ("2", " 09:00"), ("3", "")]) == [("1", ""), ("2", ""), ("3", "")]
    assert upsert(2, [("3", "2024-01-01 09:00:00")]) == [("1", ""), ("2", ""), ("3", "2024-01-01")]
    assert upsert(3, [("4", "")]) == [("1", ""), ("2", ""), ("3", "2024-01-01"), ("4", "")]
