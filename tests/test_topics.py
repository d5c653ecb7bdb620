"""Jobs that run from a topic's texts alone, with repeated and unusable messages."""

import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.operators import orders as O
from shopstream.schemas import ORDER_TABLE_COLUMNS
from shopstream.session import work_dir
from shopstream.sources import tables
from shopstream.streaming import runner, topics
from tests.compare import data_dir


def _send(folder, name, messages):
    """Add one file of messages, later than those before it."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(m + "\n" for m in messages)
    at = 1_700_000_000 + len(os.listdir(folder))
    os.utime(path, (at, at))


def _startup(mid, ts, uid="u"):
    # A made-up message of the startup stream.
    return json.dumps({"mid": mid, "uid": uid, "type": "startup", "ts": ts})


def test_last_published_order_wins(spark):
    root = work_dir(spark, "order-messages")

    def order(oid, status, **more):
        # A made-up order message.
        return json.dumps({"id": oid, "order_status": status, "create_time": "2026-03-02 10:11:12",
                           "consignee_tel": "13800001234", **more})

    def run():
        messages = topics.read_messages(spark, f"{root}/in", max_files_per_trigger=1)
        runner.run_until_done(topics.orders_job(messages, f"{root}/orders", f"{root}/rejects"), f"{root}/checkpoint")

    _send(f"{root}/in", "part-1699999999999.txt", [order("1", "a"), order("1", "b"), order("2", "a"), order(None, "x")])
    run()
    _send(f"{root}/in", "part-1700000000000.txt", [order("2", "c", create_time="2026-03-03 00:00:00"), '{"id": "3"}'])
    run()
    rows = spark.read.schema(topics.ORDER_STORE).parquet(f"{root}/orders").collect()
    assert sorted((r.id, r.order_status, r.create_date, r.consignee_tel) for r in rows) == [
        ("1", "b", "2026-03-02", "*******1234"), ("2", "c", "2026-03-03", "*******1234")]
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert sorted(r.reason for r in rejects) == ["missing_create_time", "missing_id"]


def test_orders_published_in_batches_equal_the_order_table(spark):
    base, root = data_dir("sf0.001"), work_dir(spark, "order-topic")
    src = pq.read_table(os.path.join(base, "change_entries.parquet"))
    src = src.take(pc.sort_indices(src, sort_keys=[("seq", "ascending")]))
    half = src.num_rows // 2
    # The last file repeats entries of the first, as a feed does that is read again.
    parts = [src.slice(0, half), src.slice(half), src.slice(0, 200)]
    os.makedirs(f"{root}/feed")
    for i, part in enumerate(parts):
        pq.write_table(part, f"{root}/feed/{i}.parquet")
        changes = runner.change_log(spark, f"{root}/feed", max_files_per_trigger=1)
        runner.run_until_done(topics.publish_changes_job(changes, f"{root}/topics", f"{root}/published"), f"{root}/out")
        messages = topics.read_messages(spark, f"{root}/topics/topic=order")
        runner.run_until_done(topics.orders_job(messages, f"{root}/orders", f"{root}/rejects"), f"{root}/in")
    got = spark.read.schema(topics.ORDER_STORE).parquet(f"{root}/orders").select(*ORDER_TABLE_COLUMNS)
    want = O.order_table(tables.change_entries(spark, base)).select(*ORDER_TABLE_COLUMNS)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_stamped_log_is_one_line(spark):
    body = '{\n "mid": "m",\r\n "type": "startup"\n}'
    row = spark.createDataFrame([(body, 5)], "body string, at bigint").select(
        J.stamp(F.col("body"), F.col("at"))).first()
    assert "\n" not in row[0] and "\r" not in row[0]
    assert json.loads(row[0]) == {"mid": "m", "type": "startup", "ts": 5}
