"""Reruns of the user history and the reject table, and startups found across time buckets."""

import random
from statistics import median

from pyspark.sql import functions as F

from shopstream.operators.purchases import lead_times
from shopstream.operators.sessions import latest_startup_before
from shopstream.plans import orders, purchases
from shopstream.schemas import CHANGE_ENTRIES
from shopstream.session import work_dir


def entry(seq, table, kind, *rows):
    return (seq, "shop", table, "ROWDATA", kind, 1_700_000_000_000 + seq * 1000,
            [[(k, v) for k, v in row.items()] for row in rows])


def entries(spark, rows):
    names = "seq long, database string, table_name string, entry_type string, event_type string, executed_ms long, " \
            "after_rows array<array<struct<name: string, value: string>>>"
    return spark.createDataFrame(rows, names).select(*CHANGE_ENTRIES.fieldNames())


def test_user_history_grows_alike_in_any_ranges(spark):
    rng = random.Random(12)
    log = entries(spark, [entry(i, "user_info", "UPDATE" if i > 5 else "INSERT", *[
        {"id": str(rng.randrange(6)), "name": rng.choice(["Ann", "Bo", None]), "operate_time": str(i)}
        for _ in range(rng.randrange(1, 4))]) for i in range(60)])

    def loaded(*ranges):
        table = f"{work_dir(spark, 'history-test')}/versions"
        for low, high in ranges:
            purchases.extend_user_history(log.where(F.col("seq").between(low, high)), table)
        rows = spark.read.schema(purchases.HISTORY_STORE).parquet(table)
        return sorted(tuple(r) for r in rows.select("id", "version", F.coalesce("name", F.lit("-")), F.col("valid_from").cast("double"),
                                                    F.coalesce(F.col("valid_to").cast("double"), F.lit(0.0))).collect())

    once = loaded((0, 59))
    assert len(once) > 20
    assert loaded((0, 9), (10, 30), (10, 30), (31, 59), (0, 59)) == once
    assert sum(r[4] == 0 for r in once) == len({r[0] for r in once})


def test_second_order_run_adds_no_reject(spark):
    log = entries(spark, [entry(1, "order_info", "INSERT", {"id": "1", "create_time": "2026-03-02 09:00:00"}, {"id": "2"}, {}),
                          entry(2, "order_info", "INSERT", {"create_time": "2026-03-02 09:00:00"})])
    root = work_dir(spark, "rejects-test")
    for part in (log.where("seq = 1"), log, log):
        orders.upsert_order_rows(spark, part, f"{root}/orders", f"{root}/rejects")
    rejects = spark.read.schema(orders.ORDER_REJECTS).parquet(f"{root}/rejects").orderBy("seq", "pos").collect()
    assert [tuple(r) for r in rejects] == [(1, 1, "2", "missing_create_time"), (1, 2, None, "missing_id"),
                                           (2, 0, None, "missing_id")]


def test_latest_startup_before_a_moment(spark):
    rng = random.Random(3)
    starts = [(rng.choice("ab"), rng.randrange(300), f"p{i:03}", f"ch{i}") for i in range(80)]
    moments = [(str(i), rng.choice("abc"), rng.randrange(-5, 320)) for i in range(60)]
    got = latest_startup_before(spark.createDataFrame(moments, "id string, uid string, ts long"),
                                spark.createDataFrame(starts, "uid string, ts long, payload_id string, ch string"), bucket_ms=20)
    want = {i: max(((t, p, c) for u, t, p, c in starts if u == uid and t <= at), default=None) for i, uid, at in moments}
    assert {r.id: r.startup and tuple(r.startup) for r in got.collect()} == want


def test_median_lead_times_of_many_and_equal_times(spark):
    rng = random.Random(5)
    # Made-up orders of two days: the second has an even number, and its middle two lie hours apart.
    waits = {"2026-03-02": [rng.randrange(200_000) for _ in range(40)] + [70_000] * 31, "2026-03-03": [1_000, 5_000, 9_000_000, 9_000_001]}
    log, at = [], 1_700_000_000_000
    for day, times in waits.items():
        for wait in times:
            order = {"id": str(len(log)), "create_time": f"{day} 09:00:00", "order_status": "1001"}
            log.append((len(log), "shop", "order_info", "ROWDATA", "INSERT", at, [[*order.items()]]))
            paid = {**order, "order_status": "1002"}
            log.append((len(log), "shop", "order_info", "ROWDATA", "UPDATE", at + wait, [[*paid.items()]]))
    found = {r.create_date: (r.orders, r.paid, r.shipped, r.median_pay_s, r.median_ship_s) for r in lead_times(entries(spark, log)).collect()}
    assert found == {day: (len(times), len(times), 0, median(times) / 1000, None) for day, times in waits.items()}
