"""Streaming jobs replayed in several micro-batches, with a stop and restart.

The landed table is cut into files of consecutive landing hours and written
to a fresh landing folder in landing order, as a landing area would fill.
The first run sees only the first files; the second run resumes from the
checkpoint after the rest have landed.
"""

import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.operators import orders as O
from shopstream.operators import windows as W
from shopstream.plans import activity as plans_activity
from shopstream.schemas import CHANGE_ENTRIES, DAILY_ACTIVE, DAILY_ACTIVE_COLUMNS, LOG_PAYLOADS, SEEN_DEVICES
from shopstream.session import work_dir
from shopstream.sinks import tables as T
from shopstream.sources import tables
from shopstream.streaming import jobs, runner
from tests.compare import data_dir

BASE = "sf0.001"
PARTS = 6


def _land(table, key, folder, parts, first):
    """Write parts [0, first) of ``table`` cut on ``key`` into ``folder``; return all cuts."""
    order = pc.sort_indices(table, sort_keys=[(key, "ascending")])
    table = table.take(order)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return table, cuts


def _write_part(table, cuts, i, folder, name):
    path = os.path.join(folder, f"{name}-{i:03d}.parquet")
    pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def landed_logs(spark):
    src = pq.read_table(os.path.join(data_dir(BASE), "log_payloads.parquet"))
    hours = pc.floor_temporal(src["landed_at"], unit="hour")
    src = src.append_column("landed_hour", hours)
    src = src.take(pc.sort_indices(src, sort_keys=[("landed_hour", "ascending")]))
    # cut only between different landing hours, so one hour never spans two files
    marks = src["landed_hour"].to_pylist()
    n = len(marks)
    cuts = [0]
    for i in range(1, PARTS):
        j = round(i * n / PARTS)
        while 0 < j < n and marks[j] == marks[j - 1]:
            j += 1
        if j > cuts[-1]:
            cuts.append(j)
    cuts.append(n)
    return src.drop(["landed_hour"]), cuts


def _run(spark, writer_of, folder, checkpoint):
    stream = runner.landed_logs(spark, folder, max_files_per_trigger=1)
    return runner.run_until_done(writer_of(stream), checkpoint)


def _replay(spark, landed, name, writer_of, stop_after=2):
    table, cuts = landed
    folder = work_dir(spark, f"landing-{name}")
    os.makedirs(folder, exist_ok=True)
    checkpoint = work_dir(spark, f"checkpoint-{name}")
    for i in range(stop_after):
        _write_part(table, cuts, i, folder, "logs")
    _run(spark, writer_of, folder, checkpoint)
    for i in range(stop_after, len(cuts) - 1):
        _write_part(table, cuts, i, folder, "logs")
    query = _run(spark, writer_of, folder, checkpoint)
    return query


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_first_arrival_replay_equals_batch_rule(spark, landed_logs):
    root = work_dir(spark, "fa")
    seen = tables.seen_devices(spark, data_dir(BASE))
    plans_activity.load_seen(spark, seen, f"{root}/seen")
    _replay(spark, landed_logs, "fa",
            lambda s: jobs.first_arrival_job(s, f"{root}/table", f"{root}/seen", f"{root}/counts"))
    got = T.read_or_empty(spark, f"{root}/table", DAILY_ACTIVE)
    startups = L.decode_startups(tables.log_payloads(spark, data_dir(BASE)),
                                 extra=(A.batch_hour(F.col("landed_at")).alias("batch_hour"),))
    want = A.first_arrival(startups, seen)
    assert _rows(got, DAILY_ACTIVE_COLUMNS) == _rows(want, DAILY_ACTIVE_COLUMNS)
    stored = spark.read.schema(SEEN_DEVICES).parquet(f"{root}/seen").select("log_date", "mid")
    assert stored.count() == stored.distinct().count()
    counts = spark.read.schema(jobs.UNSEEN_COUNTS).parquet(f"{root}/counts")
    assert counts.select("batch_id").distinct().count() == len(landed_logs[1]) - 1
    assert _rows(counts, ["batch_hour", "unseen_startups"]) == _rows(A.count_unseen(startups, seen),
                                                                      ["batch_hour", "unseen_startups"])


def test_read_topic_delivers_each_row_once(spark, landed_logs):
    root = work_dir(spark, "topic")
    _replay(spark, landed_logs, "topic", lambda s: jobs.read_topic_job(s, f"{root}/out"))
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == landed_logs[0].num_rows


def test_alert_stream_matches_batch_on_windows_open_when_events_land(spark, landed_logs):
    root = work_dir(spark, "alerts")
    _replay(spark, landed_logs, "alerts", lambda s: jobs.coupon_alerts_job(s, f"{root}/out"))
    cols = ["mid", "uids", "itemIds", "events", "ts", "window_start"]
    got = spark.read.parquet(f"{root}/out").select(*cols)
    assert got.count() == got.select("mid", "window_start").distinct().count()
    # Payloads behind the watermark of their micro-batch (one file each): some of their windows may be closed.
    table, cuts = landed_logs
    wm, top, late = None, None, []
    for i in range(len(cuts) - 1):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        ms = part["received_ms"].to_pylist()
        if wm is not None:
            late += [(pid, wm) for pid, t in zip(part["payload_id"].to_pylist(), ms) if t < wm]
        top = max([top or 0] + ms)
        wm = top - 10 * 60_000
    events = L.decode_events(tables.log_payloads(spark, data_dir(BASE)))
    late_df = spark.createDataFrame(late or [(-1, 0)], "payload_id bigint, wm bigint")
    touched = (W.sliding_window(events, 30, 5).join(late_df, "payload_id")
               .where(F.col("window_end") <= F.timestamp_millis("wm")).select("mid", "window_start").distinct())
    closed = F.col("window_end") <= F.timestamp_millis(F.lit(top - 10 * 60_000))
    want = (W.flag_coupon_abuse(events, 30, 5, 3).where(closed)
            .join(touched, ["mid", "window_start"], "left_anti").select(*cols))
    got = (spark.read.parquet(f"{root}/out").where(closed)
           .join(touched, ["mid", "window_start"], "left_anti").select(*cols))
    assert want.count() > 0
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_order_stream_replay_equals_batch(spark):
    base = data_dir(BASE)
    src = pq.read_table(os.path.join(base, "change_entries.parquet"))
    src = src.take(pc.sort_indices(src, sort_keys=[("seq", "ascending")]))
    n = src.num_rows
    cuts = [round(i * n / 4) for i in range(5)]
    folder = work_dir(spark, "landing-orders")
    os.makedirs(folder, exist_ok=True)
    root = work_dir(spark, "orders")
    def writer(s):
        return jobs.order_etl_job(s, f"{root}/orders", f"{root}/rejects")
    for i in range(2):
        _write_part(src, cuts, i, folder, "changes")
    runner.run_until_done(writer(runner.change_log(spark, folder, max_files_per_trigger=1)), f"{root}/cp")
    for i in range(2, 4):
        _write_part(src, cuts, i, folder, "changes")
    runner.run_until_done(writer(runner.change_log(spark, folder, max_files_per_trigger=1)), f"{root}/cp")
    from shopstream.plans import orders as plans_orders
    got = plans_orders.read_orders(spark, f"{root}/orders")
    want = O.order_table(tables.change_entries(spark, base))
    cols = got.columns
    assert _rows(got, cols) == _rows(want, cols)


def _land_orders(spark, base, ids):
    """Made-up new orders as a change log of two files."""
    rows = [(i, "shop", "order_info", "ROWDATA", "INSERT", 1_772_409_600_000 + i,
             [[("id", f"o{i}"), ("create_time", "2026-03-02 10:00:00"), ("consignee_tel", "13800000000")]]) for i in ids]
    spark.createDataFrame(rows, CHANGE_ENTRIES).repartition(2).write.parquet(f"{base}/change_entries.parquet")


def test_order_stream_reads_a_table_of_several_files(spark):
    base = work_dir(spark, "folder-table")
    _land_orders(spark, base, range(6))
    assert sorted(r.id for r in jobs.order_etl_stream(spark, base).collect()) == [f"o{i}" for i in range(6)]


def test_preview_reads_a_table_of_several_files(spark):
    base = work_dir(spark, "folder-table")
    _land_orders(spark, base, range(6))
    assert [r.id for r in jobs.preview_batches(spark, base, rows=4).orderBy("seq").collect()] == ["o0", "o1", "o2", "o3"]


def test_streams_of_a_log_without_orders_are_empty(spark):
    base = work_dir(spark, "folder-table")
    _land_orders(spark, base, [])
    assert jobs.order_etl_stream(spark, base).count() == jobs.preview_batches(spark, base).count() == 0


def test_hourly_active_stream_matches_batch_on_closed_hours(spark, landed_logs):
    root = work_dir(spark, "hourly")
    _replay(spark, landed_logs, "hourly", lambda s: jobs.hourly_active_job(s, f"{root}/out"))
    got = {r.hour_start: r.devices for r in spark.read.parquet(f"{root}/out").collect()}
    table, cuts = landed_logs
    wm, top, late_hours = None, None, set()
    for i in range(len(cuts) - 1):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        ms = part["received_ms"].to_pylist()
        if wm is not None:
            late_hours |= {t - t % 3_600_000 for t in ms if t < wm}
        top = max([top or 0] + ms)
        wm = top - 2 * 3_600_000
    logs = L.decode_all(tables.log_payloads(spark, data_dir(BASE)))
    exact = (logs.groupBy((F.col("ts") - F.pmod("ts", F.lit(3_600_000))).alias("h"))
             .agg(F.count_distinct("mid").alias("d")).collect())
    import datetime as dt
    checked = 0
    for r in exact:
        if r.h + 3_600_000 > top - 2 * 3_600_000 or r.h in late_hours:
            continue
        start = dt.datetime.fromtimestamp(r.h / 1000, dt.timezone.utc).replace(tzinfo=None)
        assert got.get(start) == r.d, start
        checked += 1
    assert checked > 0


def test_order_preview_prints_only_masked_rows(spark, capsys):
    base = data_dir(BASE)
    root = work_dir(spark, "preview")
    stream = runner.change_log(spark, base, "change_entries.parquet")
    runner.run_until_done(jobs.order_preview_job(stream, f"{root}/out", rows=5), f"{root}/cp")
    printed = capsys.readouterr().out
    assert "-- micro-batch 0" in printed
    kept = spark.read.parquet(f"{root}/out")
    assert 0 < kept.count() <= 5
    phones = [r.consignee_tel for r in kept.collect() if r.consignee_tel is not None]
    assert phones and all(p.startswith("*******") for p in phones)
    assert all(p[7:] in printed for p in phones)


def test_alerts_count_late_events_in_open_windows(spark):
    # Made-up logs: the watermark has passed the third claim when it lands, but not all of its windows.
    start = 1_772_409_600_000
    def log(i, at, mid, uid):
        body = json.dumps({"mid": mid, "uid": uid, "type": "coupon", "evid": "coupon", "itemid": "1"})
        return (i, "n1", start + at, None, body)
    first = [log(1, 20_000, "m1", "u1"), log(2, 21_000, "m1", "u2"), log(3, 632_000, "m2", "u9")]
    late = [log(4, 22_000, "m1", "u3"), log(4, 22_000, "m1", "u3")]
    folder, root = work_dir(spark, "landing-late-claims"), work_dir(spark, "late-claims")
    for rows in (first, late, [log(5, 2_000_000, "m2", "u9")]):
        frame = spark.createDataFrame(rows, LOG_PAYLOADS)
        frame.coalesce(1).write.mode("append").parquet(folder)
        runner.run_until_done(jobs.coupon_alerts_job(runner.landed_logs(spark, folder), f"{root}/out"), f"{root}/checkpoint")
    found = spark.read.parquet(f"{root}/out").select("uids", "events", F.unix_millis("window_start").alias("at")).collect()
    # Windows that end by 32 s were closed; the others hold all three claims once.
    assert sorted((r.at - start, r.uids, r.events) for r in found) == [
        (at, ["u1", "u2", "u3"], ["coupon"] * 3) for at in (5_000, 10_000, 15_000, 20_000)]
