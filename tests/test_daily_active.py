"""First startup per device and day, seen filtering and the first-batch rule.

Startups are built here; ts is 2024-01-01 00:00 UTC plus an offset.
"""

import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity as A

T0 = 1704067200000
HOUR = 3_600_000
SCHEMA = ("payload_id bigint, mid string, uid string, appid string, area string, os string, ch string, "
          "type string, vs string, logDate string, logHour string, ts bigint, batch_hour timestamp")


def startup(pid, batch, mid, uid, offset, **kw):
    import datetime as dt
    ts = T0 + offset
    day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc)
    landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=batch)
    return (pid, mid, uid, kw.get("appid", "a"), kw.get("area"), kw.get("os", "ios"), kw.get("ch"),
            "startup", kw.get("vs"), day.strftime("%Y-%m-%d"), day.strftime("%H"), ts,
            landed.replace(tzinfo=None))


ROWS = [
    startup(1, 1, "mid_1", "1", 2000),
    startup(2, 1, "mid_1", "2", 1000),
    startup(3, 1, "mid_2", "3", 86399999),
    startup(4, 2, "mid_1", "4", 500),
    startup(5, 2, "mid_2", "5", 86400000),
    startup(6, 2, "mid_3", "7", HOUR),
    startup(7, 2, "mid_3", "6", HOUR),
    startup(8, 3, "mid_1", "8", -1),
    startup(9, 3, "mid_4", None, 10, area="x"),
    startup(10, 3, "mid_4", "9", 10, area=None),
    startup(11, 3, "MID_4", "1", 5),
]


@pytest.fixture(scope="module")
def startups(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _keyed(df):
    return {(r.mid, r.logDate): r.uid for r in df.collect()}


def test_first_per_device_day_smallest_ts_then_ties_nulls_last(startups):
    got = _keyed(A.first_per_device_day(startups))
    assert got == {("mid_1", "2024-01-01"): "4", ("mid_2", "2024-01-01"): "3", ("mid_2", "2024-01-02"): "5",
                   ("mid_3", "2024-01-01"): "6", ("mid_1", "2023-12-31"): "8", ("mid_4", "2024-01-01"): "9",
                   ("MID_4", "2024-01-01"): "1"}


def test_first_arrival_keeps_first_batch(startups, spark):
    seen = spark.createDataFrame([("2024-01-01", "mid_4")], "log_date string, mid string")
    got = _keyed(A.first_arrival(startups, seen))
    assert got == {("mid_1", "2024-01-01"): "2", ("mid_2", "2024-01-01"): "3", ("mid_2", "2024-01-02"): "5",
                   ("mid_3", "2024-01-01"): "6", ("mid_1", "2023-12-31"): "8", ("MID_4", "2024-01-01"): "1"}


def test_count_unseen_per_batch(startups, spark):
    seen = spark.createDataFrame([("2024-01-01", "mid_4"), ("2024-01-01", "mid_4")], "log_date string, mid string")
    got = sorted((r.batch_hour.hour, r.unseen_startups) for r in A.count_unseen(startups, seen).collect())
    assert got == [(1, 3), (2, 3), (3, 2)]


def test_filter_unseen_and_broadcast_agree(startups, spark):
    seen = spark.createDataFrame([("2024-01-01", "mid_1"), ("2024-01-02", "mid_9"), ("2023-01-01", "mid_2")],
                                 "log_date string, mid string")
    plain = sorted(r.payload_id for r in A.filter_unseen(startups, seen).collect())
    shipped = sorted(r.payload_id for r in A.filter_unseen_broadcast(startups, seen).collect())
    assert plain == shipped == [3, 5, 6, 7, 8, 9, 10, 11]


def test_result_does_not_depend_on_partitioning(startups):
    base = sorted(map(tuple, A.first_per_device_day(startups).collect()))
    for n in (1, 3, 7):
        assert sorted(map(tuple, A.first_per_device_day(startups.repartition(n)).collect())) == base


def test_reconcile(spark):
    seen = spark.createDataFrame([("d1", "a"), ("d1", "a"), ("d1", "b")], "log_date string, mid string")
    table = spark.createDataFrame([("a", "d1"), ("c", "d1")], "mid string, logDate string")
    got = sorted(map(tuple, A.reconcile_seen(seen, table).collect()))
    assert got == [("d1", "b", "seen_not_stored"), ("d1", "c", "stored_not_seen")]


def test_batch_hour_is_utc_whatever_the_session_zone(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 30, tzinfo=dt.timezone.utc),)], "landed_at timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_millis(A.batch_hour(F.col("landed_at")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 1704085200000  # 2024-01-01 05:00 UTC

