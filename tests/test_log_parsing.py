"""Acceptance, stamping and routing of log bodies, on bodies built here.

The log bodies below are made up for the test, including broken ones.
"""

import json

import pytest
from pyspark.sql import functions as F

from shopstream.operators import logs as L

ROWS = [
    (1, 99, '{"type":"startup","mid":"m1","ts":1}', "startup", None),
    (2, 99, '{"type":"Startup","mid":"m2"}', "event", None),
    (3, 99, '{"p":7,"n":{"x":[1]},"mid":"m3"}', "event", None),
    (4, 99, '{bad', None, "bad_json"),
    (5, 99, "[1]", None, "not_object"),
    (6, 99, "null", None, "not_object"),
    (7, 99, "", None, "bad_json"),
    (8, 99, None, None, "null_body"),
    (9, 99, '{"type":"event","mid":"m9"}}', None, "bad_json"),
    (10, 99, '{"type":"event","mid":"m10"} x', None, "bad_json"),
    (11, 99, ' {"type":"startup","mid":"m11","ext":{"ua":"a}b{c"}} ', "startup", None),
    (12, 99, "type=startup&mid=x", None, "bad_json"),
    (13, 99, '"text"', None, "not_object"),
    (14, 99, "12", None, "not_object"),
    (15, 99, '{"type":"startup ","mid":"m15"}', "event", None),
    (16, 99, '{"mid":"m16","s":"quote \\" and } brace"}', "event", None),
    (17, 99, '{"mid":"m17"}{"mid":"m18"}', None, "bad_json"),
    (18, 99, '{"mid":"m19"} {"x":[1,{"y":2}]}', None, "bad_json"),
    (19, 99, '{"mid":"m20","n":{"a":[1,2]}}', "event", None),
    (20, 99, '[1] x', None, "bad_json"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(pid, ms, None, body) for pid, ms, body, _, _ in ROWS]
    df = spark.createDataFrame(rows, "payload_id bigint, received_ms bigint, landed_at timestamp, body string")
    return df.union(df)  # every payload lands twice


def test_reject_reasons(payloads):
    got = {r.payload_id: (r.status, r.reason) for r in L.read_raw_logs(payloads).collect()}
    assert len(got) == len(ROWS)
    for pid, _, _, topic, reason in ROWS:
        assert got[pid] == (("ok", None) if topic else ("rejected", reason)), pid


def test_routing_is_exact_and_complete(payloads):
    got = {r.payload_id: r.topic for r in L.route_logs(payloads).collect()}
    assert got == {pid: topic for pid, _, _, topic, _ in ROWS if topic}


def test_stamping_replaces_ts_and_keeps_types(payloads):
    got = {r.payload_id: json.loads(r.value) for r in L.stamp_logs(payloads).collect()}
    assert got[1] == {"type": "startup", "mid": "m1", "ts": 99}
    assert got[3] == {"p": 7, "n": {"x": [1]}, "mid": "m3", "ts": 99}
    assert got[11]["ext"] == {"ua": "a}b{c"}


def test_stamping_twice_changes_nothing(spark, payloads):
    once = L.stamp_logs(payloads).select("payload_id", F.lit(99).cast("long").alias("received_ms"),
                                          F.lit(None).cast("timestamp").alias("landed_at"),
                                          F.col("value").alias("body"))
    first = {r.payload_id: json.loads(r.value) for r in L.stamp_logs(payloads).collect()}
    second = {r.payload_id: json.loads(r.value) for r in L.stamp_logs(once).collect()}
    assert first == second


def test_decoded_fields_are_text_as_sent(spark):
    body = '{"type":"event","mid":"M 1 ","uid":7,"evid":"coupon","pgid":3,"npgid":"3","itemid":null}'
    df = spark.createDataFrame([(1, 1704124800000, None, body)],
                               "payload_id bigint, received_ms bigint, landed_at timestamp, body string")
    row = L.decode_events(df).first()
    assert (row.mid, row.uid, row.pgid, row.npgid, row.itemid) == ("M 1 ", "7", "3", "3", None)
    assert (row.logDate, row.logHour, row.ts) == ("2024-01-01", "16", 1704124800000)
    local = L.decode_events(df, tz="Asia/Shanghai").first()
    assert (local.logDate, local.logHour) == ("2024-01-02", "00")


def test_local_time_ignores_session_zone(spark):
    from shopstream.functions.time import add_log_time
    df = spark.createDataFrame([(1704124800000,)], "ts bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = add_log_time(df, "Asia/Shanghai").first()
        utc = add_log_time(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.logDate, row.logHour) == ("2024-01-02", "00")
    assert (utc.logDate, utc.logHour) == ("2024-01-01", "16")


def test_only_standard_json_is_accepted(spark):
    bodies = ["{'mid':'m'}", '{"mid":"m","x":NaN}', '{"mid":"m","x":-Infinity}', '{"mid":"m","x":1}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string").withColumn("received_ms", F.lit(5))
    got = {r.payload_id: r.reason for r in L.read_raw_logs(rows).collect()}
    assert got == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: None}


def test_a_repeated_key_still_gets_a_stamp(spark):
    rows = spark.createDataFrame([(1, 99, '{"mid":"a","mid":"b","ts":1}')], "payload_id long, received_ms long, body string")
    assert json.loads(L.stamp_logs(rows).first().value) == {"mid": "b", "ts": 99}


def test_numbers_are_read_as_written(spark):
    bodies = {'{"mid":1.50,"uid":12,"itemid" : 1e2 }': ("1.50", "12", "1e2"), '{"mid":-0,"uid":"1.50","itemid":2.0}': ("-0", "1.50", "2.0"),
              '{"mid":"say \\"uid\\":1.50,","uid":7.10}': ('say "uid":1.50,', "7.10", None),
              '{"x":{"y":[1.50,"mid"]},"mid":' + "9" * 30 + '.0}': ("9" * 30 + ".0", None, None),
              '{"x":"' + "a, " * 50_000 + '","mid":7.10}': ("7.10", None, None),
              '{"mid":01.5}': None, '{"mid":1.5.2}': None, '{"mid":1.50': None, '{"mid":1.}': None}
    frame = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "i int, body string")
    rows = L.parse_logs(frame).orderBy("i").collect()
    assert [(r.log.mid, r.log.uid, r.log.itemid) if r.accepted else None for r in rows] == [*bodies.values()]
