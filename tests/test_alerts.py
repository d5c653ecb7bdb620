"""Sliding-window coupon alerts on events built here (times in epoch seconds)."""

import datetime as dt
import random

import pytest

from shopstream.operators import windows as W

SCHEMA = "payload_id bigint, mid string, uid string, evid string, itemid string, ts bigint"
CASES = {
    "dev_a": [(101, "1", "coupon"), (106, "2", "coupon"), (111, "3", "coupon")],
    "dev_b": [(101, "1", "coupon"), (106, "2", "coupon"), (111, "3", "coupon"), (116, "1", "clickItem")],
    "dev_c": [(101, "1", "coupon"), (106, "1", "coupon"), (111, "2", "coupon")],
    "dev_d": [(100, "1", "coupon"), (115, "2", "coupon"), (130, "3", "coupon")],
    "dev_e": [(101, "1", "coupon"), (106, "2", "coupon"), (111, "3", "addCart")],
}
EXPECTED = {"dev_a": [85, 90, 95, 100], "dev_b": [85]}


@pytest.fixture(scope="module")
def events(spark):
    rows, pid = [], 0
    for mid, evs in CASES.items():
        for sec, uid, evid in evs:
            pid += 1
            rows.append((pid, mid, uid, evid, str(pid), sec * 1000))
    rows.append((999, "dev_f", None, None, None, 100_000))
    return spark.createDataFrame(rows, SCHEMA)


def _starts(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.mid, []).append(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()))
    return {k: sorted(v) for k, v in out.items()}


def test_alert_windows(events):
    assert _starts(W.flag_coupon_abuse(events, 30, 5, 3)) == EXPECTED


def test_alert_evidence(events):
    rows = {(r.mid, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): r
            for r in W.flag_coupon_abuse(events, 30, 5, 3).collect()}
    first = rows[("dev_b", 85)]
    assert first.uids == ["1", "2", "3"] and first.events == ["coupon", "coupon", "coupon"]
    assert first.ts == 111_000 and first.itemIds == sorted(first.itemIds)


def test_every_event_lands_in_six_windows(events):
    counts = {}
    for r in W.sliding_window(events, 30, 5).collect():
        counts[r.payload_id] = counts.get(r.payload_id, 0) + 1
    assert set(counts.values()) == {6} and 999 not in counts


def test_activity_agrees_with_alerts(events):
    act = W.device_window_activity(events, 30, 5)
    flagged = act.where("coupon_accounts >= 3 AND NOT has_click")
    assert _starts(flagged) == EXPECTED


def test_other_window_and_slide(events):
    # 60 s windows sliding by 10 s with two accounts: dev_c qualifies too.
    got = _starts(W.flag_coupon_abuse(events, 60, 10, 2))
    assert got["dev_c"] == [60, 70, 80, 90, 100]


@pytest.mark.parametrize("window, slide", [(30, 5), (7, 3), (15, 20)])
def test_activity_of_every_window(spark, window, slide):
    # Made-up events of two devices; every third is there twice, as a copy.
    pick = random.Random(window)
    rows = [(i, pick.choice("ab"), pick.choice(["1", "2", None]), pick.choice(["coupon", "clickItem", "addCart"]),
             pick.choice(["7", "8", None]), pick.randrange(100_000, 400_000)) for i in range(60)]
    want = {}
    for _, mid, uid, evid, item, ts in rows:
        for start in range(0, ts + 1, slide * 1000):
            if ts < start + window * 1000:
                want.setdefault((mid, start), []).append((ts, evid, uid, item))
    claims = lambda evs, i: sorted({e[i] for e in evs if e[1] == "coupon" and e[i]})
    want = {k: (claims(v, 2), claims(v, 3), [e[1] for e in sorted(v, key=lambda e: e[:2])], max(v, key=lambda e: e[0])[0],
                len(claims(v, 2)), any(e[1] == "clickItem" for e in v)) for k, v in want.items()}
    found = W.device_window_activity(spark.createDataFrame(rows + rows[::3], SCHEMA), window, slide)
    got = found.selectExpr("mid", "unix_millis(window_start)", "uids", "itemIds", "events", "ts", "coupon_accounts", "has_click").collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want
