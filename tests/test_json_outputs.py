"""Queries whose results hold JSON, compared as parsed JSON with plain Python.

Expectations are computed from the raw rows with the standard library: a
body is accepted when it is exactly one JSON object (strict parsing), and
its stamped value is that object with ``ts`` set to the receive clock.
"""

import json

import duckdb
import pytest

from shopstream.plans import orders
from shopstream.session import work_dir
from shopstream.sources import tables
from tests.compare import data_dir


def _strict(text):
    def reject(value):
        raise ValueError(value)
    return json.loads(text, parse_constant=reject)


def _accepted(base):
    rows = duckdb.sql(f"SELECT DISTINCT payload_id, received_ms, body FROM '{base}/log_payloads.parquet'").fetchall()
    out = {}
    for pid, ms, body in rows:
        if body is None:
            continue
        try:
            obj = _strict(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out[pid] = (ms, obj)
    return out


def _canon(obj):
    return json.dumps(obj, sort_keys=True)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    return data_dir(request.param)


def _expected_values(base):
    exp = {}
    for pid, (ms, obj) in _accepted(base).items():
        stamped = dict(obj)
        stamped["ts"] = ms
        topic = "startup" if obj.get("type") == "startup" else "event"
        exp[pid] = (ms, topic, _canon(stamped))
    return exp


def _pairs_rows(base):
    sql = f"""SELECT DISTINCT ON (seq) seq, table_name, event_type, after_rows FROM '{base}/change_entries.parquet'
              WHERE database = 'shop' AND entry_type = 'ROWDATA' AND after_rows IS NOT NULL"""
    for seq, table, kind, rows in duckdb.sql(sql).fetchall():
        for pos, pairs in enumerate(rows):
            obj = {}
            for p in pairs:
                obj[p["name"]] = p["value"]
            yield seq, pos, table, kind, obj


def test_after_image_json(spark, base):
    got = {(r.seq, r.pos): json.loads(r.json) for r in orders.after_image_json(spark, base).collect()}
    assert got == {(seq, pos): obj for seq, pos, _, _, obj in _pairs_rows(base)}


def test_route_changes(spark, base):
    got = {(r.seq, r.pos): (r.topic, json.loads(r.json)) for r in orders.route_changes(spark, base).collect()}
    routes = {("order_info", "INSERT"): "order", ("user_info", "INSERT"): "user", ("user_info", "UPDATE"): "user"}
    want = {(seq, pos): (routes[(t, k)], obj) for seq, pos, t, k, obj in _pairs_rows(base) if (t, k) in routes}
    assert got == want


def test_changes_are_published_as_json_messages(spark, base):
    topics = work_dir(spark, "changes")
    sent = orders.publish_changes(tables.change_entries(spark, base), topics).collect()
    for topic in ("order", "user"):
        want = sorted(r.json for r in sent if r.topic == topic)
        assert want and sorted(r.value for r in spark.read.text(f"{topics}/topic={topic}").collect()) == want
