"""Graph jobs against brute force, approximate reports against exact counts."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shopstream.operators import graph as G
from shopstream.operators import logs as L
from shopstream.plans import behavior, orders
from shopstream.sources import tables
from tests.compare import data_dir


def test_components_match_union_find(spark):
    # A chain, a star, a cycle and a lone edge.
    edges = [("a1", "b1"), ("b1", "a2"), ("a2", "b2"), ("b2", "a3"), ("a3", "b3"),
             ("c0", "d1"), ("c0", "d2"), ("c0", "d3"), ("e1", "e2"), ("e2", "e3"), ("e3", "e1"),
             ("z9", "y9")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.label for r in G.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_device_rings_on_data(spark):
    base = data_dir("sf0.001")
    got = {(r.node_type, r.node): r for r in behavior.device_account_rings(spark, base).collect()}
    logs = L.decode_all(tables.log_payloads(spark, base)).where(F.col("uid").isNotNull())
    edges = {(r.mid, r.uid) for r in logs.select("mid", "uid").distinct().collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for m, u in edges:
        ra, rb = find(("mid", m)), find(("uid", u))
        if ra != rb:
            parent[ra] = rb
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    assert len(got) == len(parent)
    for group in members.values():
        smallest = min(v for t, v in group if t == "mid")
        for node in group:
            row = got[node]
            assert row.component == smallest
            assert row.devices == sum(1 for t, _ in group if t == "mid")
            assert row.accounts == sum(1 for t, _ in group if t == "uid")


def test_pagerank_matches_dense_solution(spark):
    base = data_dir("sf0.001")
    got = {r.pgid: r.rank for r in behavior.page_rank_transitions(spark, base).collect()}
    ev = L.decode_events(tables.log_payloads(spark, base)).where("pgid IS NOT NULL AND npgid IS NOT NULL")
    weights = {(r.pgid, r.npgid): r.c for r in ev.groupBy("pgid", "npgid").agg(F.count("*").alias("c")).collect()}
    nodes = sorted({n for e in weights for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9


def test_approx_daily_devices_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r.logDate: r for r in behavior.approx_daily_devices(spark, base).collect()}
    exact = (L.decode_all(tables.log_payloads(spark, base)).groupBy("logDate")
             .agg(F.count_distinct("mid").alias("d"), F.count("*").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.logDate].devices_est - r.d) <= 0.05 * r.d
        assert got[r.logDate].logs == r.n


def test_approx_top_items_thresholds(spark):
    base = data_dir("sf0.01")
    got = {(r.logDate, r.itemid): r.est_clicks for r in behavior.approx_top_items(spark, base).collect()}
    clicks = (L.decode_events(tables.log_payloads(spark, base))
              .where("evid = 'clickItem' AND itemid IS NOT NULL")
              .groupBy("logDate", "itemid").agg(F.count("*").alias("c")).collect())
    totals = defaultdict(int)
    for r in clicks:
        totals[r.logDate] += r.c
    for r in clicks:
        share = r.c / totals[r.logDate]
        if share >= 0.01:
            assert abs(got[(r.logDate, r.itemid)] - r.c) <= 0.001 * totals[r.logDate]
        if share < 0.005:
            assert (r.logDate, r.itemid) not in got


def test_quantiles_are_present_amounts_near_rank(spark):
    base = data_dir("sf0.01")
    got = {r.create_date: r for r in orders.approx_order_amount_quantiles(spark, base).collect()}
    from shopstream.operators import orders as O
    amounts = defaultdict(list)
    for r in O.order_table(tables.change_entries(spark, base)).where("total_amount IS NOT NULL").collect():
        amounts[r.create_date].append(r.total_amount)
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            value = getattr(got[day], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
