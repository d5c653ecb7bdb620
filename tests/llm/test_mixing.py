"""Mixtures of sources against their targets."""

import pytest
from pyspark.sql import functions as F

from shopstream.llm.mixing import cycled_weights, mix


def shares(sizes, weights, most=3):
    """Targets found by sharing out the excess again and again."""
    targets, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        given = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, more in given.items():
            left += max(0.0, targets[s] + more - most * sizes[s])
            targets[s] = min(most * sizes[s], targets[s] + more)
        open_ = {s for s in open_ if targets[s] < most * sizes[s]}
    return targets


def test_sources_meet_their_targets(spark):
    rows = [(i, s, i * 7 % 13 + 1, "x") for i, s in enumerate(["b"] * 3000 + ["a"] * 200 + [None] * 150 + ["é"] * 5)]
    rows += [(9000, "c", None, "x"), (9001, "d", 40, "x"), (9001, "d", 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, target string")
    got = mix(docs, F.col("words"), cycled_weights(docs, [5, 2, 1])).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, s, n, _ in rows:
        sizes[s] = sizes.get(s, 0) + (n or 0)
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = shares(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)})
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert mine[0].target == pytest.approx(want[source])
        assert all(0 <= r.copies <= 3 for r in mine)
        largest = max(r.size for r in mine) * (2 if source == "d" else 1)
        assert abs(sum(r.size * r.copies for r in mine) - want[source]) <= largest
    again = mix(docs.repartition(5), F.col("words"), cycled_weights(docs, [5, 2, 1])).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_long_documents_leave_no_gap(spark):
    rows = [(i, s, 5000 if i % 10 == 0 else 20 + i % 50) for i, s in enumerate(["a", "b", "c", "d"] * 250)]
    docs = spark.createDataFrame([*rows, (5000, "e", 900)], "doc_id long, source string, words long")
    got = mix(docs, F.col("words"), cycled_weights(docs, [5, 2, 1])).collect()
    for source in "abcd":
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 40
    alone = spark.createDataFrame([(1, "a", 900), (2, "b", 1000)], "doc_id long, source string, words long")
    weights = spark.createDataFrame([("a", 2), ("b", 3)], "source string, weight long")
    # Of 1,900 words "a" is due 760: its only document comes nearer than none.
    assert {r.doc_id: r.copies for r in mix(alone, F.col("words"), weights).collect()} == {1: 1, 2: 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, words long")
    assert mix(docs, F.col("words"), cycled_weights(docs, [1])).count() == 0
