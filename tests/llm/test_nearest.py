"""Top inner products against brute force over every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm.nearest import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = {i: [math.floor(1024 * float(x)) for x in v] for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("unit", [0.01, 1.0, 100_000.0])
def test_matches_brute_force(spark, unit):
    rng = random.Random(3)
    grid = lambda: [rng.randrange(-8, 9) / 8 * unit for _ in range(12)]
    rows = [(i, [x * (1 + i % 7) for x in grid()], "x") for i in range(700)]
    rows += [(700 + i, rows[10][1], "tie") for i in range(15)]
    rows += [(800, None, None), (810, [None] * 12, None), (820, [float("nan")] * 12, None),
             (830, [float("inf")] * 12, None), (840, [0.0] * 12, None), (850, [], None), (860, [unit] * 3, None)]
    got = {}
    for r in top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got == brute_force(rows, 10)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], None), (1, [2.0], None)], SCHEMA)
    assert [tuple(r) for r in top_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024 ** 2)]
    assert top_products(two.limit(0), F.lit(True)).count() == 0
