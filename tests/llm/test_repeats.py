"""Removed repeats against a brute-force search for every string."""

import random
from collections import Counter

import pytest

from shopstream.llm.repeats import remove_repeats


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random prose with shared passages, near copies, periodic stretches and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [prose(n) for n in (40, 59, 60, 61, 150, 400)]
    texts = [prose(rng.randrange(50)) + rng.choice(passages) + prose(rng.randrange(80)) for _ in range(60)]
    base = prose(500)
    texts += [base[:i] + "X" + base[i + 1:] for i in rng.sample(range(500), 12)]
    texts += ["ge " * 100, "ge " * 30 + "x", "z" * 300, "z" * 61, "\0" * 70, "\0" * 60 + "a", None, "", " ", base, base]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_exactly_the_repeated_bytes(spark, seed):
    texts = made_up_texts(seed)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.key: (sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept))
           for r in remove_repeats(rows, length=60).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 60)


def test_repeated_and_missing_keys_count_as_rows(spark):
    text = "one passage that stands in three rows, long enough to be found again by its bytes"
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, "x" + text, 0), (2, "short", 0)],
                                 "doc_id long, text string, key int")
    got = sorted((r.key or 0, bytes(r.kept)) for r in remove_repeats(rows, length=60).collect())
    assert got == [(0, b"x"), (1, b""), (1, b""), (2, b"short")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
