"""Mined phrases against a brute-force count of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream.llm import phrases


def brute_force(rows: list[tuple], least: int, longest: int, best: int) -> list[tuple]:
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(low)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inner = {q[i:j] for q, a in often.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                 if j - i < len(q) and found[q[i:j]] == a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]],
                                             found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    """Random words and set phrases with all kinds of white space and marks, and odd rows."""
    rng = random.Random(seed)
    words = ["a", "B", "É", "é", "d'", "\x85x", "\x00", "ab", "c", "🙂", "e", "f"]
    fixed = ["new york city", "on the other hand then", "ab ab ab ab ab ab ab", "x-y z"]
    space = [" ", " ", " ", "  ", "\t", "\n", ", ", ". ", "\x0b", "! "]
    text = lambda: "".join((rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words)) + rng.choice(space)
                           for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(300)]
    return [*rows, (None, "en"), ("", None), (" .\n", "de"), rows[0], rows[0]]


@pytest.mark.parametrize("least,best", [(3, 40), (20, 2000)])
def test_equals_brute_force(spark, least, best):
    rows = made_up_rows(least)
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "text string, lang string, n int, size int").repartition(3)
    got = sorted(map(tuple, phrases.mine_phrases(frame, least, best=best).collect()))
    assert got == brute_force(rows, least, 5, best)


def test_full_buckets_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FEWEST", 3)
    monkeypatch.setattr(phrases, "MOST", 3)
    rows = made_up_rows(7)
    frame = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.mine_phrases(frame, 5).collect())) == brute_force(rows, 5, 5, 2000)


def test_counts_and_scores_beyond_64_bits(spark):
    n, total = 3 * 10 ** 12, 10 ** 14
    edges = spark.createDataFrame([("en", "a b", n), ("en", "b", 5), ("en", None, total)], "lang string, gram string, n long")
    counts = phrases.phrase_counts(edges, 4)
    assert {(r.phrase, r.n) for r in counts.collect()} == {("a b", n), ("a", n), ("b", 5)}
    more = counts.withColumn("n", F.when(F.col("phrase") == "b", n + 1).otherwise(F.col("n")))
    found = phrases.ranked_phrases(more, spark.createDataFrame([("en", total)], "lang string, total long"), 10).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", n, n, n + 1, total, 1000 * n * total // (n * (n + 1)))]


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
