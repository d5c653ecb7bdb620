"""Removed passages against a brute-force search for every window of words."""

import random

import pytest

from shopstream.llm.passages import COVERS, remove_known_passages


def brute_force(rows: list[tuple[int, str | None]], length: int) -> list[tuple]:
    windows = lambda words: [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
    texts = [(key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, words in texts:
        for w in windows(words):
            first[w] = min(key, first.get(w, key))
    out = []
    for key, words in texts:
        gone = [False] * len(words)
        for i, w in enumerate(windows(words)):
            if first[w] < key:
                gone[i:i + length] = [True] * length
        out.append((key, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple[int, str | None]]:
    """Random words with shared passages, near copies, periodic stretches and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice(["a", "b", "É", "d,"]) + rng.choice([" ", "\n", "  ", " \t"]) for _ in range(n))
    passages = [prose(n) for n in (19, 20, 21, 25, 60, 200)]
    texts = [prose(rng.randrange(40)) + rng.choice(passages) + prose(rng.randrange(60)) for _ in range(80)]
    base = prose(300).split()
    texts += [" ".join([*base[:i], "x", *base[i + 1:]]) for i in rng.sample(range(300), 12)]
    texts += ["ge " * 100, "ge " * 30 + "x", "ge ge za " * 40, "z " * 19, None, "", " \n", " ".join(base), " ".join(base)]
    keys = rng.sample(range(10_000), len(texts))
    return list(zip(keys, texts))


def removed(frame) -> list[tuple]:
    return sorted((r.key, r.n_words, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in frame.collect())


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_exactly_the_known_passages(spark, seed):
    rows = made_up_rows(seed)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert removed(remove_known_passages(frame, length=20)) == brute_force(rows, 20)


def test_long_text_is_read_in_blocks(spark):
    words = [str(i * i) for i in range(260_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[130_000:130_060])), (3, " ".join(words[:49]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert removed(remove_known_passages(frame))[1:] == [(2, 60, 60, b""), (3, 49, 0, rows[2][1].encode())]


def test_equal_and_missing_keys(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, "x " + text, 0), (2, text + " y", 0)],
                                 "doc_id long, text string, key int")
    got = sorted((r.key or 0, bytes(r.kept)) for r in remove_known_passages(rows, length=20).collect())
    assert got == [(0, b"x " + text.encode()), (1, b""), (1, b""), (2, b"y")]
    alone = rows.where("doc_id = 1")
    assert {bytes(r.kept) for r in remove_known_passages(alone, length=20).collect()} == {text.encode()}


def test_empty_table(spark):
    assert remove_known_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
