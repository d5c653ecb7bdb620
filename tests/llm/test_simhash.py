"""Near-duplicate groups against comparing every pair of fingerprints."""

import random

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from shopstream.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    root = {k: k for k in prints}
    for _ in prints:
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("large", [2000, 4])
def test_groups_match_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    rng = random.Random(11)
    words = [f"w{i}É" for i in range(40)] + ["The", "THE\x0b"]
    base = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(25)]
    for _ in range(30):
        copy = list(base)
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += ["", " \n", None, "one", "one two", texts[0], texts[0], " "]
    rows = spark.createDataFrame([(i + 5, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.key: (r.fp % 2 ** 64, r.component) for r in simhash.simhash_groups(rows).collect()}
    prints = {i + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = smallest_reachable(prints)
    assert got == {k: (prints[k], roots[k]) for k in prints}


@pytest.mark.parametrize("large", [2000, 4])
def test_links_join_prints_that_differ_in_any_bit(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    rng = random.Random(7)
    prints = set()
    for first in (0, *(rng.getrandbits(64) for _ in range(6))):
        prints |= {first, first ^ 1 << 63, first ^ 1 << 63 ^ 1 << 5, first ^ 1 << 63 ^ 0b11110, first ^ 2 ** 64 - 1}
        prints |= {first ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5, 6)}
    for other in (5, 40):  # nothing else joins these two
        alone = rng.getrandbits(64)
        prints |= {alone, alone ^ 1 << 63 ^ 1 << other}
    signed = [(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints]
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.near_links(spark.createDataFrame(signed, "fp long")).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == smallest_reachable({p: p for p in prints})


def test_masks_cover_every_difference():
    masks, rng = simhash.covering_masks(list(range(64)), 3), random.Random(2)
    assert len(masks) == 15
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & changed for mask in masks)


def test_each_group_keeps_one_document(spark):
    texts = ["one two three four", "five six seven eight nine", "red green blue", "a b c d e f g", "last words of all"]
    ids = [7, 7, None, None, 3]
    rows = [*zip(ids, texts), (7, texts[0]), (None, texts[3]), (9, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in got) == sorted(zip(texts, [7, 7, 9, 0, 3]))


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
