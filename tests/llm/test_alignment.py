"""Aligned tokens against a brute-force count over every link of every document."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstream.llm import alignment

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts of words, marks, foreign letters and long runs, with odd rows."""
    rng = random.Random(seed)
    bits = ["the ", "The", "Straße ", "été", "n't", " 12", "3.5", ".", "!!", "%%%", "\n", " ", "  ", "\t", "日本語", "🙂",
            "<|endoftext|>", "</s>", "=" * 7, "thonering ", "ering", "ﬁ", "▁", "\x00", "\x85", " ", "é", "ا", "²"]
    texts = ["".join(rng.choice(bits[:rng.choice([12, 18, len(bits)])]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    return [*texts, None, "", " ", "=" * 3001 + "a", "the " * 500, texts[0], texts[0]]


def brute_force(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    a_tokenizer, b_tokenizer = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_tokenizer.encode_special_tokens = True
    a_bytes = {i: t for t, i in alignment.byte_level_tokens(BYTE_LEVEL).items()}
    piece = lambda i: (bytes([int(b_tokenizer.id_to_piece(i)[3:5], 16)]) if b_tokenizer.is_byte(i)
                       else b_tokenizer.id_to_piece(i).replace("▁", " ").encode())
    found = []
    for text in texts:
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokenizer.encode(text or "")
        parts = [a_bytes[i] for i in a], [piece(i) for i in b]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            found.append([])
            continue
        ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
        groups, low = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, at) if low < e <= end] for ids, at in zip((a, b), ends)])
            low = end
        found.append(groups)
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for groups in found]
    documents = Counter(pair for pairs in links for pair in set(pairs))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = []
    for i, (groups, pairs) in enumerate(zip(found, links)):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        rows.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(pairs),
                     sum(documents[p] == highest[p[0]] for p in pairs), sum(documents[p] for p in pairs),
                     hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return rows, Counter({p: (n, sum(pairs.count(p) for pairs in links)) for p, n in documents.items()})


@pytest.mark.parametrize("links", [200, 3_000_000])
def test_equals_brute_force(spark, monkeypatch, links):
    texts = made_up_texts(3)
    rows, pairs = brute_force(texts)
    monkeypatch.setattr(alignment, "BLOCK_LINKS", links)
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id int, text string, pair int, block int")
    aligned = alignment.align_documents(frame.coalesce(2), BYTE_LEVEL, PIECES, keep_groups=True)
    got = sorted(alignment.alignment_scores(aligned).select(
        "key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups").collect())
    assert [tuple(r) for r in got] == rows
    assert sum(r[1] == 0 for r in rows) < len(rows) / 2
    assert {(r.a, r.b): (r.documents, r.links) for r in alignment.pair_counts(aligned).collect()} == dict(pairs)


def test_pairs_of_many_documents_become_bitmaps(spark):
    frame = spark.range(9000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the the the', 'the') AS text").coalesce(1)
    aligned = alignment.align_documents(frame, BYTE_LEVEL, PIECES)
    got = alignment.alignment_scores(aligned).groupBy("n_links", "n_best", "count_sum").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1, 9000, 6000), (3, 3, 27000, 3000)]
    assert aligned.where(f"length(documents) = {alignment.BITMAP}").count() > 0


def test_rows_without_keys_or_texts(spark):
    frame = spark.createDataFrame([(None, None), (None, "the"), (1, "the"), (1, "the")], "doc_id long, text string")
    got = alignment.alignment_scores(alignment.align_documents(frame, BYTE_LEVEL, PIECES)).collect()
    assert sorted((r.key or 0, r.n_links, r.count_sum) for r in got) == [(0, 0, 0), (0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert alignment.alignment_scores(alignment.align_documents(frame.limit(0), BYTE_LEVEL, PIECES)).count() == 0
