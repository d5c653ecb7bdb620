"""Token ids, their files and packed sequences against the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm.packing import pack, packing_plan, token_pieces
from shopstream.llm.token_files import read_token_files, write_token_files
from shopstream.llm.tokenizing import WordCachingEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def odd_texts(n: int = 400) -> list[str]:
    """Made-up texts of words, marks and white space in every order."""
    rng = random.Random(5)
    bits = ["the", "The", "Straße", "été", "n't", "don't", "'s", "12", "3.5", ".", ",", "!!", "%%%", "|", "_", "\n", " ",
            "  ", "\t", "\r\n", "\0", " ", " ", "　", "\x1c", "<|endoftext|>", "<|EndOfText|>", "é", "́", "日本語", "🙂", "ΟΔΟΣ"]
    return ["", " ", "a", *("".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randrange(30)))
                            for _ in range(n))]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("cached", [10, 100_000])
def test_cached_words_change_nothing(name, cached):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    texts, encoder = odd_texts(), WordCachingEncoder(path, cached)
    for at in range(0, len(texts), 40):
        got = encoder.encode(texts[at:at + 40])
        want = [e.ids for e in plain.encode_batch(texts[at:at + 40], add_special_tokens=False)]
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == want


@pytest.mark.parametrize("name", FILES)
def test_white_space_between_known_words_needs_no_tokenizer(monkeypatch, name):
    encoder = WordCachingEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.encode(["One  line, \t of\n text"])
    given = []
    monkeypatch.setattr(encoder, "_encode", lambda texts: given.extend(texts) or [b""] * len(texts))
    encoder.encode(["One  line, \t of\n text", "One, \t of of  line\n text"])
    assert given == []


def expected_ids(name, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_files_give_back_every_document_in_order(spark, tmp_path):
    texts = [*odd_texts(60), None]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3),
                      str(tmp_path / "files"), path)
    got = read_token_files(spark, str(tmp_path / "files")).orderBy("key").collect()
    want = list(zip([r[0] for r in rows], expected_ids(FILES[0], texts)))[::-1]
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(len(w) for _, w in want)])[:-1].tolist()


def test_files_of_an_empty_table_and_a_missing_key(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    write_token_files(spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string"),
                      str(tmp_path / "some"), path)
    assert sorted(str(r.key) for r in read_token_files(spark, str(tmp_path / "some")).collect()) == ["1", "1", "None"]


def test_pieces_fill_sequences_without_gaps(spark):
    texts = [*odd_texts(80), None, "word " * 500, "word " * 500]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    placed = pack(token_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]), capacity=64), 64).collect()
    by_text, sequences = {}, {}
    for r in sorted(placed, key=lambda r: (r.key, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(by_text.setdefault(r.key, [])) and r.length == len(ids) <= 64
        by_text[r.key] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [by_text[i] for i in range(len(texts))] == expected_ids(FILES[1], texts)
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))]).tolist()
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    total = sum(map(len, by_text.values()))
    assert len(sequences) <= 1.05 * total / 64 + 1


def test_plan_meets_the_least_number_of_sequences():
    plan = packing_plan({6: 30, 4: 30, 5: 20, 10: 7}, 10)
    assert plan.drop_duplicates("first_sequence")["sequences"].sum() == 47
    assert packing_plan({}, 10).empty
