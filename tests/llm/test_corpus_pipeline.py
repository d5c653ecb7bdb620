"""Every stage of the pipeline on small made-up documents, with odd rows and clashing columns."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopstream.llm.quality import COMMON_WORDS

#: Columns that operators also use for their own results.
CLASHING = ["key", "text_hash", "count", "size", "target", "copies", "n_words", "kept", "measures", "row", "start"]


def prose(words: int, rng: random.Random) -> str:
    made_up = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9))) for _ in range(words)]
    return " ".join(rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.5 else w for w in made_up) + "."


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    texts = [prose(120, rng) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1], "too short", "again and again " * 60, None, "", " "]
    # A made-up credential, whose value is also part of an ordinary word.
    texts += [f"{prose(60, rng)} password = 'un1ted9!' {prose(60, rng)} reun1ted9!x"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return frame.selectExpr("*", *[f"'own' AS {name}" for name in CLASHING])


def rows_of(stage, spark, docs):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[name] == "own" for r in rows for name in CLASHING)
    return rows


def test_quality_rules_drop_short_and_repeated_texts(spark, documents):
    kept = {r.doc_id for r in rows_of(corpus_pipeline.quality_rules, spark, documents)}
    assert kept == {*range(63), 68}


def test_one_document_of_each_group_stays(spark, documents):
    kept = sorted(r.doc_id for r in rows_of(corpus_pipeline.near_duplicates, spark, documents))
    # Null, empty and blank texts are one group.
    assert kept == [*range(60), 63, 64, 65, 68]


def test_credentials_are_masked_where_they_stand(spark, documents):
    before = {r.doc_id: r.text for r in documents.collect()}
    after = {r.doc_id: (r.text, r.n_chars) for r in rows_of(corpus_pipeline.credentials, spark, documents)}
    changed = {i for i, t in before.items() if after[i][0] != t}
    assert changed == {68}
    assert after[68][0] == before[68].replace("'un1ted9!'", "'[credential]'", 1) and after[68][1] == len(after[68][0])


def test_sources_meet_their_weights(spark, documents):
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    rows = rows_of(corpus_pipeline.source_weights, spark, documents)
    total = words(documents.collect())
    shares = {s: words([r for r in rows if r.source == s]) / total for s in ("s0", "s1", "s2")}
    assert abs(words(rows) - total) < 0.05 * total and shares["s0"] > 1.8 * shares["s1"] > 2.5 * shares["s2"]


def test_packed_sequences_hold_every_document(spark, documents):
    pieces = corpus_pipeline.packed_sequences(spark, documents, "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in documents.collect()}
    assert {p.doc_id: p.length for p in pieces} == lengths


def test_all_stages_on_stored_and_empty_tables(spark, documents, tmp_path):
    for name, rows in (("some", documents), ("none", documents.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert {"doc_id", "sequence_id", "offset"} <= set(found.columns) and found.isEmpty() == (name == "none")
