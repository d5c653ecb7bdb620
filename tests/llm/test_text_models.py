"""Quality rules, language, toxicity and credentials on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from shopstream.llm.credentials import find_candidates, mask_credentials, scan_credentials
from shopstream.llm.language import learn_languages, predict_languages
from shopstream.llm.quality import COMMON_WORDS, judge_quality, measure_quality
from shopstream.llm.toxicity import learn_examples, score_toxicity, terms
from shopstream.sinks.tables import stage

ODD = [None, "", " \n\t", "12 34 %%", "a" * 50_000, " "]


def prose(lang, n, rng, extra=()):
    """Made-up sentences of common words and invented ones."""
    endings = {"en": "ing", "fr": "ment", "de": "keit", "es": "ado"}[lang]
    made = ["".join(rng.choice("abdelmnorst") for _ in range(4)) + endings for _ in range(n)]
    return " ".join(rng.choice([w, rng.choice(COMMON_WORDS[lang]), *extra]) for w in made)


def corpus(spark, extra=()):
    rng = random.Random(8)
    texts = [(lang, prose(lang, 150, rng)) for _ in range(20) for lang in COMMON_WORDS] + [("en" if "%%% " in (t or "") else None, t) for t in [*ODD, *extra]]
    return spark.createDataFrame([(i, t, lang, 1, 1) for i, (lang, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string, kept int, score int"), texts


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    lines = "\n".join(["one two three", "one two three", " ", " ", "four five"])
    rows, texts = corpus(spark, [lines, "ab " * 60, "".join(f"{w}%%% " for w in prose("en", 150, rng).split())])
    got = {r.doc_id: r for r in judge_quality(stage(measure_quality(rows), "measures")).collect()}
    assert len(got) == len(texts)
    for i, (lang, text) in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for a in range(len(words) - 2) if windows[tuple(words[a:a + 3])] > 1 for j in (a, a + 1, a + 2)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
        assert i >= 80 or r.kept
    assert not got[len(texts) - 1].kept


def test_languages_of_unseen_texts(spark):
    rows, _ = corpus(spark)
    model = learn_languages(rows)
    rng = random.Random(99)
    new = [(i, prose(lang, 30, rng), lang) for i, lang in enumerate([*COMMON_WORDS] * 10)]
    got = {r.key: r for r in predict_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in new)
    odd = {r.key: r.lang_pred for r in predict_languages(rows, model).collect()}
    assert [odd[80 + i] for i in (0, 1, 2, 3, 5)] == ["und"] * 5 and odd[84] in COMMON_WORDS
    assert [lang for lang, _ in model.predict(["½ ² ①", "² x"])] == ["und", next(model.predict(["x"]))[0]]
    # Rare words are kept as well, and one of 200,000 letters is cut into its groups.
    long = learn_languages(spark.createDataFrame([(1, "zyx " + "ab" * 100_000, "en"), (2, "wvu", "fr")],
                                                 "doc_id long, text string, lang string"))
    assert {"zyx", "wvu", "ab" * 100_000} == set(long.words) and {"<zyx>", "ababa", "babab"} <= set(long.groups[5][0])
    nothing = learn_languages(rows.limit(0))
    assert {r.lang_pred for r in predict_languages(rows, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_sample(spark):
    rng = random.Random(3)
    rows = [(i, prose("es" if i % 100 == 0 else "en", 30, rng), "es" if i % 100 == 0 else "en") for i in range(2000)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=60)
    new = spark.createDataFrame([(i, prose("es", 30, rng)) for i in range(10)], "doc_id long, text string")
    assert {r.lang_pred for r in predict_languages(new, model).collect()} == {"es"}
    everything = {w for _, t, lang in rows if lang == "es" for w in t.lower().split()}
    assert everything <= set(model.words)


@pytest.fixture(scope="module")
def labelled(spark):
    # Invented insults stand for toxic words.
    rng = random.Random(21)
    rows = [(i, prose("en", 60, rng, ("blorp", "snark") if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_are_near_toxic_examples(spark, labelled):
    index = learn_examples(labelled.where("doc_id < 200"), labelled.where("doc_id < 200"))
    found = {r.key: r for r in score_toxicity(labelled, index).collect()}
    assert all((found[r.doc_id].score >= 0.5) == bool(r.toxic) for r in labelled.collect())
    assert found[250].evidence and all(k % 5 == 0 for k in found[250].evidence)
    # The search finds what comparing with every example finds.
    vectors = {int(k): v for k, v in ((r.doc_id, index.vector(terms(r.text))) for r in labelled.where("doc_id < 200").collect()) if v}
    query = index.vector(terms(labelled.where("doc_id = 250").first().text))
    cosines = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors.values()), reverse=True)
    near = [n for n, _ in index.nearest(terms(labelled.where("doc_id = 250").first().text))]
    assert near == pytest.approx(cosines[:len(near)])
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(r.score < 0.5 for r in score_toxicity(odd, index).collect())
    assert score_toxicity(odd, learn_examples(labelled.limit(0), labelled.limit(0))).count() == len(ODD)


def test_rare_toxic_words_are_known(spark):
    # Invented insults: each stands in three examples only, too few for a sure sign alone.
    rng = random.Random(5)
    insults = ["".join(rng.choice("ghjkqvwz") for _ in range(9)) for _ in range(20)]
    rows = [(i, prose("en", 40, rng) + f" {insults[i % 20]}" * 3 * (i < 80), int(i < 80)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = texts.where("doc_id >= 20")
    index = learn_examples(known, known)
    assert len(index.keys) == 380
    found = {r.key: r for r in score_toxicity(texts.where("doc_id < 20"), index).collect()}
    assert all({i + 20, i + 40, i + 60} <= set(found[i].evidence[:3]) and found[i].score >= 0.5 for i in range(20))


def test_credentials_are_found_and_masked(spark):
    # All keys here are made up for the test.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 2)) + "a1"
    secrets = [key(40) for _ in range(40)]
    texts = [f'Antidisestablishment words and token = "{s}" then 1234567890123456 /usr/local/lib/python' for s in secrets]
    rows = spark.createDataFrame([*enumerate([*texts, texts[0], *ODD])], "doc_id long, text string").selectExpr("*", "1 AS value")
    found = stage(scan_credentials(rows), "found")
    got = found.collect()
    assert sorted(r.value for r in got) == sorted([*secrets, secrets[0]])
    assert all(r.start == texts[r.key % 40].index(r.value) for r in got)
    masked = {r.doc_id: r.text for r in mask_credentials(rows, found).collect()}
    assert masked[0] == texts[0].replace(secrets[0], "[credential]") and masked[41] is None and len(masked) == 41 + len(ODD)


def test_candidates_of_any_length_and_marks(spark):
    # All credentials here are made up for the test.
    texts = ['password = "S3cr3t!pw".', "postgres://maria:Tr0ub4dor&3@db.example.com/shop", "mailto:maria@example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.key, r.start, r.value) for r in find_candidates(rows).collect()}
    assert got == {(0, 12, "S3cr3t!pw"), (1, 17, "Tr0ub4dor&3")}


def test_short_passwords_are_found_whatever_else_the_table_holds(spark):
    # All credentials here are made up for the test.
    texts = ['Then set password = "S3cr3t!pw" and go on', "Read from postgres://maria:Tr0ub4dor&3@db.example.com/shop today",
             "secret_key: q7Rk2mZx9LpVt4WbYh8NcJ5sDf3GaE6uQ1iOoP0T", "The secret: it was hidden in the garden", "mailto:maria@example.com"]
    for chosen in (range(5), [2]):
        rows = spark.createDataFrame([(i, texts[i]) for i in chosen], "doc_id long, text string")
        got = {(r.key, r.value) for r in scan_credentials(rows).collect()}
        want = {(0, "S3cr3t!pw"), (1, "Tr0ub4dor&3"), (2, texts[2].split()[1])}
        assert got == {x for x in want if x[0] in chosen}
