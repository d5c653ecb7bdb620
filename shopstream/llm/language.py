"""Predict the language of texts: known words first, shorter and shorter letter groups else.

A word of the training texts counts by its log frequency in each language.  An unseen
word falls back to its groups of five letters; if the model knows none of them, to
those of four, and so on down to single letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import letter_words, sampled_evenly
from shopstream.sinks.tables import stage

#: Longest group of letters, and texts whose words are looked up together.
LONGEST_GROUP, TEXTS = 5, 2_000


def letter_groups(word: str, n: int) -> list[str]:
    """Groups of ``n`` letters of a word with a mark at either end."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and letter groups, a column for each language."""

    def __init__(self, counts: pa.Table):
        """``counts``: ``lang``, ``size`` (letters of a group, 0 for a whole word), ``term`` and ``n``, each term once."""
        self.languages = sorted(pc.unique(counts["lang"]).to_pylist())
        self.words, self.word_table = self._log_shares(counts, 0)
        self.groups = {n: self._log_shares(counts, n) for n in range(LONGEST_GROUP, 0, -1)}

    def _log_shares(self, counts: pa.Table, size: int) -> tuple[dict[str, int], np.ndarray]:
        counts = counts.filter(pc.equal(counts["size"], size)).combine_chunks()
        terms = pa.concat_arrays(counts["term"].chunks or [pa.array([], pa.string())]).dictionary_encode()
        columns = pc.index_in(counts["lang"], pa.array(self.languages, counts["lang"].type)).to_numpy()
        table = np.full((len(terms.dictionary), len(self.languages)), 0.5)
        table[terms.indices.to_numpy(), columns] += counts["n"].to_numpy()
        return {t: i for i, t in enumerate(terms.dictionary.to_pylist())}, np.log(table / table.sum(0))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: as a whole if known, else the mean of its longest known groups."""
        out = np.zeros((len(words), len(self.languages)))
        known = [i for i, w in enumerate(words) if w in self.words]
        out[known] = self.word_table[[self.words[words[i]] for i in known]]
        unseen = [i for i, w in enumerate(words) if w not in self.words]
        for n, (places, table) in self.groups.items():
            owners, found, later = [], [], []
            for i in unseen:
                at = [places[g] for g in letter_groups(words[i], n) if g in places]
                if at:
                    found += at
                    owners.append((i, len(at)))
                else:
                    later.append(i)
            if owners:
                rows, sizes = np.array(owners).T
                out[rows] = np.add.reduceat(table[found], np.cumsum(sizes) - sizes) / sizes[:, None]
            unseen = later
        return out

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language of each text and its share of the evidence."""
        counted = [Counter(letter_words(t)) for t in texts]
        places = {w: i for i, w in enumerate(set().union(*counted))}
        scores = self.word_scores(list(places))
        for words in counted:
            # Signs such as ½ count as word characters, but aren't letters.
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                yield "und", 0.0
                continue
            times = np.fromiter(words.values(), np.float64, len(words))
            total = times @ scores[[places[w] for w in words]]
            odds = np.exp((total - total.max()) / np.sqrt(times.sum()))
            yield self.languages[int(total.argmax())], float(1 / odds.sum())


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    documents: int = 20_000) -> LanguageModel:
    """Count all words, and the letter groups in them, of at most about ``documents`` labelled texts.

    Common languages are sampled down to one size, so that rare ones are read whole.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter = Counter()
            for language, content in zip(frame["lang"], frame["text"]):
                found.update((language, w) for w in letter_words(content))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    rows = sampled_evenly(labelled.where(F.col(lang).isNotNull()), F.col(key), lang, documents)
    words = stage(rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
                  .mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
                  "language-words")

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter = Counter()
            for language, word, n in zip(frame["lang"], frame["word"], frame["n"]):
                for size in range(1, LONGEST_GROUP + 1):
                    for group in letter_groups(word, size):
                        found[language, size, group] += n
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "size", "term", "n"])

    groups = (words.mapInPandas(split, "lang string, size int, term string, n long")
              .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")))
    return LanguageModel(words.select("lang", F.lit(0).alias("size"), F.col("word").alias("term"), "n").union(groups).toArrow())


def predict_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Texts that are null or have no letters get ``und`` and score 0, as all do when
    nothing was learned.  Ties go to the first language in code-point order.  Rows that
    share a key are all scored, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [x for at in range(0, len(frame), TEXTS) for x in shared.value.predict(frame["text"][at:at + TEXTS])]
            yield pd.DataFrame({"key": frame["key"].astype("Int64"), "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInPandas(predict, "key long, lang_pred string, score double"))
