"""Score toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are all words and word beginnings of the examples.  Each weighs by its inverse
document frequency and by how far its presence depends on the label, so that texts are
near for what tells toxic from clean ones rather than for their subject or language.
Cosines with all examples are first summed in single precision, common terms by a
matrix product and rare ones by lists; whatever may be among the nearest is then
compared again in double precision.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import letter_words, sampled
from shopstream.sinks.tables import stage

#: Letters of a word's beginning, neighbours that vote, and texts compared together.
BEGINNING, NEIGHBOURS, TEXTS = 4, 15, 128
#: Share of the examples from which a term counts as common, and more than single precision can err.
COMMON, MARGIN = 0.05, 1e-4


def terms(text: str | None) -> dict[str, int]:
    """Times that each word, and each beginning of longer words (marked ``-``), occurs."""
    found = dict(Counter(letter_words(text)))
    for word, times in list(found.items()):
        if len(word) > BEGINNING:
            beginning = word[:BEGINNING] + "-"
            found[beginning] = found.get(beginning, 0) + times
    return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class NearestExamples:
    """Weighted TF-IDF vectors of labelled examples over all of their terms."""

    def __init__(self, examples: pa.Table):
        """``examples``: ``key``, ``label``, ``terms`` (distinct, joined by spaces) and ``times`` of each."""
        examples = examples.sort_by([(name, "ascending") for name in ("key", "terms")]).combine_chunks()
        self.keys = examples["key"].to_numpy()
        self.labels = examples["label"].to_numpy().astype(float)
        total, toxic = len(examples), float(self.labels.sum())
        #: Score where no example is near.
        self.base = toxic / total if total else 0.0
        self.sizes = pc.list_value_length(examples["times"]).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Terms are numbered in Arrow, so that only distinct ones become Python texts.
        split = pc.list_flatten(pc.split_pattern(examples["terms"].filter(pa.array(self.sizes > 0)), " "))
        numbered = pa.chunked_array(split, pa.string()).combine_chunks().dictionary_encode()
        self.places = {t: i for i, t in enumerate(numbered.dictionary.to_pylist())}
        self.columns = numbered.indices.to_numpy()
        rows = np.repeat(np.arange(total), self.sizes)
        held = np.bincount(self.columns, minlength=len(self.places))
        bad = np.bincount(self.columns, self.labels[rows], len(self.places))
        # Correlation of the table (term present or not) by (toxic or not).
        gap = np.abs(bad * (total - toxic) - (held - bad) * toxic)
        spread = np.sqrt(held * (total - held) * toxic * (total - toxic))
        depends = np.divide(gap, spread, out=np.zeros(len(gap)), where=spread > 0)
        self.weights = (np.log((1 + total) / (1 + held)) + 1) * depends
        times = pc.list_flatten(examples["times"]).to_numpy().astype(float)
        raw = (1 + np.log(times)) * self.weights[self.columns]
        lengths = np.sqrt(np.bincount(rows, raw * raw, total))
        self.values = (raw / np.where(lengths > 0, lengths, 1)[rows]).astype(np.float32)

    @cached_property
    def _by_term(self) -> tuple[np.ndarray, ...]:
        """Row of each common term (-1: rare), their matrix, and all terms' examples and weights in lists."""
        held = np.bincount(self.columns, minlength=len(self.places))
        common = np.flatnonzero(held > COMMON * len(self.keys))
        row = np.full(len(held), -1)
        row[common] = np.arange(len(common))
        owners = np.repeat(np.arange(len(self.keys), dtype=np.int32), self.sizes)
        matrix = np.zeros((len(common), len(self.keys)), np.float32)
        often = row[self.columns] >= 0
        matrix[row[self.columns[often]], owners[often]] = self.values[often]
        order = np.argsort(self.columns, kind="stable")
        return row, matrix, np.cumsum(held) - held, held, owners[order], self.values[order]

    @cached_property
    def _query(self) -> np.ndarray:
        return np.zeros(len(self.places))

    def _weighted(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights of a text's unit vector over the examples' terms."""
        columns = np.array([self.places.get(t, -1) for t in counts], np.int64)
        times = np.array(list(counts.values()), float)[columns >= 0]
        columns = columns[columns >= 0]
        raw = (1 + np.log(times)) * self.weights[columns]
        held = raw > 0
        return columns[held], raw[held] / np.sqrt((raw * raw).sum() or 1.0)

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        """Unit vector of a text over the examples' terms."""
        weights = dict(zip(*(x.tolist() for x in self._weighted(counts))))
        return {t: weights[self.places[t]] for t in sorted(counts) if self.places.get(t) in weights}

    def nearest(self, counts: dict[str, int]) -> list[tuple[float, int]]:
        """(cosine, place) of the nearest examples, ties to the smaller place."""
        return self.all_nearest([counts])[0]

    def all_nearest(self, texts: list[dict[str, int]]) -> list[list[tuple[float, int]]]:
        """What ``nearest`` gives for each of some texts."""
        row, matrix, *_ = self._by_term
        queries = [self._weighted(counts) for counts in texts]
        often = np.zeros((len(texts), len(matrix)), np.float32)
        for line, (columns, weights) in zip(often, queries):
            common = row[columns] >= 0
            line[row[columns[common]]] = weights[common]
        return [self._best(near, columns, weights) if len(columns) else []
                for near, (columns, weights) in zip(often @ matrix, queries)]

    def _best(self, near: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> list[tuple[float, int]]:
        """The nearest examples, given the part of all cosines that common terms make up."""
        row, _, starts, held, owners, values = self._by_term
        rare = row[columns] < 0
        begin, sizes = starts[columns[rare]], held[columns[rare]]
        lists = [slice(a, b) for a, b in zip(begin.tolist(), (begin + sizes).tolist())]
        if lists:
            parts = np.concatenate([values[x] for x in lists]) * np.repeat(weights[rare], sizes)
            near = near + np.bincount(np.concatenate([owners[x] for x in lists]), parts, len(near))
        last = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] if len(near) > NEIGHBOURS else 0.0
        places = np.flatnonzero((near > 0) & (near >= last - MARGIN))
        if not len(places):
            return []
        self._query[columns] = weights
        sizes = self.sizes[places]
        at = _ranges(self.starts[places], sizes)
        exact = np.add.reduceat(self.values[at] * self._query[self.columns[at]], np.cumsum(sizes) - sizes)
        self._query[columns] = 0
        order = np.argsort(-exact, kind="stable")[:NEIGHBOURS]
        return list(zip(exact[order].tolist(), places[order].tolist()))

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """Votes of each text's nearest examples weighted by cosine, and their keys."""
        for first in range(0, len(texts), TEXTS):
            for near in self.all_nearest([terms(t) for t in texts[first:first + TEXTS]]):
                weights, places = np.array([w for w, _ in near]), [at for _, at in near]
                votes = float(weights @ self.labels[places]) if near else 0.0
                yield (votes + 0.1 * self.base) / (float(weights.sum()) + 0.1), self.keys[places].tolist() if near else []


def learn_examples(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", most: int = 10_000) -> NearestExamples:
    """Index at most about ``most`` labelled documents over all of their terms."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [terms(t) for t in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "label": frame["label"], "terms": [" ".join(f) for f in found],
                                "times": [list(f.values()) for f in found]})

    known = (sampled(labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()), F.col(key), most)
             .select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"))
             .groupBy("key").agg(F.max("label").alias("label")))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
    return NearestExamples(rows.mapInPandas(split, "key long, label int, terms string, times array<int>").toArrow())


def score_toxicity(documents: DataFrame, index: NearestExamples, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``evidence`` (keys of the nearest examples) of every text.

    A text that shares no term with an example, such as a null or empty one, gets the
    share of toxic examples.  Rows that share a key are
    all scored, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = list(shared.value.scores(frame["text"].tolist()))
            yield pd.DataFrame({"key": frame["key"].astype("Int64"), "score": [f[0] for f in found],
                                "evidence": [f[1] for f in found]})

    scored = stage(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
                   .mapInPandas(score, "key long, score double, evidence array<long>"), "toxicity-scores")
    shared.destroy()
    return scored
