"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph.

Every word starts one edge: the longest gram from there, up to ``longest`` words, or what
its piece leaves.  An edge joins two nodes, its grams without the last and without the
first word.  Only edges are counted over the corpus.  How often a shorter phrase occurs
follows from them: what flows out of its node along longer edges, and the edges that end
there because their piece does.  Where all the flow of a node goes on into one neighbour
the path isn't branched, and only its longest phrase is kept.

Most edges can't matter, as their words rarely meet.  Words, pairs and triples of words
are first counted in a table of hash buckets whose size is bounded.  A phrase that is
frequent enough has none of them in a bucket below the threshold, so edges are cut there
without loss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstream.sinks.tables import stage

#: Parts of a language that are ranked on their own first.
PARTS = 64
#: Buckets counted together, and the least and most buckets, as powers of two.
SLICE, FEWEST, MOST = 1 << 16, 16, 27
#: Ends a piece; no byte of a text in UTF-8 has this value.
END = b"\xff"
_TURN = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)


def piece_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, and ``END`` between its pieces."""
    return (text or "").encode().translate(_LETTERS).replace(END, b" \xff ").split()


class _Words:
    """Words of some texts one after another, with buckets of one, two and three words from each."""

    def __init__(self, texts: list[str | None], languages: list[str], buckets: int):
        split = [piece_words(t) + [END] for t in texts]
        self.words = [w for words in split for w in words]
        hashes = np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))
        seeds = np.array([xxh64_intdigest(name.encode()) for name in languages], np.uint64)
        hashes = (hashes ^ np.repeat(seeds, [*map(len, split)])) * _TURN
        self.inside = np.fromiter((w != END for w in self.words), bool, len(self.words))
        pairs = (hashes[:-1] ^ hashes[1:] >> np.uint64(7)) * _TURN
        triples = (pairs[:-1] ^ hashes[2:] >> np.uint64(9)) * _TURN
        joined = self.inside[:-1] & self.inside[1:]
        #: For each number of words, where so many stand in one piece.
        self.held = [self.inside, joined, joined[:-1] & joined[1:]]
        self.buckets = [(h >> np.uint64(20) & np.uint64(buckets - 1)).astype(np.int64) for h in (hashes, pairs, triples)]


def _parts(batch: pa.RecordBatch, size: int = 2_000_000) -> Iterator[tuple[list, list]]:
    """Texts and languages of a batch, some 2 MB at a time."""
    texts, languages, held = [], [], 0
    for text, language in zip(batch.column("text"), batch.column("lang")):
        texts.append(text.as_py())
        languages.append(language.as_py())
        held += len(texts[-1] or "")
        if held >= size:
            yield texts, languages
            texts, languages, held = [], [], 0
    if texts:
        yield texts, languages


def frequent_buckets(documents: DataFrame, least: int, buckets: int) -> np.ndarray:
    """For every bucket, whether what it counts occurs ``least`` times or more."""
    kind = np.min_scalar_type(2 * least)
    size = min(SLICE, buckets) * kind.itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, kind)
        for batch in batches:
            for texts, languages in _parts(batch):
                w = _Words(texts, languages, buckets)
                found, times = np.unique(np.concatenate([b[held] for b, held in zip(w.buckets, w.held)]),
                                         return_counts=True)
                counts[found] = np.minimum(counts[found] + times, least)
        slices = counts.reshape(-1, min(SLICE, buckets))
        some = np.flatnonzero(slices.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([pa.compress(slices[i].tobytes(), "zstd", asbytes=True) for i in some], pa.binary())],
                                         ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                new = np.frombuffer(pa.decompress(counts.as_buffer(), size, "zstd"), kind)
                total[at] = np.minimum(total.get(at, 0) + new, least).astype(kind)
        bits = [np.packbits(t == least).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(bits, pa.binary())], ["slice", "bits"])

    # At most one bit for each bucket comes to the driver.
    found = (documents.mapInArrow(count, "slice long, counts binary").repartition("slice")
             .mapInArrow(add, "slice long, bits binary").collect())
    frequent = np.zeros((buckets // min(SLICE, buckets), min(SLICE, buckets)), bool)
    for row in found:
        frequent[row["slice"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
    return frequent.ravel()


def gram_edges(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """How often each edge occurs in a language: ``lang``, ``gram`` and ``n``.

    Words that can't be part of a frequent phrase are counted together, without a gram.
    """
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 << min(max(int(size // 64).bit_length(), FEWEST), MOST)
    frequent = np.packbits(frequent_buckets(documents, least, buckets))
    shared = documents.sparkSession.sparkContext.broadcast(frequent)
    kind = pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())])

    def edges(texts: list[str | None], languages: list[str]) -> pa.RecordBatch:
        w = _Words(texts, languages, buckets)
        often = lambda at: shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
        single, double, triple = (np.append(held & often(b), np.zeros(longest, bool)) for b, held in zip(w.buckets, w.held))
        start = np.flatnonzero(single)
        alive = double[start]
        reach = alive.astype(np.int64)
        for step in range(longest - 2):
            alive = alive & triple[start + step]
            reach += alive
        line = b" ".join(w.words)
        ends = np.cumsum(np.fromiter(map(len, w.words), np.int64, len(w.words)) + 1)
        begins = np.append(0, ends[:-1])
        cut = [line[a:b] for a, b in zip(begins[start].tolist(), (ends[start + reach] - 1).tolist())]
        counts = Counter(cut)
        rare = int(w.inside.sum()) - len(start)
        return pa.RecordBatch.from_arrays([pa.repeat(languages[0], len(counts) + 1),
                                           pa.array([*counts, None], pa.binary()).cast(pa.string()),
                                           pa.array([*counts.values(), rare], pa.int64())], schema=kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, languages in _parts(batch):
                for name in dict.fromkeys(languages):
                    own = [t for t, l in zip(texts, languages) if l == name]
                    yield edges(own, [name] * len(own))

    found = stage(documents.mapInArrow(count, "lang string, gram string, n long")
                  .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "phrase-edges")
    shared.unpersist()
    return found


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """Phrases of every length that occur ``least`` times or more: ``lang``, ``phrase``, ``size`` and ``n``.

    A phrase's count is the flow through its node: all edges that begin with it.
    """
    words = F.split("gram", " ")
    nodes = F.transform(F.sequence(F.lit(1), F.size(words)), lambda k: F.struct(
        k.alias("size"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("phrase")))
    return (edges.where("gram IS NOT NULL").select("lang", F.explode(nodes).alias("node"), "n")
            .groupBy("lang", "node.phrase", "node.size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def ranked_phrases(counts: DataFrame, totals: DataFrame, best: int) -> DataFrame:
    """Score phrases by their lowest cut and keep the ``best`` of each language.

    ``counts`` is what ``phrase_counts`` returns, stored; ``totals`` has each language's
    words (``lang``, ``total``).
    """
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    # A node whose whole flow enters or leaves by one edge lies on an unbranched path.
    inner = counts.where("size > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")).distinct()
    whole = counts.where("size > 1").join(inner, ["lang", "phrase", "n"], "left_anti")
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    side = lambda column, count: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products may pass 64 bits.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", wide("a") * wide("total") * F.lit(1000).cast("decimal(4,0)"), wide("l") * wide("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    ranked = scored.groupBy("lang", "phrase", "a", "total").agg(lowest)
    first = lambda *within: F.row_number().over(Window.partitionBy("lang", *within).orderBy(
        F.desc("cut.score"), F.desc("a"), "phrase")).cast("long")
    # The best of each part first, so that no task ranks all phrases of a large language.
    some = (ranked.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", first("part"))
            .where(F.col("rank") <= best))
    return (some.withColumn("rank", first()).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def mine_phrases(documents: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Words lie between spaces and tabs, A-Z in lower case; phrases don't cross ``.,;:!?`` or
    the end of a line.  Cut in two, a phrase scores its count times all words of the language
    times 1000, divided by the counts of both parts, rounded down; its lowest cut counts.
    Phrases that only occur within a longer one of this length are left out.  Returns
    ``lang``, ``rank`` (from 1; ties by count, then by the phrase's bytes), ``phrase``, ``a``
    (its count), ``l`` and ``r`` (those of its parts), ``n`` (words of the language) and
    ``score``.  A null language is ``und``, a null text has no words, and repeated rows count
    as often as they stand there.
    """
    rows = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    edges = gram_edges(rows, least, longest)
    totals = edges.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked_phrases(stage(phrase_counts(edges, least), "phrase-counts"), totals, best)
