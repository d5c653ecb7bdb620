"""Remove passages that an earlier document holds, found by difference-cover anchors.

Only words at the places of a difference cover, counted modulo its period, start an
anchor: a hash of the next few words.  For any two places there is a shift below the
period that takes both onto the cover, so two equal passages always share an anchor at
the same distance from their starts, though only a fifth of all places is hashed.

Shared anchors are then extended to all words that a passage around them can reach.
Documents that agree on the whole stretch are settled at once, however many there are.
One document of every distinct stretch goes on, and there passages are compared one by
one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstream.sinks.tables import remove_staged, stage

#: Difference covers by period: every number is the difference of two members, modulo the period.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
#: Stands for a null key, which comes before all others.
NO_KEY = -(2 ** 63)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_hashes(text: bytes, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every word, with a bounded part of the text split at a time."""
    parts, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        space = _SPACE.search(text, at + block)
        end = space.start() if space else len(text)
        words = text[at:end].split()
        parts.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        at = end
    return np.concatenate(parts)


def _mixed(a: np.ndarray, b: np.ndarray, turn: int) -> np.ndarray:
    x = a * _PRIMES[turn] ^ b * _PRIMES[turn + 1]
    x ^= x >> np.uint64(29)
    x *= _PRIMES[turn]
    return x ^ x >> np.uint64(32)


def window_hashes(words: np.ndarray, size: int, turn: int = 0) -> np.ndarray:
    """Hashes of all windows of ``size`` words; ``turn`` 0 and 1 give independent ones."""
    hashes, width = words, 1
    while width < size:
        step = min(width, size - width)
        hashes = _mixed(hashes[:-step], hashes[step:], turn)
        width += step
    return hashes


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a text's word hashes, each with the stretch that windows around it reach.

    Returns the anchor's hash, the stretch's hash, its first window and how many windows
    it holds.  A text under ``length`` words has none.
    """
    period = max(p for p in COVERS if p <= max(1, 2 * length // 3))
    if len(words) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    short, whole = window_hashes(words, length - period + 1), window_hashes(words, length)
    places = np.arange(0, len(short), period)[:, None] + np.array(COVERS[period])
    places = places[places < len(short)]
    first, last = np.maximum(places - period + 1, 0), np.minimum(places, len(whole) - 1)
    shape = ((places - first) * length + last - first).astype(np.uint64)
    stretch = _mixed(_mixed(whole[first], whole[last], 0), shape, 1)
    return short[places].view(np.int64), stretch.view(np.int64), first, last - first + 1


def _collected(parts: Iterator[tuple[dict, list[np.ndarray]]], schema: pa.Schema, rows: int = 100_000
               ) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows from each text's values: same for all of its rows, then arrays."""
    same, arrays, held = [], [], 0

    def batch() -> pa.RecordBatch:
        sizes = [len(a[0]) for a in arrays]
        at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        fixed = [pa.array([s[name] for s in same], schema.field(name).type).take(at) for name in same[0]]
        return pa.RecordBatch.from_arrays([*fixed, *map(pa.array, map(np.concatenate, zip(*arrays)))], schema=schema)

    for values, found in parts:
        if len(found[0]):
            same.append(values)
            arrays.append(found)
            held += len(found[0])
        if held >= rows:
            yield batch()
            same, arrays, held = [], [], 0
    if held:
        yield batch()


def _schema(*names: str) -> tuple[pa.Schema, str]:
    return pa.schema([(n, pa.int64()) for n in names]), ", ".join(f"{n} long" for n in names)


def known_windows(documents: DataFrame, length: int = 50) -> DataFrame:
    """Windows of ``length`` words that also start in a document of a smaller key.

    ``documents`` has ``key``, ``text_hash`` and ``text`` (binary).  Returns ``key``,
    ``text_hash``, ``start`` (a word's number) and ``starts``: so many windows in a row.
    """
    anchor_rows, anchor_type = _schema("key", "text_hash", "anchor", "stretch", "start", "starts")
    window_rows, window_type = _schema("key", "text_hash", "first", "second", "start")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _collected((({"key": key.as_py(), "text_hash": text_hash.as_py()},
                                anchors(word_hashes(text.as_py()), length))
                               for batch in batches for key, text_hash, text in zip(*batch.columns)), anchor_rows)

    def windows(row: dict) -> tuple[dict, list[np.ndarray]]:
        words = word_hashes(row["text"])
        wanted = np.zeros(len(words) - length + 2, np.int64)
        for s in row["stretches"]:
            wanted[s["start"]] += 1
            wanted[s["start"] + s["starts"]] -= 1
        at = np.flatnonzero(np.cumsum(wanted))
        return ({"key": row["key"], "text_hash": row["text_hash"]},
                [*(window_hashes(words, length, turn)[at].view(np.int64) for turn in (0, 1)), at])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _collected((windows(row.as_py()) for batch in batches for row in batch.to_struct_array()), window_rows)

    order = F.coalesce("key", F.lit(NO_KEY))
    span = [F.min(order).alias("least"), F.max(order).alias("most")]
    found = stage(documents.select("key", "text_hash", "text").mapInArrow(split, anchor_type), "passage-anchors")
    # Stored first, so that a join on an anchor that many texts share can be split.
    again = stage(found.groupBy("anchor").agg(*span).where("least < most").select("anchor"), "passage-again")
    shared = stage(found.join(again, "anchor", "left_semi"), "passage-shared")
    remove_staged(found)
    kinds = stage(shared.groupBy("anchor", "stretch").agg(*span), "passage-stretches")
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("mixed"))
    known = stage(kinds.join(mixed, "anchor", "left").where("mixed OR least < most")
                  .select("anchor", "stretch", "least"), "passage-kinds")
    judged = stage(shared.join(known, ["anchor", "stretch"])
                   .select("key", "text_hash", "start", "starts", (order > F.col("least")).alias("settled")), "passage-judged")
    stretches = judged.where("NOT settled").groupBy("key", "text_hash").agg(
        F.collect_set(F.struct("start", "starts")).alias("stretches"))
    one_by_one = stage(documents.join(stretches, _same(documents, stretches))
                       .select(documents["key"], documents["text_hash"], "text", "stretches")
                       .mapInArrow(compare, window_type), "passage-windows")
    earlier = stage(one_by_one.groupBy("first", "second").agg(*span).where("least < most").drop("most"), "passage-earlier")
    late = one_by_one.join(earlier, ["first", "second"]).where(order > F.col("least"))
    return judged.where("settled").drop("settled").union(
        late.select("key", "text_hash", "start", F.lit(1).cast("long")))


def _same(a: DataFrame, b: DataFrame):
    return a["key"].eqNullSafe(b["key"]) & a["text_hash"].eqNullSafe(b["text_hash"])


def remove_known_passages(documents: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the words of passages that a document of a smaller key holds too.

    Words are runs of anything but ASCII white space, and a passage is ``length`` words in
    a row.  Passages are judged on the input, so the document of the smallest key keeps all
    of it.  Returns ``key``, ``n_words`` (of the input), ``spans`` (what was removed: runs of
    words with ``start`` and ``end``) and ``kept`` (binary: the other words, joined by one
    space).  A null or empty text has no words.  Null keys come before all others.  Rows that
    share a key are all kept and don't count as earlier than each other.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = known_windows(rows, length).groupBy("key", "text_hash").agg(
        F.collect_set(F.struct("start", "starts")).alias("found"))

    def remove(row: dict) -> dict:
        words, spans = row["text"].split(), []
        for s in sorted(row["found"] or [], key=lambda s: s["start"]):
            end = s["start"] + s["starts"] + length - 1
            if spans and s["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": s["start"], "end": end})
        edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(words)]
        kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
        return {"key": row["key"], "n_words": len(words), "spans": spans, "kept": b" ".join(kept)}

    def remove_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500).to_struct_array()
                yield pa.RecordBatch.from_pylist([remove(row.as_py()) for row in part], schema=result)

    result = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return (rows.join(found, _same(rows, found), "left").select(rows["key"], "text", "found")
            .mapInArrow(remove_all, "key long, n_words long, spans array<struct<start: long, end: long>>, kept binary"))
