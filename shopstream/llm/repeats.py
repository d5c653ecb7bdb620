"""Remove long byte strings that occur more than once, by external induced suffix sorting.

Sorting every suffix of a corpus isn't needed to find its repeats.  Every string of
``length`` bytes has an anchor: its leftmost gram with the smallest hash.  Equal
strings have equal anchors at equal places, so starts are first split into runs that
share one anchor, and only runs whose anchor occurs again go on.  A run that occurs
again as a whole is settled by its hash.  What is left are the edges of repeats, in
shards by anchor: there suffixes are sorted by induction from right to left.  The
order of suffixes one byte further right, with the common prefix of neighbours, gives
the next order by one stable pass over a single byte each.  Those bytes lie on disk,
one column for each step, so a shard needs some 50 bytes of memory a run.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sinks.tables import remove_staged, stage

#: Bytes of a gram, and starts of a text that are looked at together.
GRAM, BLOCK = 32, 1 << 20


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def _window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``GRAM`` and of the ``length`` bytes from each place on, by doubling."""
    hashes, size, grams = data.astype(np.uint64) + np.uint64(1), 1, None
    while size < length:
        step = min(size, length - size)
        hashes = _mix(hashes[:-step], hashes[step:])
        size += step
        if size == GRAM:
            grams = hashes
    return grams, hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts with one anchor: its hash, the run's hash, first start, starts, bytes up to the anchor."""
    for at in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - at), at)
        grams, strings = _window_hashes(data, length)
        places = np.arange(len(grams), dtype=np.uint64)
        least = _sliding_min(grams >> np.uint64(32) << np.uint64(32) | places, length - GRAM + 1)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(start[1:], len(least))
        anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = _mix(_mix(strings[start], strings[end - 1]), ((end - start) * 1000 + anchor - start).astype(np.uint64))
        yield grams[anchor].view(np.int64), whole.view(np.int64), start + at, end - start, anchor - start


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minima of ``values[first..last]``, from minima over powers of two."""
    level = np.frexp(last - first + 1)[1] - 1
    out, table = np.empty(len(first), values.dtype), values
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            table = np.minimum(table[:-(1 << k - 1)], table[1 << k - 1:])
        on = level == k
        out[on] = np.minimum(table[first[on]], table[last[on] - (1 << k) + 1])
    return out


def repeated_starts(column, group: np.ndarray, low: np.ndarray, high: np.ndarray, length: int
                    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts whose next ``length`` bytes also start in another run of the group.

    Run ``i`` covers the places ``low[i]`` to ``high[i]``, last included, counted from
    its anchor, and ``column(place)`` gives every run's byte there.  Yields runs with
    the first and last place of consecutive repeated starts.
    """
    order, common = np.empty(0, np.int64), np.empty(0, np.int64)
    opened = np.full(len(group), np.iinfo(np.int64).min)
    by_end = np.argsort(high, kind="stable")
    ends = high[by_end]
    for place in range(int(high.max()), int(low.min()) - 2, -1):
        new = by_end[np.searchsorted(ends, place):np.searchsorted(ends, place, "right")]
        order, common = np.append(new, order), np.append(np.zeros(len(new), np.int64), common)
        over = order[low[order] > place]
        closed = over[opened[over] != np.iinfo(np.int64).min]
        if len(closed):
            yield closed, low[closed], opened[closed]
            opened[closed] = np.iinfo(np.int64).min
        on = np.flatnonzero(low[order] <= place)
        if not len(on):
            order, common = order[:0], common[:0]
            continue
        key = group[order[on]] * 256 + column(place)[order[on]]
        turn = np.argsort(key, kind="stable")
        key, at = key[turn], on[turn]
        same = np.flatnonzero(key[1:] == key[:-1]) + 1
        prefix = np.zeros(len(at), np.int64)
        prefix[same] = 1 + _range_min(common, at[same - 1] + 1, at[same])
        order, common = order[at], prefix
        repeated = np.maximum(common, np.append(common[1:], 0)) >= length
        was = opened[order] != np.iinfo(np.int64).min
        ended = order[was & ~repeated]
        if len(ended):
            yield ended, np.full(len(ended), place + 1), opened[ended]
            opened[ended] = np.iinfo(np.int64).min
        opened[order[repeated & ~was]] = place


def _sort_shard(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    width = 2 * length
    with tempfile.TemporaryFile() as scratch:
        kept, sizes = [], []
        for frame in frames:
            if len(frame):
                block = np.frombuffer(b"".join(frame.pop("bytes")), np.uint8).reshape(-1, width)
                scratch.write(block.T.tobytes())
                kept.append(frame)
                sizes.append(len(block))
        if not kept:
            return
        scratch.flush()
        stored = np.memmap(scratch, np.uint8, "r")
        edges = np.cumsum([0, *sizes]) * width
        runs = pd.concat(kept, ignore_index=True)

        def column(place: int) -> np.ndarray:
            at = place + length
            return np.concatenate([stored[e + at * n:e + (at + 1) * n] for e, n in zip(edges, sizes)]).astype(np.int64)

        group = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1].astype(np.int64)
        low = -runs["back"].to_numpy()
        high = low + runs["starts"].to_numpy() + length - 2
        first = runs["start"].to_numpy() - low
        for run, a, b in repeated_starts(column, group, low, high, length):
            yield pd.DataFrame({"key": runs["key"].to_numpy()[run], "text_hash": runs["text_hash"].to_numpy()[run],
                                "start": first[run] + a, "starts": b - a + 1})


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Starts of strings of ``length`` bytes that start anywhere else too.

    ``documents`` has ``key``, ``text_hash`` and ``text`` (binary).  Returns ``key``,
    ``text_hash``, ``start`` and ``starts``: so many strings in a row occur again.
    """
    run = "key long, text_hash long, anchor long, whole long, start long, starts long, back long"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column("key"), batch.column("text_hash")
            for i, text in enumerate(batch.column("text")):
                for arrays in anchored_runs(text.as_buffer() or b"", length):
                    n = len(arrays[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(keys[i], n), pa.repeat(hashes[i], n), *map(pa.array, arrays)],
                        ["key", "text_hash", "anchor", "whole", "start", "starts", "back"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, rows = row["text"], row["runs"]
                for r in rows:
                    piece = text[r["start"]:r["start"] + r["starts"] + length - 1]
                    r["bytes"] = (bytes(length - r["back"]) + piece).ljust(2 * length, b"\0")
                    r |= {"key": row["key"], "text_hash": row["text_hash"]}
                yield pa.RecordBatch.from_pylist(rows, schema=context)

    context = pa.schema([("key", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()), ("start", pa.int64()),
                         ("starts", pa.int64()), ("back", pa.int64()), ("bytes", pa.binary())])
    runs = stage(documents.mapInArrow(split, run), "repeat-runs")
    # Stored first, so that a join on an anchor that many texts share can be split.
    again = stage(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat-anchors")
    shared = stage(runs.join(again, "anchor"), "repeat-shared")
    remove_staged(runs)
    kinds = stage(shared.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "text_hash", "start", "starts", "back")).alias("one")),
        "repeat-kinds")
    whole = shared.join(kinds.where("copies > 1"), ["anchor", "whole"], "left_semi").select(
        "key", "text_hash", "start", "starts")
    # Where an anchor has runs of several kinds, a run without a copy can still share some of its strings.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where(
        "kinds > 1 AND least = 1")
    edges = (kinds.join(mixed, "anchor", "left_semi").select("anchor", "one.*").groupBy("key", "text_hash")
             .agg(F.collect_list(F.struct("anchor", "start", "starts", "back")).alias("runs")))
    texts = documents.dropDuplicates(["key", "text_hash"]) if _has_repeats(documents) else documents
    contexts = (texts.join(edges, texts["key"].eqNullSafe(edges["key"]) & (texts["text_hash"] == edges["text_hash"]))
                .select(texts["key"], texts["text_hash"], "text", "runs")
                .mapInArrow(cut, "key long, text_hash long, anchor long, start long, starts long, back long, bytes binary"))
    partial = contexts.repartition("anchor").mapInPandas(
        lambda frames: _sort_shard(frames, length), "key long, text_hash long, start long, starts long")
    return whole.union(partial)


def _has_repeats(documents: DataFrame) -> bool:
    return not documents.groupBy("key", "text_hash").count().where("count > 1").isEmpty()


def remove_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that occurs again.

    Texts are UTF-8 bytes, strings never cross texts and are judged on the input, so all
    copies of a repeat go.  Returns ``key``, ``size`` (bytes of the input), ``spans`` (what
    was removed: maximal runs with ``start`` and ``end``) and ``kept`` (binary).  A null
    text counts as empty; rows that share a key, or are equal, are all kept and judged
    like rows of different keys.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = (repeated_spans(rows, length).groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set(F.struct("start", "starts")).alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                content, spans = row["text"], []
                for f in sorted(row["found"] or [], key=lambda f: f["start"]):
                    end = f["start"] + f["starts"] + length - 1
                    if spans and f["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": f["start"], "end": end})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(content)]
                out.append({"key": row["key"], "size": len(content), "spans": spans,
                            "kept": b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(out, schema=result)

    result = pa.schema([("key", pa.int64()), ("size", pa.int64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return (rows.join(found, rows["key"].eqNullSafe(found["_key"]) & (rows["text_hash"] == found["_hash"]), "left")
            .select("key", "text", "found")
            .mapInArrow(remove, "key long, size long, spans array<struct<start: long, end: long>>, kept binary"))
