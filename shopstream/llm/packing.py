"""Pack token sequences of many lengths into as few training sequences as possible.

Only the histogram of lengths matters for the plan, and it has no more entries
than the capacity, whatever the corpus holds.  The configuration linear program
(how often to use each pattern of lengths that fits a sequence) is solved by
multiplicative weights: lengths that lag behind get dearer, and a knapsack
dynamic program finds the pattern worth most.  Rounded down, its patterns take
most pieces; the rest is filled best-fit by length, whole counts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import with_results
from shopstream.llm.tokenizing import encoded_texts
from shopstream.sinks.tables import stage

#: Parts into which pieces of one length are dealt for numbering.
PARTS = 64


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text with ``end_id`` last, cut where longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            keys = batch.column("key").to_pylist()
            for i, ids in encoded_texts(batch, "text", tokenizer):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((keys[i], at // (4 * capacity), at // 4, len(part) // 4, part))
                if len(rows) >= 2000 or i == len(keys) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                     pa.binary()))],
                        ["key", "piece", "start", "length", "ids"])
                    rows = []

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, "key long, piece int, start long, length long, ids binary"))


def _best_pattern(worth: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each length in the pattern worth most (unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = lengths[:np.searchsorted(lengths, room, "right")]
        value = best[room - fits] + worth[:len(fits)]
        choice[room] = int(np.argmax(value))
        best[room] = value[choice[room]]
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    while room >= lengths[0]:
        pattern[choice[room]] += 1
        room -= int(lengths[choice[room]])
    return pattern


def _greedy_pattern(left: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The longest piece left, then again and again the longest that still fits."""
    pattern, room, at = np.zeros(len(lengths), np.int64), capacity, len(lengths) - 1
    while at >= 0:
        at = min(at, int(np.searchsorted(lengths, room, "right")) - 1)
        while at >= 0 and left[at] == 0:
            at -= 1
        if at < 0:
            break
        n = min(int(left[at]), room // int(lengths[at]))
        pattern[at] += n
        room -= n * int(lengths[at])
        at -= 1
    return pattern


def packing_plan(counts: dict[int, int], capacity: int, rounds: int = 150, rate: float = 0.5) -> pd.DataFrame:
    """Patterns that place every piece of a histogram of lengths.

    One row for each length in each pattern: ``length``, ``slots`` (pieces of it in
    a sequence), ``offset`` (of the first), ``first_rank`` (pieces of this length
    that earlier patterns take), ``first_sequence`` and ``sequences``.
    """
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[int(n)] for n in lengths], np.int64)
    used: list[tuple[np.ndarray, int]] = []

    def use(pattern: np.ndarray, times: int) -> None:
        if times > 0:
            used.append((pattern, times))
            left[:] -= pattern * times

    if len(lengths) and lengths[-1] == capacity:
        only = np.zeros(len(lengths), np.int64)
        only[-1] = 1
        use(only, int(left[-1]))
    inner = lengths < capacity
    if left[inner].sum():
        demand, need = left[inner].astype(float), lengths[inner]
        share = max(1.0, float(demand @ need) / capacity) / rounds
        covered, found = np.zeros(len(need)), {}
        for _ in range(rounds):
            lag = covered / np.maximum(demand, 1)
            worth = np.where(demand > 0, np.exp(-rate * rounds * (lag - lag.min()).clip(max=30 / rounds)), 0)
            worth *= need / capacity
            pattern = _best_pattern(worth, need, capacity)
            covered += share * pattern
            key = pattern.tobytes()
            found[key] = found.get(key, 0.0) + share
        for key, times in sorted(found.items(), key=lambda x: (-x[1], x[0])):
            pattern = np.zeros(len(lengths), np.int64)
            pattern[inner] = np.frombuffer(key, np.int64)
            some = pattern > 0
            use(pattern, min(int(times), int((left[some] // pattern[some]).min())))
    while left.any():
        pattern = _greedy_pattern(left, lengths, capacity)
        some = pattern > 0
        use(pattern, int((left[some] // pattern[some]).min()))

    rows, ranks, sequence = [], np.zeros(len(lengths), np.int64), 0
    for pattern, times in used:
        offset = 0
        for at in np.flatnonzero(pattern):
            rows.append((lengths[at], pattern[at], offset, ranks[at], sequence, times))
            offset += int(lengths[at] * pattern[at])
            ranks[at] += pattern[at] * times
        sequence += times
    return pd.DataFrame(rows, columns=["length", "slots", "offset", "first_rank", "first_sequence", "sequences"],
                        dtype="int64")


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("key", "piece")) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and columns to tell pieces
    apart (``order``; equal rows may trade places).  Pieces of each length are
    numbered in ``PARTS`` parts, so that a length most pieces share is spread; the
    plan then turns (length, number) into a place.  Other columns are kept.
    """
    pieces = stage(with_results(pieces, _part=F.pmod(F.xxhash64(*order), F.lit(PARTS))), "pack-pieces")
    parts = pieces.groupBy("length", "_part").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity * PARTS rows, whatever the number of pieces.
    parts = stage(parts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "pack-parts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = packing_plan(counts, capacity).sort_values(["length", "first_rank"])
    tables = {int(n): t.to_numpy() for n, t in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length).indices.items():
            table, ranks = tables[int(n)], rank.to_numpy()[rows]
            _, slots, offset, first, sequence, _ = table[np.searchsorted(table[:, 3], ranks, "right") - 1].T
            out[rows, 0] = sequence + (ranks - first) // slots
            out[rows, 1] = offset + (ranks - first) % slots * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = with_results(pieces, _number=number).join(
        F.broadcast(parts.select(F.col("length").alias("_length"), F.col("_part").alias("_of"), "before")),
        (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of")))
    placed = ranked.withColumn("_place", place("length", F.col("_number") + F.col("before")))
    return with_results(placed, sequence_id=F.col("_place.sequence_id"), offset=F.col("_place.offset")
                        ).drop("_part", "_number", "_length", "_of", "before", "_place")
