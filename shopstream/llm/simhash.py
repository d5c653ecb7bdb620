"""Near-duplicate groups from SimHash fingerprints, found by covering hashing.

Bit positions carry non-zero vectors of F2^(r+1); the mask of a non-zero vector v
keeps the positions whose vector has an odd product with v.  Any r positions leave
some v orthogonal to all of them, so two fingerprints that differ in at most r bits
agree under at least one of the 2^(r+1)-1 masks: no pair within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstream.operators.graph import connected_components
from shopstream.sinks.tables import stage

#: Buckets with more fingerprints than this are split by further masks.
LARGE_BUCKET = 2000


def fingerprint(text: str | None, shingle: int = 3, rows: int = 65536) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit
    is set if it is set in over half of the shingles' hashes (XXH64, seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *ends], ends[min(shingle, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), rows):
        hashes = [xxh64_intdigest(line[a:b - 1], 42) for a, b in zip(starts[at:at + rows], ends[at:at + rows])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bits to keep in each table, for fingerprints that may differ at ``positions``."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << p for i, p in enumerate(positions) if (v & (i % vectors + 1)).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - 2 ** 64 if mask >= 2 ** 63 else mask


def _keys(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("part"))
                               for i, m in enumerate(masks)]))


def _spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that join all fingerprints (unsigned) which such links connect."""
    links, rest = [], fps
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front[-1]) <= radius
            at = front.pop()
            links += [(int(at), int(x)) for x in rest[near]]
            front += list(rest[near])
            rest = rest[~near]
    return links


def near_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``radius`` bits.

    ``fingerprints`` has distinct 64-bit ``fp``.  A bucket holds those that agree
    under one mask.  A large one is split by masks over the bits in which its members
    can still differ, twice if need be: about 14 open bits then bound a bucket's size
    whatever the data, and still no pair is lost.  Returns ``a`` and ``b``.
    """
    everywhere = list(range(64))
    first = covering_masks(everywhere, radius)

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [x for fps in frame["fps"] for x in _spanning_links(np.asarray(fps, np.int64).view(np.uint64), radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    def linked(buckets: DataFrame, *keys: str) -> DataFrame:
        return buckets.groupBy(*keys).agg(F.collect_list("fp").alias("fps")).select("fps").mapInPandas(
            link, "a long, b long")

    buckets = fingerprints.select("fp", _keys(first).alias("k")).select("fp", "k.*")
    sizes = stage(buckets.groupBy("table", "part").count().where("count > 1"), "simhash-buckets")
    small = buckets.join(sizes.where(F.col("count") <= LARGE_BUCKET), ["table", "part"], "left_semi")
    links = linked(small, "table", "part")
    large = sizes.where(F.col("count") > LARGE_BUCKET)
    if large.isEmpty():
        return links
    second = []
    for mask in first:
        open_bits = [p for p in everywhere if not mask >> p & 1]
        masks = covering_masks(open_bits, radius)
        second.append(F.array(*[F.struct(F.lit(i).alias("table2"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("part2"))
                                for i, m in enumerate(masks)]))
    again = (buckets.join(large, ["table", "part"], "left_semi")
             .select("*", F.explode(F.get(F.array(*second), "table")).alias("k2")).select("fp", "table", "part", "k2.*"))
    return links.union(linked(again, "table", "part", "table2", "part2"))


def simhash_groups(documents: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest key reachable over near fingerprints.

    Returns ``key``, ``text_hash`` (tells rows with one key apart), ``fp`` (signed 64
    bits), ``component`` and ``group``, which also tells groups apart that share their
    smallest key or have none.  Texts that are null,
    empty or blank share fingerprint 0 and are linked like any other.  Rows with a
    repeated key are all kept.  Equal fingerprints are linked once, not in pairs.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text_hash"),
                                              pa.array(np.array(fps, np.uint64).view(np.int64))], ["key", "text_hash", "fp"])

    marked = stage(documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
                                    F.col(text).alias("text"))
                   .mapInArrow(prints, "key long, text_hash long, fp long"), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("key").alias("least")), "distinct-fingerprints")
    labels = connected_components(near_links(distinct.select("fp"), radius))
    grouped = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "label", F.coalesce("label", "fp"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component"))
    found = grouped.join(least, "label").select("fp", "component", F.col("label").alias("group"))
    return marked.join(found, "fp").select("key", "text_hash", "fp", "component", "group")
