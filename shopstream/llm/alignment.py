"""How the tokens of two tokenizers line up in a corpus, by inverted pair bitmaps.

Where both tokenizers end a token at the same byte, a text is cut into groups; tokens of
one group are linked, each with each.  Documents are numbered within blocks.  For every
pair of token ids a block has a bitmap of the documents that hold it linked, compressed
to a list where few do, and further bitmaps ("planes") for the binary digits of how many
more links a document has.  Counts of bits, added over blocks, are a pair's documents.
The same bitmaps then carry each pair's count back to its documents, so that no row is
made for a single link.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopstream.llm.rows import with_results
from shopstream.sinks.tables import stage

#: Documents of a block, and links after which a block ends early.
BLOCK, BLOCK_LINKS = 8192, 3_000_000
#: Bytes of a block's bitmap.  A shorter value lists documents as 16-bit numbers.
BITMAP = BLOCK // 8
#: Groups with more links than this are counted by distinct ids.
MANY_LINKS = 256
#: How byte-level vocabularies split texts before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Ids by bytes of a byte-level vocabulary: printable Latin characters stand for their own
    byte, those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class TokenAligner:
    """Groups and links of texts under a byte-level (A) and a piece (B) tokenizer."""

    def __init__(self, byte_level: str, pieces: str):
        ranks = byte_level_tokens(byte_level)
        self.a = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)], np.int64) for t in (self.a_bytes, self.b_bytes))
        #: Ids as text with what follows them: another id of the group, or its end.
        self.texts = [str(i).encode() + end for n, ends in ((len(self.a_bytes), (b",", b"|")), (len(self.b_bytes), (b",", b";")))
                      for end in ends for i in range(n)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text under A and B; none where either doesn't give the text back."""
        none = np.empty(0, np.int64)
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            content = b" " + (text or "").encode()
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != content:
                yield none, none
                continue
            a = self.a.encode_ordinary(" " + text)
            whole = b"".join(map(self.a_bytes.__getitem__, a)) == content
            yield (np.array(a, np.int64), np.array(b, np.int64)) if whole else (none, none)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the group that each token lies in."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)

    def written(self, a: np.ndarray, b: np.ndarray, a_of: np.ndarray, b_of: np.ndarray) -> bytes:
        """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(a) + len(b), np.int64)
        last = lambda of: np.append(of[1:] != of[:-1], True)
        codes[np.arange(len(a)) + np.searchsorted(b_of, a_of)] = a + len(self.a_bytes) * last(a_of)
        codes[np.arange(len(b)) + np.searchsorted(a_of, b_of, "right")] = (
            b + 2 * len(self.a_bytes) + len(self.b_bytes) * last(b_of))
        return b"".join(map(self.texts.__getitem__, codes.tolist()))[:-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, a_of: np.ndarray, b_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids (A's in the upper 32 bits) that share a group, and their links."""
    n = int(a_of[-1]) + 1 if len(a_of) else 0
    a_held, b_held = np.bincount(a_of, minlength=n), np.bincount(b_of, minlength=n)
    a_first, b_first = np.cumsum(a_held) - a_held, np.cumsum(b_held) - b_held
    many = a_held * b_held > MANY_LINKS
    codes, times = [], []
    for g in np.flatnonzero(many):
        ids, n_a = np.unique(a[a_first[g]:a_first[g] + a_held[g]], return_counts=True)
        others, n_b = np.unique(b[b_first[g]:b_first[g] + b_held[g]], return_counts=True)
        codes.append((ids[:, None] << 32 | others).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    few = ~many[a_of]
    sizes = b_held[a_of[few]]
    at = np.repeat(b_first[a_of[few]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    codes.append(np.repeat(a[few], sizes) << 32 | b[at])
    pairs, links = np.unique(codes[-1], return_counts=True)
    if len(codes) > 1:
        pairs, at = np.unique(np.concatenate([*codes[:-1], pairs]), return_inverse=True)
        links, counted = np.zeros(len(pairs), np.int64), np.concatenate([*times, links])
        np.add.at(links, at, counted)
    return pairs, links


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> TokenAligner:
    return TokenAligner(byte_level, pieces)


def _bitmaps(pairs: np.ndarray, slots: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Pairs and the documents of each, from sorted (pair, document) entries: lists first, then bitmaps."""
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    ends = np.append(first[1:], len(pairs))
    dense = 2 * (ends - first) >= BITMAP
    listed = slots[np.repeat(~dense, ends - first)].astype("<u2")
    offsets = np.append(0, np.cumsum(2 * (ends - first)[~dense])).astype(np.int32)
    yield pairs[first[~dense]], pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(listed.tobytes())])
    if dense.any():
        bits = np.zeros((int(dense.sum()), BLOCK), bool)
        for row, a, b in zip(bits, first[dense], ends[dense]):
            row[slots[a:b]] = True
        yield pairs[first[dense]], pa.array([r.tobytes() for r in np.packbits(bits, 1, "little")], pa.binary())


def postings(pairs: np.ndarray, slots: np.ndarray, links: np.ndarray) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
    """(pairs, plane, documents of each) of a block, from one entry for each pair in a document.

    Plane 0 has all documents of a pair; plane k those whose number of further links has
    the binary digit of 2^(k-1).
    """
    order = np.lexsort((slots, pairs))
    pairs, slots, more = pairs[order], slots[order], links[order] - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        on = more >> max(plane - 1, 0) & 1 == 1 if plane else more >= 0
        if on.any():
            yield from ((p, plane, held) for p, held in _bitmaps(pairs[on], slots[on]))


_DOCUMENT = [("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
             ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("groups", pa.string())]
_STORED = pa.schema([("block", pa.int64()), ("slot", pa.int32()), *_DOCUMENT, ("pair", pa.int64()), ("plane", pa.int32()),
                     ("documents", pa.binary())])
_STORED_TYPE = ("block long, slot int, key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "groups string, pair long, plane int, documents binary")


def _stored(**columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _STORED], schema=_STORED)


class _Block:
    """Documents of a block and their pairs, until both are written."""

    def __init__(self, number: int):
        self.number, self.documents, self.found, self.links = number, [], [], 0

    def add(self, document: tuple, pairs: np.ndarray, links: np.ndarray) -> None:
        self.found.append((pairs, np.full(len(pairs), len(self.documents), np.int16), links))
        self.documents.append(document)
        self.links += len(pairs)

    def rows(self) -> Iterator[pa.RecordBatch]:
        n = len(self.documents)
        yield _stored(block=pa.repeat(self.number, n), slot=pa.array(np.arange(n, dtype=np.int32)),
                      **{name: pa.array(values, kind) for (name, kind), values in zip(_DOCUMENT, zip(*self.documents))})
        for pairs, plane, held in postings(*map(np.concatenate, zip(*self.found))):
            yield _stored(block=pa.repeat(self.number, len(pairs)), pair=pa.array(pairs),
                          plane=pa.array(np.full(len(pairs), plane, np.int32)), documents=held)


def align_documents(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
                    keep_groups: bool = False) -> DataFrame:
    """Align every text's tokens once and store documents and postings in one table.

    ``byte_level`` and ``pieces`` are the tokenizers' files, on every node.  Names of
    special tokens in a text are plain text.  A text that is null or empty, or that one of
    the tokenizers doesn't give back byte by byte, has no tokens.  Rows that share a key are
    all kept, and other columns are ignored.  ``keep_groups`` also stores the groups
    themselves, some three times the size of the texts.  The table is read by
    ``pair_counts`` and ``alignment_scores``.
    """
    def document(aligner: TokenAligner, key: int | None, a: np.ndarray, b: np.ndarray) -> tuple:
        if not len(a):
            return (key, 0, 0, 0, 0, "", ""), a, a
        a_of, b_of = aligner.groups(a, b)
        pairs, links = linked_pairs(a, b, a_of, b_of)
        groups = aligner.written(a, b, a_of, b_of)
        return ((key, len(a), len(b), int(a_of[-1]) + 1, int(links.sum()), hashlib.sha256(groups).hexdigest(),
                 groups.decode() if keep_groups else None), pairs, links)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_level, pieces), _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                for k, (a, b) in zip(part.column("key").to_pylist(), aligner.encode(part.column("text").to_pylist())):
                    block.add(*document(aligner, k, a, b))
                    if len(block.documents) == BLOCK or block.links >= BLOCK_LINKS:
                        yield from block.rows()
                        block = _Block(block.number + 1)
        if block.documents:
            yield from block.rows()

    return stage(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
                 .mapInArrow(align, _STORED_TYPE), "aligned-documents")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``pair`` (both as one number), ``documents`` that hold the pair linked, and its ``links``."""
    held = F.when(F.length("documents") == BITMAP, F.bitmap_count("documents")).otherwise(
        F.length("documents").cast("long") / 2).cast("long")
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = aligned.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, held)).alias("documents"), F.sum(held * weight).alias("links"))
    return counts.select(F.shiftright("pair", 32).cast("int").alias("a"),
                         F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "pair", "documents", "links")


def alignment_scores(aligned: DataFrame) -> DataFrame:
    """Every document with ``n_best`` and ``count_sum``.

    A link counts as often as documents of the corpus hold its pair.  ``count_sum`` adds
    this up over a document's links; ``n_best`` are the links for which no other pair of
    the same A token counts more.
    """
    counts = stage(pair_counts(aligned), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    scores = counts.join(highest, "a").select("pair", F.col("documents").alias("count"),
                                              (F.col("documents") == F.col("highest")).alias("best"))
    result = pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def give_back(rows: pa.Table) -> pa.Table:
        best, total = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
        for batch in rows.to_batches():
            held = batch.column("documents").to_pylist()
            plane = batch.column("plane").to_numpy()
            links = np.left_shift(1, np.maximum(plane - 1, 0), dtype=np.int64)
            counts = batch.column("count").to_numpy() * links
            bests = batch.column("best").to_numpy(zero_copy_only=False) * links
            dense = np.array([len(h) == BITMAP for h in held], bool)
            listed = [h for h, d in zip(held, dense) if not d]
            slots, sizes = np.frombuffer(b"".join(listed), "<u2"), [len(h) // 2 for h in listed]
            np.add.at(total, slots, np.repeat(counts[~dense], sizes))
            np.add.at(best, slots, np.repeat(bests[~dense], sizes))
            for i in np.flatnonzero(dense):
                bits = np.unpackbits(np.frombuffer(held[i], np.uint8), bitorder="little")
                total += bits * counts[i]
                best += bits * bests[i]
        slots = np.flatnonzero(total).astype(np.int32)
        return pa.table([pa.repeat(rows["block"][0], len(slots)), slots, best[slots], total[slots]], schema=result)

    found = (aligned.where("pair IS NOT NULL").select("block", "pair", "plane", "documents").join(scores, "pair")
             .drop("pair").groupBy("block").applyInArrow(give_back, "block long, slot int, n_best long, count_sum long"))
    rows = aligned.where("pair IS NULL").drop("pair", "plane", "documents").join(found, ["block", "slot"], "left")
    return with_results(rows, n_best=F.coalesce("n_best", F.lit(0)), count_sum=F.coalesce("count_sum", F.lit(0))
                        ).drop("block", "slot")
