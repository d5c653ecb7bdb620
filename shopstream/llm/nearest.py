"""Exact top-k inner products by descending length, with rotated partial sums.

No score exceeds the product of two lengths (Cauchy-Schwarz).  Vectors are kept in
blocks of falling length, so whole blocks fall away once a query has k good scores.
Within a block a rotation along the singular vectors puts most of every vector into
its first components: their partial sum plus the product of what is left of both
vectors bounds the score, and only pairs above the query's k-th score are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.sinks.tables import stage

#: Longest vectors, read by the driver: they give the rotation and first k-th scores.
LONGEST = 4096
#: Rows of a block of vectors, and of a block of queries.
BLOCK, QUERIES = 4096, 4096
_BLOCK = "block long, longest double, ids binary, rows binary"


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``v`` (components as floor(scale * x)) and ``norm``; unusable vectors are left out."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).try_cast("long"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(2.0 ** 62 / scale)))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return (vectors.where(F.col(vector).isNotNull() & usable)
            .select(F.col(key).cast("long").alias("id"), scaled.alias("v")).withColumn("norm", F.sqrt(square)))


def _matrix(rows, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def _exact(vectors: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Integer inner products: by floats where these are exact, past 64 bits clamped."""
    if bound < 2 ** 52:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    if bound < 2 ** 62:
        return vectors @ query
    return np.clip(vectors.astype(object) @ query.astype(object), -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _blocks(sorted_rows: DataFrame, width: int, size: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for at in range(0, len(frame), size):
                part = frame.iloc[at:at + size]
                ids = part["id"].to_numpy(np.int64)
                yield pd.DataFrame({"block": ids[:1], "longest": [part["norm"].max()], "ids": [ids.tobytes()],
                                    "rows": [_matrix(part["v"].tolist(), width).tobytes()]})

    return stage(sorted_rows.mapInPandas(build, _BLOCK), "vector-blocks")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all vectors but its own.

    Components count as floor(scale * x).  ``is_query`` marks the rows that are queries.
    Ties go to the smaller key; with fewer than ``k`` other vectors all are returned.
    Null vectors and those with null, non-finite or unrepresentable components take no
    part, shorter ones count as padded with zeros, an empty table gives no rows.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = vectors.sparkSession
    marked = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    every = stage(integer_vectors(marked, "id", "v", scale), "vectors")
    queries = stage(integer_vectors(marked.where("q"), "id", "v", scale), "queries")
    width = every.agg(F.max(F.size("v"))).first()[0] or 1
    head = every.orderBy(F.desc("norm"), "id").limit(LONGEST).toPandas()
    head_ids, head_rows = head["id"].to_numpy(np.int64), _matrix(head["v"].tolist(), width)
    turned = np.linalg.svd(np.vstack([head_rows.astype(float), np.zeros((1, width))]), full_matrices=False)[2]
    rotation = turned.T if len(turned) == width else np.eye(width)
    first = max(1, width // 4)

    by_length = lambda rows: rows.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    blocks, asked = _blocks(by_length(every), width, BLOCK), _blocks(by_length(queries), width, QUERIES)

    def unpack(ids: bytes, rows: bytes) -> tuple[np.ndarray, ...]:
        found = np.frombuffer(rows, np.int64).reshape(-1, width)
        spun = found @ rotation
        return (np.frombuffer(ids, np.int64), found, spun[:, :first], np.linalg.norm(spun[:, first:], axis=1),
                np.linalg.norm(found.astype(float), axis=1))

    def least_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k-th score that the longest vectors alone give each query."""
        for frame in batches:
            for row in frame.itertuples():
                ids, rows, _, _, norms = unpack(row.ids, row.rows)
                least = np.full(len(ids), -np.inf)
                for at, (own, query) in enumerate(zip(ids, rows)):
                    scores = _exact(head_rows, query, norms[at] * head["norm"].max())[head_ids != own]
                    if len(scores) >= k:
                        least[at] = np.partition(scores, len(scores) - k)[len(scores) - k]
                ratio = np.min(least / np.maximum(norms, 1e-300))
                yield pd.DataFrame({"asked": [row.block], "needs": [ratio], "query_ids": [row.ids],
                                    "query_rows": [row.rows], "least": [least.tobytes()]})

    asked = stage(asked.mapInPandas(least_scores, "asked long, needs double, query_ids binary, query_rows binary, "
                                    "least binary"), "query-blocks")
    # One small row for each block of queries; a block of vectors goes to those that it can still serve.
    needs = [F.struct(F.lit(r.asked).alias("asked"), F.lit(float(r.needs)).alias("needs"))
             for r in asked.select("asked", "needs").collect()]
    result = "query_id long, id long, score long"
    if not needs:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    served = F.filter(F.array(*needs), lambda n: n["needs"] <= F.col("longest") * (1 + 1e-9))
    pairs = blocks.select("longest", "ids", "rows", F.explode(served["asked"]).alias("asked")).join(asked, "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, rows, parts, rest, norms = unpack(pair["ids"], pair["rows"])
                asked_ids, asked_rows, asked_parts, asked_rest, asked_norms = unpack(pair["query_ids"], pair["query_rows"])
                least, out = np.frombuffer(pair["least"]), []
                for at, own in enumerate(asked_ids):
                    slack = 1e-9 * asked_norms[at] * norms[0] + 1e-6
                    reach = np.searchsorted(-norms * asked_norms[at], -(least[at] - slack), "right")
                    bound = parts[:reach] @ asked_parts[at] + rest[:reach] * asked_rest[at]
                    left = np.flatnonzero((bound >= least[at] - slack) & (ids[:reach] != own))
                    scores = _exact(rows[left], asked_rows[at], asked_norms[at] * norms[0])
                    best = np.lexsort((ids[left], ~scores))[:k]
                    out.append((np.full(len(best), own), ids[left][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                                                 ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(search, result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
