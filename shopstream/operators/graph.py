"""Graph jobs as iterated DataFrame joins: connected components and PageRank.

Every round works on a table written to the session's shared checkpoint folder,
so a lost executor costs at most the current round.  A round's table is removed
as soon as the next one stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sinks.tables import remove_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type (undirected).
    Every round turns the edges towards small nodes: a node's neighbours are
    linked to its smallest neighbour, first the larger ones, then all others.
    Chains shrink geometrically, and a node's edges are only ever grouped, never
    paired.  Ends when a round changes nothing.  Returns ``node`` and ``label``.
    """
    larger = stage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    nodes = stage(larger.select(F.col("u").alias("node")).union(larger.select(F.col("v").alias("node"))).distinct(),
                  "nodes")
    larger = _replace(larger, lambda e: e.where("u != v"))
    before = None
    while True:
        # Large star: link strictly larger neighbours to the smallest of the node and its neighbours.
        both = larger.union(larger.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("at"), F.least("u", "m").alias("m"))
        linked = (both.join(least, F.col("u") == F.col("at")).where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        larger = _replace(larger, lambda _, linked=linked: linked)
        # Small star: link smaller neighbours, and the node itself, to the smallest of them.
        least = larger.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("m"))
        linked = (larger.join(least, F.col("u") == F.col("at"))
                  .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        larger = _replace(larger, lambda _, linked=linked: linked)
        now = larger.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(larger.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("label")))


def _replace(old: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store the changed table, then remove the one it was made from."""
    new = stage(change(old), "graph")
    remove_staged(old)
    return new


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, stored_every: int = 20) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, dangling mass spread evenly.

    ``edges`` has ``src``, ``dst`` and ``w``.  The rank of a node is (1-d)/N plus d
    times what flows in.  Mass of nodes without outgoing edges goes evenly to all
    nodes, which only scales the solution: it is left out and the ranks are divided
    by their sum.  Rounds are chained into one plan; after ``stored_every`` of them
    the ranks are stored and the last change is compared with ``tol``.
    Returns ``node``, ``rank``.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = stage(nodes, "rank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    share = stage(edges.join(out, on="src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")), "rank-shares")
    ranks = stage(nodes.withColumn("rank", F.lit(1.0 / n)), "ranks")
    while True:
        step = ranks
        for _ in range(stored_every):
            old = step
            inflow = (share.join(old.select(F.col("node").alias("src"), "rank"), on="src")
                      .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
            step = (nodes.join(inflow, on="node", how="left")
                    .select("node", ((1 - damping) / n + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        last = stage(step.join(old.withColumnRenamed("rank", "old"), on="node"), "ranks")
        delta, total = last.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first()
        remove_staged(ranks)
        ranks = last
        if delta < tol:
            return last.select("node", (F.col("rank") / total).alias("rank"))
