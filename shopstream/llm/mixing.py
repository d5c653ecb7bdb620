"""Mix sources to target weights without sorting: nested hash thresholds.

Every document has a 60-bit hash.  Its source takes all documents a whole number
of times, and once more those whose hash lies below a threshold.  The threshold
is found from sums of sizes by source and hash bucket: the bucket where the
budget runs out is split again by the next bits, until at most one document is
in doubt.  Only rows in such boundary buckets are read again.  What is left of the
budget goes to documents with the next higher hashes, as far as they fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import with_results
from shopstream.sinks.tables import stage

#: Bits of the hash in all, and those that one histogram looks at.
HASH_BITS, BITS = 60, 12
#: About how many documents above the threshold are tried for what is left of a budget.
TRIED = 1_000
#: Up to so many sources are sent to every task as they are; more are left to adaptive execution.
FEW_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Each source's share of all sizes by weight, at most ``most`` times its own size.

    ``sizes`` has ``source`` and ``source_size``; ``weights`` has ``source`` and
    ``weight``, and a source missing there gets nothing.  What a source can't take
    goes to the others by weight.  Sources are met in the order in which they reach
    their limits: the first one that stays below its limit settles the level for
    all after it.  Returns ``source``, ``source_size`` and ``target``.
    """
    limit = (F.lit(most) * F.col("source_size")).cast("double")
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("_weight"))
    ranked = (sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
              .select("source", "source_size", limit.alias("limit"), F.coalesce("_weight", F.lit(0.0)).alias("weight"))
              .withColumn("reach", F.coalesce(F.try_divide("limit", "weight"), F.lit(float("inf")))))
    order = Window.partitionBy(F.lit(0)).orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", F.try_divide(left, open_weight))
    final = F.first(F.when(F.col("level") < F.col("reach"), F.col("level")), ignorenulls=True).over(every)
    return (levels.withColumn("final", final)
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.lit(0.0))).alias("target")))


def hash_thresholds(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """The bound per source below which the documents' sizes come closest under its budget.

    ``documents`` has ``source``, ``hash`` and ``size``; ``budgets`` has ``source``
    and ``budget``.  Returns ``source``, ``bound`` and the ``budget`` that is left.
    Documents with equal hashes are taken together or not at all.
    """
    known = budgets.select("source", "budget", F.lit(1 << HASH_BITS).alias("bound"), F.lit(0).alias("doubtful"))
    rows = documents
    for shift in range(HASH_BITS - BITS, -1, -BITS):
        buckets = (rows.groupBy(F.col("source").alias("_source"), F.shiftright("hash", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("documents")))
        upto = F.sum("size").over(Window.partitionBy("_source").orderBy("bucket"))
        full = (buckets.withColumn("upto", upto)
                .join(known, F.col("_source").eqNullSafe(F.col("source")))
                .where(F.col("upto") > F.col("budget"))
                .groupBy("_source")
                .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("below"), "documents")).alias("b")))
        known = stage(
            known.join(full, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", (F.col("budget") - F.coalesce("b.below", F.lit(0))).alias("budget"),
                    F.coalesce(F.shiftleft("b.bucket", shift), "bound").alias("bound"),
                    F.coalesce("b.documents", F.lit(0)).alias("doubtful")), "mix-bounds")
        doubt = known.where("doubtful > 1").select(F.col("source").alias("_source"), "bound")
        if doubt.isEmpty():
            break
        rows = (rows.join(doubt, F.col("source").eqNullSafe(F.col("_source"))
                          & (F.shiftright("hash", shift) == F.shiftright("bound", shift)))
                .select("source", "hash", "size"))
    return known.select("source", "bound", "budget")


def fill_budgets(documents: DataFrame, bounds: DataFrame) -> DataFrame:
    """Hashes from each source's bound on that use up what is left of its budget.

    Takes the ``documents`` and the result of ``hash_thresholds``.  In the order of their
    hashes, all that still fit are taken; at last the smallest of the others, if the sum
    then comes nearer to the budget.  Returns ``source`` and ``more``, an array of hashes.
    """
    counts = documents.groupBy(F.col("source").alias("_source")).agg(F.approx_count_distinct("hash").alias("n"))
    reach = (bounds.join(counts, F.col("source").eqNullSafe(F.col("_source"))).where("budget > 0")
             .select("_source", "bound", "budget", (F.col("bound") + float(TRIED << HASH_BITS) / F.col("n")).alias("end")))
    reach = stage(reach, "mix-reach")
    if reach.count() <= FEW_SOURCES:
        reach = F.broadcast(reach)
    tried = (documents.join(reach, F.col("source").eqNullSafe(F.col("_source"))
                            & (F.col("hash") >= F.col("bound")) & (F.col("hash") < F.col("end")))
             .groupBy("source", "hash").agg(F.sum("size").alias("size"), F.first("budget").cast("double").alias("budget"))
             .groupBy("source").agg(F.first("budget").alias("budget"),
                                    F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("next")))
    fitting = F.aggregate("next", F.struct(F.col("budget").alias("left"), F.array().cast("array<bigint>").alias("taken")),
                          lambda s, x: F.when(x["size"] <= s["left"], F.struct(
                              (s["left"] - x["size"]).alias("left"), F.array_append(s["taken"], x["hash"]).alias("taken")))
                          .otherwise(s))
    others = F.filter("next", lambda x: ~F.array_contains("fit.taken", x["hash"]))
    least = F.array_min(F.transform(others, lambda x: F.struct(x["size"].alias("size"), x["hash"].alias("hash"))))
    return (tried.withColumn("fit", fitting).withColumn("least", least)
            .select("source", F.when(F.col("least.size") < 2 * F.col("fit.left"), F.array_append("fit.taken", F.col("least.hash")))
                    .otherwise(F.col("fit.taken")).alias("more")))


def mix(documents: DataFrame, size: Column, weights: DataFrame, key: str = "doc_id", source: str = "source",
        most: int = 3, seed: int = 42) -> DataFrame:
    """How often to take each document so that sources meet their target weights.

    Adds ``size``, ``source_size``, ``target`` (the source's) and ``copies`` (0 to
    ``most``).  The total size stays that of all documents.  A null source is a
    source of its own, a null size counts as zero, rows that share a key are taken
    alike, and an empty table gives an empty result.  Runs agree: the choice rests
    on a hash of the key alone.
    """
    rows = with_results(documents, _size=F.coalesce(size, F.lit(0)).cast("long"), _mixed_source=F.col(source),
                        _hash=F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 4))
    sizes = stage(rows.select(F.col("_mixed_source").alias("source"), F.col("_size").alias("size"),
                              F.col("_hash").alias("hash")), "mix-sizes")
    targets = stage(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
                    .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))),
                    "mix-targets")
    bounds = hash_thresholds(sizes, targets.select(
        "source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    more = stage(fill_budgets(sizes, bounds), "mix-more").withColumnRenamed("source", "_more_source")
    plan = (targets.join(bounds.select(F.col("source").alias("_source"), "bound"), F.col("source").eqNullSafe(F.col("_source")))
            .join(more, F.col("source").eqNullSafe(F.col("_more_source")), "left")
            .select(F.struct("source", "source_size", "target", "whole", "bound", "more").alias("_plan")))
    joined = rows.join(plan, F.col("_mixed_source").eqNullSafe(F.col("_plan.source")))
    once_more = (F.col("_hash") < F.col("_plan.bound")) | F.array_contains("_plan.more", F.col("_hash"))
    copies = F.col("_plan.whole") + F.when(once_more, 1).otherwise(0)
    return with_results(joined, size=F.col("_size"), source_size=F.col("_plan.source_size"),
                        target=F.col("_plan.target"), copies=F.least(copies, F.lit(most)).cast("int")
                        ).drop("_size", "_mixed_source", "_hash", "_plan")


def cycled_weights(documents: DataFrame, weights: list[int], source: str = "source") -> DataFrame:
    """``weights`` dealt out in turn to the sources in code-point order, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (documents.select(F.col(source).alias("source")).distinct()
            .select("source", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")))
