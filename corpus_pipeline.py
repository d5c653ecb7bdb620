"""From raw documents to packed training sequences, one stored stage after another.

Each stage reads what the one before it wrote.  All but the last return documents
with the columns of the input table; the last returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.credentials import mask_credentials, scan_credentials
from shopstream.llm.mixing import cycled_weights, mix
from shopstream.llm.packing import pack, token_pieces
from shopstream.llm.quality import judge_quality, measure_quality
from shopstream.llm.queries import WORD, tokenizer_file
from shopstream.llm.simhash import simhash_groups
from shopstream.sinks.tables import stage
from shopstream.sources.tables import read_table


def _whole(docs: DataFrame, *names: str) -> DataFrame:
    """Each document as one value ``row``, beside the named columns: no column can clash with an operator's."""
    return docs.select(F.struct("*").alias("row"), *names)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    measured = stage(measure_quality(_whole(docs, "text", "lang")).drop("text", "lang"), "measured")
    return judge_quality(measured).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id, null last."""
    alike = simhash_groups(docs).groupBy("group", "key", "text_hash").count()
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash", "count"))
    kept = stage(alike.groupBy("group").agg(first.alias("first")).select("first.key", "first.text_hash", "first.count"),
                 "kept-documents")
    rows = _whole(docs).join(kept, F.col("row.doc_id").eqNullSafe(F.col("key"))
                             & (F.xxhash64("row.text") == F.col("text_hash")))
    once = rows.where("count = 1").select("row.*")
    if kept.where("count > 1").isEmpty():
        return once
    return once.union(rows.where("count > 1").dropDuplicates(["key", "text_hash"]).select("row.*"))


def credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    masked = mask_credentials(docs, stage(scan_credentials(docs), "credentials"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them, up to three times."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    mixed = mix(_whole(docs, "doc_id", "source", "text"), size, cycled_weights(docs, [5, 2, 1]))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2,048, each piece with its place."""
    placed = pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json")), order=("key", "piece", "ids"))
    return placed.withColumnRenamed("key", "doc_id")


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("credentials", credentials),
          ("source weights", source_weights), ("packed sequences", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
