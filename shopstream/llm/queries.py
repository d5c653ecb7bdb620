"""The operators applied to the tables of a data folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.alignment import align_documents, alignment_scores
from shopstream.llm.credentials import scan_credentials
from shopstream.llm.language import learn_languages, predict_languages
from shopstream.llm.mixing import cycled_weights, mix
from shopstream.llm.nearest import top_products
from shopstream.llm.packing import pack, token_pieces
from shopstream.llm.passages import remove_known_passages
from shopstream.llm.phrases import mine_phrases
from shopstream.llm.quality import judge_quality, measure_quality
from shopstream.llm.repeats import remove_repeats
from shopstream.llm.simhash import simhash_groups
from shopstream.llm.token_files import read_token_files, write_token_files
from shopstream.llm.toxicity import learn_examples, score_toxicity
from shopstream.session import work_dir
from shopstream.sinks.tables import stage
from shopstream.sources.tables import read_table

#: Words of a text: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as flat binary files and read them back."""
    folder = work_dir(spark, "token-ids")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), order=("key", "piece", "ids_crc32"))
    return placed.withColumnRenamed("key", "doc_id")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    sizes = stage(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words")),
        "document-sizes")
    mixed = mix(sizes, F.col("words"), cycled_weights(sizes, [5, 2, 1]))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur again."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        F.col("key").alias("doc_id"), F.col("size").alias("n_bytes"), removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the keys is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    model = learn_languages(documents.where(_remainder(3) != 1))
    return predict_languages(documents, model).withColumnRenamed("key", "doc_id").select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the keys is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    index = learn_examples(documents, read_table(spark, sf_dir, "labels").where(_remainder(5) != 0))
    return score_toxicity(documents, index).withColumnRenamed("key", "doc_id").select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence")


def top_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    found = top_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    measured = measure_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")
    return judge_quality(stage(measured, "quality-measures"))


def document_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in all documents: where they stand, and a digest instead of the value."""
    found = scan_credentials(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), "start", F.length("value").alias("length"), "score",
                        F.sha2("value", 256).alias("value_sha256"))


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's phrases of two to five words that stand together more often than chance."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of every document line up between a byte-level and a piece tokenizer."""
    aligned = align_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"))
    return alignment_scores(aligned).select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                                            "count_sum", "groups_sha256")


def without_known_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_known_passages(read_table(spark, sf_dir, "documents")).select(
        F.col("key").alias("doc_id"), "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
