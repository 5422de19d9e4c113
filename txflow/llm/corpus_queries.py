"""Named queries ``(spark, folder) -> DataFrame`` over a folder's document tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm import (byte_repeats, chat, decontamination, hidden_markov, language, line_repeats, near_copies, neighbours,
                        packing, quality, sharding)
from txflow.llm.common import held_out
from txflow.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents")
    return sharding.kd_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 2048 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a benchmark item appears in a document."""
    return decontamination.find_leaks(table(spark, folder, "documents"),
                                      table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents")
    kept_back = held_out(F.col("doc_id"), 4, 2)
    known = language.learn_dictionaries(docs.where(~kept_back))
    return language.identify(docs.select("doc_id", "text"), known).select(
        "doc_id", kept_back.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality.learn_references(docs)).drop("best")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, by 3-word shingles and 85 % overlap."""
    docs = table(spark, folder, "documents")
    return near_copies.near_copies(docs, words=3, percent=85).drop("ref", "component")


def repair_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and rendered text."""
    return chat.repair(table(spark, folder, "conversations"))


def cut_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that occur earlier, and how many lines went."""
    return line_repeats.drop_repeated_lines(table(spark, folder, "documents"), count="n_removed_lines").select(
        "doc_id", "text", "n_removed_lines")


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from each document when 200-byte strings found elsewhere are cut out."""
    return byte_repeats.cut_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from learning."""
    return hidden_markov.score(table(spark, folder, "documents"), held_out(F.col("doc_id"), 5, 1))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    indexed, index = neighbours.build(rows)
    return neighbours.search(indexed, index, indexed.where(F.col("vec_id") % 100 == 0))
