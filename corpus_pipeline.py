"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of the documents table, so a stage can be left out or
run alone; ``run`` writes every stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.llm import corpus_queries, decontamination, language, line_repeats, near_copies, packing
from txflow.llm.common import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with a clear margin."""
    known = language.learn_dictionaries(docs)
    return language.identify(docs, known).where("not lang_rejected").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the runs of lines that an earlier one holds.

    Copies keep what they share with each other: the next stage drops them whole.
    """
    return line_repeats.drop_repeated_lines(docs, leave_copies=True)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item appears."""
    return decontamination.drop_leaking(docs, corpus_queries.table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in sequences of 2048 tokens."""
    return packing.pack_documents(docs, corpus_queries.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = corpus_queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
