"""Readers for the platform's tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A table stored as one file with one row group is scanned by one task, and
    every narrow step after it - JSON parsing above all - would run in that
    task.  Such an input is rebalanced round-robin across the cores first.  A
    large input already has at least as many splits as cores, and is left as
    it is, so no shuffle is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_input: bool = True) -> DataFrame:
    """Read table ``name`` of ``folder``; Parquet carries the schema."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_input else df
