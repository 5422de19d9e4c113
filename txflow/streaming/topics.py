"""Jobs that move a topic's records: into another topic, or into an archive by date and hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.timefmt import utc_hour
from txflow.operators.ordered import number_within
from txflow.streaming.batches import HWM, LOG_SCHEMA, JobFolder, advance_marks, log_stream, run_batches, unread

ENDS = "partition int, next bigint"
ORIGINS = "partition int, offset bigint, source_partition int, source_offset bigint"


# ---------------------------------------------------------------- topic to topic

def topic_pipeline(spark: SparkSession, source: str, transform: Callable[[DataFrame], DataFrame], root: str, topic: str,
                   table: str | None = "txn_log", partitions: int = 3, available_now: bool = True,
                   max_files: int | None = None):
    """Publish a transformed topic as a new one under ``root``, which further jobs read with ``published_topic``.

    ``transform`` gets log rows and returns them, each once, with their new key,
    value and timestamp, and with a ``reason`` where a record is to go to
    ``quarantine`` instead.  Records with one key go to one partition and keep
    the order of their source partition; keyless ones stay with their source
    partition.  Offsets go on without gaps from batch to batch, and depend on the
    records alone, so a replayed batch publishes the same records at the same
    positions.  ``origins`` tells which source record each came from.
    """
    folder = JobFolder(root)
    names = LOG_SCHEMA.fieldNames()

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        ends = folder.read_batch(spark, "ends", bid - 1, ENDS)
        rows = transform(unread(batch, marks)).persist()
        rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(folder.part("quarantine", bid))
        spread = F.when(F.col("key").isNull(), F.xxhash64("partition")).otherwise(F.xxhash64("key"))
        kept = (rows.where(F.col("reason").isNull())
                .select("key", "value", "timestamp", F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"), F.lit(topic).alias("topic"),
                        F.pmod(spread, F.lit(partitions)).cast("int").alias("partition")))
        numbered = number_within(kept, ["partition"], ["source_partition", "source_offset"], "_n")
        placed = (numbered.join(F.broadcast(ends), "partition", "left")
                  .withColumn("offset", F.coalesce("next", F.lit(0)) + F.col("_n")).persist())
        placed.select(*names).write.mode("overwrite").parquet(folder.part("topic", bid))
        placed.select("partition", "offset", "source_partition", "source_offset").write.mode("overwrite").parquet(
            folder.part("origins", bid))
        now = placed.groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        (ends.unionByName(now).groupBy("partition").agg(F.max("next").alias("next"))
         .coalesce(1).write.mode("overwrite").parquet(folder.part("ends", bid)))
        times = rows.withColumnRenamed("timestamp", "ts")
        advance_marks(times, marks).coalesce(1).write.mode("overwrite").parquet(folder.part("marks", bid))
        for df in (rows, placed):
            df.unpersist()

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


def published_topic(root: str) -> str:
    """The folder of a topic written by ``topic_pipeline``, as a source for other jobs (with ``table=None``)."""
    return JobFolder(root).part("topic")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The published records with the source positions they came from."""
    folder = JobFolder(root)
    topic = spark.read.schema(LOG_SCHEMA).parquet(folder.part("topic"))
    return topic.join(spark.read.schema(ORIGINS).parquet(folder.part("origins")), ["partition", "offset"])


# ---------------------------------------------------------------- archive

def archive_job(spark: SparkSession, source: str, root: str, table: str | None = "txn_log", available_now: bool = True,
                max_files: int | None = None):
    """Land every record once, unchanged, in ``records/date=.../hour=.../batch=...`` folders of its log time.

    The manifest of a batch is taken from what the archive then holds of it: per
    hour and partition the number of records, their offset range and their bytes.
    """
    folder = JobFolder(root)

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        hour = utc_hour(F.col("timestamp"))
        dated = (unread(batch, marks).select(*LOG_SCHEMA.fieldNames())
                 .withColumn("date", F.date_from_unix_date(F.floor(F.unix_seconds(hour) / 86_400).cast("int")))
                 .withColumn("hour", (F.pmod(F.unix_seconds(hour), F.lit(86_400)) / 3600).cast("int"))
                 .withColumn("batch", F.lit(bid)))
        # Only the folders of this batch are overwritten, so a replay lands on itself.
        (dated.write.partitionBy("date", "hour", "batch").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(folder.part("records")))
        landed = read_archive(spark, root).where(F.col("batch") == bid)
        manifest(landed).write.mode("overwrite").parquet(folder.part("manifest", bid))
        advance_marks(landed.withColumnRenamed("timestamp", "ts"), marks).write.mode("overwrite").parquet(
            folder.part("marks", bid))

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived records; a filter on ``date`` and ``hour`` reads only their folders."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA)
    return spark.read.schema(f"{columns}, date date, hour int, batch bigint").parquet(JobFolder(root).part("records"))


def manifest(records: DataFrame) -> DataFrame:
    return records.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("value_bytes"))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour and partition over all batches."""
    parts = spark.read.parquet(JobFolder(root).part("manifest"))
    return parts.groupBy("hour", "partition").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"), F.sum("value_bytes").alias("value_bytes"))
