"""The transaction topic as a table of log records.

A log record has ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``, the columns of Spark's Kafka source.
A replayed batch may hold exact copies of a record; a record is identified by
(topic, partition, offset), so every reader here counts each position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]


def records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies are identical, so any one is kept.  ``dropDuplicates`` plans a
    partial aggregate before its shuffle, so even a position copied very many
    times leaves each map task as a single row.
    """
    return log.dropDuplicates(POSITION)


def decoded(log: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, the log time as ``ts``."""
    return log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def topic_scan(log: DataFrame, topic: str = "transactions", start: str = "earliest") -> DataFrame:
    """A topic's records once each with decoded key and value.

    ``start='earliest'`` returns every stored record.  ``'latest'`` returns
    nothing in a one-off read: only records appended after the read began
    would follow, which only a stream sees.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    rows = log.where(F.col("topic") == topic)
    if start == "latest":
        rows = rows.limit(0)
    out = decoded(records(rows.select(*POSITION, "timestamp", "key", "value")))
    return out.select("partition", "offset", "ts", "key", "value")


def committed_positions(commits: DataFrame, group: str, topic: str = "transactions") -> DataFrame:
    """Per partition, the group's position: the committed value of its latest
    commit by ts, ties going to the larger committed offset."""
    return (commits.where((F.col("consumer_group") == group) & (F.col("topic") == topic))
            .groupBy("partition")
            .agg(F.max_by("committed", F.struct("ts", "committed")).alias("position")))


def unread(log: DataFrame, commits: DataFrame, group: str, topic: str = "transactions") -> DataFrame:
    """Log rows of ``topic`` at or after the group's position; a partition
    without a commit is read from its first offset.

    The positions table has one row per partition of the topic, a bound that
    does not grow with the data, so it is broadcast.
    """
    pos = committed_positions(commits, group, topic)
    rows = log.where(F.col("topic") == topic)
    return (rows.join(F.broadcast(pos), "partition", "left")
            .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
            .drop("position"))


def resume_scan(log: DataFrame, commits: DataFrame, group: str = "stats-reporter",
                topic: str = "transactions") -> DataFrame:
    """Records a consumer group has not consumed yet, decoded."""
    rows = unread(log, commits, group, topic)
    out = decoded(records(rows.select(*POSITION, "timestamp", "key", "value")))
    return out.select("partition", "offset", "ts", "key", "value")


def log_end(log: DataFrame) -> DataFrame:
    """Per (topic, partition): the next offset to be written."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def reset_positions(log: DataFrame, commits: DataFrame, group: str, start, topic: str = "transactions") -> DataFrame:
    """Where a group moves to: ``partition, old_position, new_position, replayed, skipped``.

    ``start`` is ``earliest``, ``latest`` or a time (text is read in UTC): the first
    offset whose record is at or after it, or the log's end if there is none.
    ``replayed`` counts the records the group will read again, ``skipped`` those
    it will never read.  A partition without a commit stands at its first offset.
    """
    rows = log.where(F.col("topic") == topic)
    if start == "earliest":
        found = F.min("offset")
    elif start == "latest":
        found = F.lit(None).cast("long")
    else:
        since = F.lit(start if not isinstance(start, str) else f"{start}Z").cast("timestamp")
        found = F.min(F.when(F.col("timestamp") >= since, F.col("offset")))
    moves = (rows.groupBy("partition").agg(F.min("offset").alias("_first"), F.coalesce(found, F.max("offset") + 1).alias("new_position"))
             .join(committed_positions(commits, group, topic), "partition", "left")
             .select("partition", F.coalesce("position", "_first").alias("old_position"), "new_position"))
    # One row per partition of the topic, a bound that does not grow with the data.
    at = records(rows.select(*POSITION)).join(F.broadcast(moves), "partition")
    return at.groupBy("partition", "old_position", "new_position").agg(
        F.count_if((F.col("offset") >= F.col("new_position")) & (F.col("offset") < F.col("old_position"))).alias("replayed"),
        F.count_if((F.col("offset") >= F.col("old_position")) & (F.col("offset") < F.col("new_position"))).alias("skipped"))
