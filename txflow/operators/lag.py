"""Consumer positions, lag and exporter counters rebuilt from the log itself.

Tick series are built per (partition, tick) from small per-tick aggregates:
each log record contributes to exactly one tick bucket, the buckets are
joined to the tick grid of each partition and carried forward with running
windows over the ticks.  The grid has one row per partition and tick, which
does not grow with the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.functions.timefmt import duration_ms
from txflow.sources.log import POSITION, log_end, records


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition), the committed value of the latest commit by ts (ties: larger)."""
    return commits.groupBy("consumer_group", "topic", "partition").agg(
        F.max_by("committed", F.struct("ts", "committed")).alias("committed"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: log end, latest commit and their difference.

    Both sides are aggregated first (one row per partition and per group and
    partition), so the join is between two small tables.
    """
    ends = log_end(log)
    return (latest_commits(commits).join(ends, ["topic", "partition"])
            .select("consumer_group", "topic", "partition", "end_offset", "committed",
                    (F.col("end_offset") - F.col("committed")).alias("lag")))


def with_ticks(keys: DataFrame, start_ms: int, end_ms: int, every_ms: int) -> DataFrame:
    """Each key row repeated for the ticks start, start + every, ..., end (column tick_ms)."""
    return keys.withColumn("tick_ms", F.explode(F.sequence(F.lit(start_ms), F.lit(end_ms), F.lit(every_ms))))


def _tick_at_or_after(ms: Column, start_ms: int, every_ms: int) -> Column:
    return F.greatest(F.lit(start_ms), F.lit(start_ms) + F.ceil((ms - F.lit(start_ms)) / every_ms) * every_ms)


def _tick_after(ms: Column, start_ms: int, every_ms: int) -> Column:
    return F.greatest(F.lit(start_ms), F.lit(start_ms) + (F.floor((ms - F.lit(start_ms)) / every_ms) + 1) * every_ms)


def consumer_lag_timeline(log: DataFrame, commits: DataFrame, start_ms: int, end_ms: int,
                          every="1 minute", topic: str = "transactions") -> DataFrame:
    """Each group's lag per partition at every tick from the log and the commit history.

    At tick t a partition's end is 1 + the greatest offset with ts <= t and a
    group's position is its latest commit with ts <= t.
    """
    e = duration_ms(every)
    rows = log.where(F.col("topic") == topic).select("partition", "offset", F.unix_millis("timestamp").alias("_ms"))
    ends = (rows.where(F.col("_ms") <= end_ms)
            .groupBy("partition", _tick_at_or_after(F.col("_ms"), start_ms, e).alias("tick_ms"))
            .agg((F.max("offset") + 1).alias("_end")))
    upto = Window.partitionBy("partition").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    parts = ends.select("partition").distinct()
    end_series = (with_ticks(parts, start_ms, end_ms, e).join(ends, ["partition", "tick_ms"], "left")
                  .withColumn("end_offset", F.max("_end").over(upto)).drop("_end"))
    c = (commits.where((F.col("topic") == topic) & (F.unix_millis("ts") <= end_ms))
         .groupBy("consumer_group", "partition", _tick_at_or_after(F.unix_millis("ts"), start_ms, e).alias("tick_ms"))
         .agg(F.max_by(F.struct("ts", "committed"), F.struct("ts", "committed")).alias("_c")))
    gupto = Window.partitionBy("consumer_group", "partition").orderBy("tick_ms").rowsBetween(
        Window.unboundedPreceding, 0)
    gp = c.select("consumer_group", "partition").distinct()
    commit_series = (with_ticks(gp, start_ms, end_ms, e).join(c, ["consumer_group", "partition", "tick_ms"], "left")
                     .withColumn("committed", F.last("_c.committed", ignorenulls=True).over(gupto)).drop("_c"))
    j = commit_series.join(end_series, ["partition", "tick_ms"])
    return (j.where(F.col("end_offset").isNotNull() & F.col("committed").isNotNull())
            .select("consumer_group", "partition", F.timestamp_millis("tick_ms").alias("tick"), "end_offset",
                    "committed", (F.col("end_offset") - F.col("committed")).alias("lag")))


def topic_counters(log: DataFrame, start_ms: int, end_ms: int, every="10 seconds") -> DataFrame:
    """Cumulative messages and key+value bytes per log partition at every tick (records strictly before the tick)."""
    e = duration_ms(every)
    recs = records(log.select(*POSITION, "timestamp", "key", "value"))
    size = F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))
    per = (recs.select("topic", "partition", F.unix_millis("timestamp").alias("_ms"), size.alias("_b"))
           .where(F.col("_ms") < end_ms)
           .groupBy("topic", "partition", _tick_after(F.col("_ms"), start_ms, e).alias("tick_ms"))
           .agg(F.count(F.lit(1)).alias("_m"), F.sum("_b").alias("_bytes")))
    parts = per.select("topic", "partition").distinct()
    upto = Window.partitionBy("topic", "partition").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    return (with_ticks(parts, start_ms, end_ms, e).join(per, ["topic", "partition", "tick_ms"], "left")
            .select("topic", "partition", F.timestamp_millis("tick_ms").alias("tick"),
                    F.coalesce(F.sum("_m").over(upto), F.lit(0)).cast("long").alias("messages"),
                    F.coalesce(F.sum("_bytes").over(upto), F.lit(0)).cast("long").alias("bytes")))


def partition_watermarks(log: DataFrame, start_ms: int, end_ms: int, every="1 minute") -> DataFrame:
    """Each log partition's greatest log time at every tick, how far it trails the tick,
    and whether it is the slowest partition then - the partition that holds back
    the closing of event-time windows.

    Per-tick maxima are a partial aggregate; the running maximum runs over the
    ticks of one partition and the slowest partition per tick is a grouped
    minimum over the small tick table.
    """
    e = duration_ms(every)
    rows = log.select("topic", "partition", F.unix_millis("timestamp").alias("_ms")).where(F.col("_ms") <= end_ms)
    per = (rows.groupBy("topic", "partition", _tick_at_or_after(F.col("_ms"), start_ms, e).alias("tick_ms"))
           .agg(F.max("_ms").alias("_max")))
    parts = per.select("topic", "partition").distinct()
    upto = Window.partitionBy("topic", "partition").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    marks = (with_ticks(parts, start_ms, end_ms, e).join(per, ["topic", "partition", "tick_ms"], "left")
             .withColumn("_wm", F.max("_max").over(upto)).where(F.col("_wm").isNotNull()))
    slowest = marks.groupBy("topic", "tick_ms").agg(F.min("_wm").alias("_min"))
    return (marks.join(slowest, ["topic", "tick_ms"])
            .select("topic", "partition", F.timestamp_millis("tick_ms").alias("tick"),
                    F.timestamp_millis("_wm").alias("watermark"), (F.col("tick_ms") - F.col("_wm")).alias("behind_ms"),
                    (F.col("_wm") == F.col("_min")).alias("slowest")))
