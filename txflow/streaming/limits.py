"""Watching daily limits: each transaction with the limit in force at its time and the money spent that day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.money import cents, from_cents
from txflow.operators import cdc
from txflow.operators.ordered import running_max_before
from txflow.operators.parse import with_transactions
from txflow.streaming.batches import HWM, JobFolder, advance_marks, log_stream, run_batches, unread
from txflow.streaming.running import RunningTotals, latest, utc_day

ROWS = "partition int, offset bigint, ts timestamp, account int, amount double, day date"
WATCHED = ("partition int, offset bigint, ts timestamp, account int, amount double, holder string, daily_limit double, "
           "spent double, over_limit boolean")


def spending(amount: Column) -> Column:
    return F.coalesce(F.greatest(-cents(amount), F.lit(0)), F.lit(0))


def limits_at(rows: DataFrame, accounts: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """``rows`` with the account's ``holder`` and the ``daily_limit`` in force at ``ts``.

    That is the lowest limit among the account's rows of the limits table as its
    changes up to then left it, else the one of the ``accounts`` table."""
    # Rows and changes of the limit lie on one line of time per account; a change comes before the rows of its millisecond.
    steps = cdc.lowest_limits(limit_changes).select(
        F.col("account").alias("_limited"), (F.col("since") * 2).alias("_at"), F.struct("since", "daily_limit").alias("_step"))
    timed = rows.select("*", F.col("account").cast("long").alias("_limited"), (F.unix_millis("ts") * 2 + 1).alias("_at"))
    held = running_max_before(timed.unionByName(steps, allowMissingColumns=True), "_step", "_held", group=("_limited",),
                              order="_at").where(F.col("_step").isNull())
    known = accounts.select(F.col("account").alias("_account"), "holder", F.col("daily_limit").alias("_usual"))
    return (held.join(known, F.col("account") == F.col("_account"), "left")
            .withColumn("daily_limit", F.coalesce("_held.daily_limit", "_usual"))
            .drop("_account", "_usual", "_limited", "_at", "_step", "_held"))


def limit_watch_job(spark: SparkSession, source: str, root: str, accounts: Callable[[], DataFrame],
                    limit_changes: Callable[[], DataFrame], table: str | None = "txn_log", available_now: bool = True,
                    max_files: int | None = None):
    """Write every transaction with what its account has spent that UTC day, and whether that is beyond the limit.

    A record that comes late counts at its own time, and the records after it on
    its account's day are written again with their new sums.  ``accounts`` and
    ``limit_changes`` are called for each batch, so the batch sees the tables as
    they then stand.
    """
    folder = JobFolder(root)
    totals = RunningTotals(folder, ("account", "day"), {"_spent": spending(F.col("amount"))}, ROWS)

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        parsed = with_transactions(unread(batch, marks)).persist()
        new = (parsed.where(F.col("accepted") & F.col("account").isNotNull())
               .select("partition", "offset", "ts", "account", "amount", utc_day(F.col("ts")).alias("day")))
        summed = totals.add(new, bid).withColumn("spent", from_cents(F.col("_spent"))).drop("_spent")
        over = F.coalesce((F.col("amount") < 0) & (F.col("spent") > F.col("daily_limit")), F.lit(False))
        totals.write(limits_at(summed, accounts(), limit_changes()).withColumn("over_limit", over), bid)
        advance_marks(parsed, marks).coalesce(1).write.mode("overwrite").parquet(folder.part("marks", bid))
        parsed.unpersist()

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


def read_watched(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction as last written: ``partition, offset, account, amount, holder, daily_limit, spent, over_limit``."""
    return latest(spark, root, WATCHED).drop("ts")
