"""Named queries over the transaction topic (``txn_log``) and consumer commits.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.timefmt import utc_hour
from txflow.operators import ordered, parse, stats, windows
from txflow.sources import log as logsrc
from txflow.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_log")


def _accepted(spark, folder) -> DataFrame:
    return parse.accepted_transactions(_log(spark, folder))


# ---- reading the topic

def topic_scan(spark: SparkSession, folder: str, topic: str = "transactions", start: str = "earliest") -> DataFrame:
    """Each record of a topic once, key and value as text."""
    return logsrc.topic_scan(_log(spark, folder), topic, start)


def resume_scan(spark: SparkSession, folder: str, group: str = "stats-reporter") -> DataFrame:
    """Records a consumer group has not consumed yet."""
    return logsrc.resume_scan(_log(spark, folder), read_table(spark, folder, "group_commits"), group)


# ---- parsing

def parse_transactions(spark, folder):
    """Typed transactions under the statistics consumer's policy, with rejections."""
    return parse.parse_transactions(_log(spark, folder))


def parse_activity(spark, folder):
    """Account and absolute amount under the activity parser's lenient policy."""
    return parse.parse_activity(_log(spark, folder))


def parse_account_amount(spark, folder):
    """Integer account and numeric amount, keyed by the payload's account."""
    return parse.parse_account_amount(_log(spark, folder))


def dead_letters(spark, folder):
    """Records the statistics consumer rejects, with position and reason."""
    return parse.dead_letters(_log(spark, folder))


def normalize_time(spark, folder):
    """Payload time as one UTC timestamp, and the producer's clock skew."""
    return parse.normalize_time(_log(spark, folder))


# ---- statistics

def transaction_totals(spark, folder):
    """Count, exact total and sign split of accepted transactions."""
    return stats.transaction_totals(_accepted(spark, folder))


def count_by_type(spark, folder):
    """Accepted transactions per exact type text."""
    return stats.count_by_type(_accepted(spark, folder))


def count_by_account(spark, folder):
    """Accepted transactions per account, NULL being one group."""
    return stats.count_by_account(_accepted(spark, folder))


def active_accounts(spark, folder):
    """Distinct accounts among accepted transactions, NULL counting once."""
    return stats.active_accounts(_accepted(spark, folder))


def stats_report(spark, folder):
    """The consumer's statistics summary as text lines."""
    return stats.stats_report(_accepted(spark, folder))


def account_balances(spark, folder):
    """All-time net amount per account."""
    return stats.account_balances(parse.parse_account_amount(_log(spark, folder)))


def partition_distribution(spark, folder):
    """How records spread over the topic's partitions."""
    return stats.partition_distribution(logsrc.records(_log(spark, folder).select(*logsrc.POSITION, "key")))


def large_transactions(spark, folder, threshold: float = 5000.0):
    """Single accepted transactions above a size."""
    return stats.large_transactions(_accepted(spark, folder), threshold)


def number_records(spark, folder):
    """Every record numbered from 1 in consumption order."""
    recs = logsrc.records(_log(spark, folder).select(*logsrc.POSITION, "timestamp")).withColumnRenamed("timestamp", "ts")
    return ordered.number_records(recs)


def transaction_lines(spark, folder):
    """Numbered console lines of accepted transactions."""
    return stats.transaction_lines(_accepted(spark, folder))


def stats_every_n(spark, folder, n: int = 10):
    """Cumulative statistics after every n-th accepted transaction."""
    return stats.stats_every_n(_accepted(spark, folder), n)


def first_n_stats(spark, folder, n: int | None = 1000):
    """Statistics of the first n accepted transactions."""
    return stats.first_n_stats(_accepted(spark, folder), n)


def running_balance(spark, folder):
    """Each account's balance after each of its transactions."""
    return stats.running_balance(parse.parse_account_amount(_log(spark, folder)))


def count_window_stats(spark, folder, n: int = 5):
    """Sums over complete runs of n transactions per account."""
    return stats.count_window_stats(parse.parse_account_amount(_log(spark, folder)), n)


# ---- windows

def windowed_balance(spark, folder, size="10 seconds"):
    """Net amount per account per tumbling window."""
    return windows.windowed_balance(parse.parse_account_amount(_log(spark, folder)), size)


def balance_changelog(spark, folder, size="10 seconds"):
    """Successive values of each window's balance."""
    return windows.balance_changelog(parse.parse_account_amount(_log(spark, folder)), size)


def windowed_activity(spark, folder, size="1 minute"):
    """Absolute money movement per account per tumbling window."""
    return windows.windowed_activity(parse.parse_activity(_log(spark, folder)), size)


def high_activity_alerts(spark, folder, size="1 minute", threshold: float = 5000.0):
    """Windows with activity strictly above the threshold."""
    return windows.high_activity_alerts(parse.parse_activity(_log(spark, folder)), size, threshold)


def closed_windows(spark, folder, size="1 minute", delay="0 seconds"):
    """Activity windows already closed by the greatest log time."""
    log = _log(spark, folder)
    return windows.closed_windows(parse.parse_activity(log), log, size, delay)


def late_records(spark, folder, size="10 seconds", grace="0 seconds"):
    """Records whose window had closed in their partition when they arrived."""
    return windows.late_records(_log(spark, folder), size, grace)


def late_aware_balances(spark, folder, size="10 seconds", grace="0 seconds"):
    """Windowed balances without late records."""
    return windows.late_aware_balances(_log(spark, folder), size, grace)


def lateness_profile(spark, folder):
    """Out-of-order and late arrivals per partition and hour."""
    return windows.lateness_profile(_log(spark, folder))


def sliding_stats(spark, folder, size="5 minutes", slide="1 minute"):
    """Rolling sum, count and average per account."""
    return windows.sliding_stats(parse.parse_account_amount(_log(spark, folder)), size, slide)


def session_stats(spark, folder, gap="30 seconds"):
    """Count and total per burst of account activity."""
    return windows.session_stats(parse.parse_account_amount(_log(spark, folder)), gap)


def balance_records(spark, folder):
    """Windowed balances as keyed JSON balance records."""
    return windows.balance_records(windowed_balance(spark, folder))


def alert_records(spark, folder):
    """High-activity alerts as JSON alert messages."""
    return windows.alert_records(high_activity_alerts(spark, folder))


def activity_alerts(spark, folder):
    """The activity alert job's final alerts, computed in one batch."""
    return windows.activity_alerts(_log(spark, folder))


# ---- operations

def dead_letter_summary(spark, folder):
    """Rejected records per partition, UTC hour and reason: what the dead-letter sink receives."""
    dead = parse.dead_letters(_log(spark, folder))
    return dead.groupBy("partition", utc_hour(F.col("ts")).alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def producer_skew_profile(spark, folder):
    """Per UTC hour, how far producer clocks run from log time (median, 99th percentile, extremes)
    and how many payload times are unreadable: the input for choosing watermark delays."""
    return parse.payload_times(_log(spark, folder)).groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("skew_ms").isNull()).alias("unreadable"),
        F.percentile_approx("skew_ms", [0.5, 0.99], 10_000).alias("_q"),
        F.min("skew_ms").alias("min_skew_ms"), F.max("skew_ms").alias("max_skew_ms")
    ).select("hour", "records", "unreadable", F.col("_q")[0].alias("median_skew_ms"),
             F.col("_q")[1].alias("p99_skew_ms"), "min_skew_ms", "max_skew_ms")
