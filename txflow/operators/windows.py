"""Event-time windows, lateness and alerts over the transaction log.

Windows are epoch-aligned and half-open ``[start, start + size)`` on the log
(record) time ``ts``; bounds are reported in epoch milliseconds.  Tumbling
window starts are computed arithmetically, which keeps the whole projection
in generated code and gives a plain long grouping key.

Late records follow the balance job's per-partition rule: a record is late
when the end of its window plus a grace period is at or before the greatest
log time among the records at lower offsets of its log partition.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.functions.money import cents, exact_sum, from_cents
from txflow.functions.render import none_text, two_decimals
from txflow.functions.timefmt import duration_ms, utc_hour, window_start_ms
from txflow.operators.ordered import (CONSUMPTION_ORDER, global_number, prefix_sums, range_partitions,
                                      running_max_before, running_sum_by, with_previous)
from txflow.operators.parse import account_amount_policy, activity_policy, kept_positions
from txflow.sources.log import POSITION, records

ALERT_TYPE = "HIGH_ACTIVITY"


def with_window(df: DataFrame, size, ts: str = "ts") -> DataFrame:
    size_ms = duration_ms(size)
    return (df.withColumn("window_start", window_start_ms(F.col(ts), size_ms))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


# ---------------------------------------------------------------- tumbling windows

def windowed_balance(pa: DataFrame, size="10 seconds") -> DataFrame:
    """Net signed amount and row count per account per tumbling window."""
    return (with_window(pa, size).groupBy("account", "window_start", "window_end")
            .agg(exact_sum(F.col("amount")).alias("balance"), F.count(F.lit(1)).alias("records")))


def balance_changelog(pa: DataFrame, size="10 seconds") -> DataFrame:
    """Each window's balance after each of its rows, in (ts, partition, offset) order."""
    rows = with_window(pa, size).select("partition", "offset", "ts", "account", "window_start", "amount")
    out = running_sum_by(rows, ["account", "window_start"], CONSUMPTION_ORDER, cents(F.col("amount")), "_bal")
    return out.select("partition", "offset", "account", "window_start", from_cents(F.col("_bal")).alias("balance"))


def windowed_activity(act: DataFrame, size="1 minute") -> DataFrame:
    """Sum of absolute amounts per account (NULL is a group) per tumbling window."""
    return (with_window(act, size).groupBy("account", "window_start", "window_end")
            .agg(exact_sum(F.col("activity")).alias("total_activity"), F.count(F.lit(1)).alias("records")))


def high_activity_alerts(act: DataFrame, size="1 minute", threshold: float = 5000.0) -> DataFrame:
    """Windows whose activity is strictly above the threshold."""
    return (windowed_activity(act, size).where(F.col("total_activity") > F.lit(threshold))
            .select("account", "window_start", "window_end", "total_activity"))


def closed_windows(act: DataFrame, log: DataFrame, size="1 minute", delay="0 seconds") -> DataFrame:
    """Activity windows whose end is at or before the greatest log time minus a delay."""
    horizon = log.agg(F.max(F.unix_millis("timestamp")).alias("m")).scalar()
    return windowed_activity(act, size).where(F.col("window_end") <= horizon - F.lit(duration_ms(delay)))


# ---------------------------------------------------------------- lateness

def positions(log: DataFrame, policy=None) -> DataFrame:
    """One row per record with its position, ``ts`` and, given a parser
    ``policy``, its ``_keep`` flag and parsed columns."""
    if policy is not None:
        return kept_positions(log, policy)
    return records(log.select(*POSITION, F.col("timestamp").alias("ts")))


def raw_times(log: DataFrame) -> DataFrame:
    """Positions and log time in epoch ms of every log row, copies included."""
    return log.select(*POSITION, F.unix_millis("timestamp").alias("_ms"))


def mark_late(recs: DataFrame, size="10 seconds", grace="0 seconds", carry: DataFrame | None = None,
              raw: DataFrame | None = None) -> DataFrame:
    """Add ``window_end`` (epoch ms), ``_prev_max`` (epoch ms) and ``late``.

    ``carry`` optionally gives, per (topic, partition), the greatest epoch ms
    (``_carry_ms``) seen before these records - the high-water marks a stream
    keeps between micro-batches.  It has one row per log partition, a bound
    that does not grow with the data, so it is broadcast.  ``raw`` (from
    ``raw_times``) lets the per-block maxima come straight from the scan.
    """
    size_ms, grace_ms = duration_ms(size), duration_ms(grace)
    ms = recs.withColumn("_ms", F.unix_millis("ts"))
    ms = running_max_before(ms, "_ms", "_prev_max", maxima_from=raw)
    if carry is not None:
        ms = (ms.join(F.broadcast(carry.select("topic", "partition", "_carry_ms")), ["topic", "partition"], "left")
              .withColumn("_prev_max", F.greatest("_prev_max", "_carry_ms")).drop("_carry_ms"))
    end = window_start_ms(F.col("ts"), size_ms) + F.lit(size_ms)
    return (ms.withColumn("window_end", end)
            .withColumn("late", F.coalesce(F.col("window_end") + F.lit(grace_ms) <= F.col("_prev_max"),
                                           F.lit(False))))


def late_records(log: DataFrame, size="10 seconds", grace="0 seconds") -> DataFrame:
    """Every record with its window end and whether it arrived after the window closed."""
    return mark_late(positions(log), size, grace, raw=raw_times(log)).select("partition", "offset", "window_end",
                                                                             "late")


def on_time_account_amounts(log: DataFrame, size="10 seconds", grace="0 seconds") -> DataFrame:
    """Rows kept by the balance parser whose record is not late."""
    marked = mark_late(positions(log, account_amount_policy), size, grace, raw=raw_times(log))
    return marked.where(F.col("_keep") & ~F.col("late")).select("partition", "offset", "ts", "account", "amount")


def on_time_activity(log: DataFrame, size="1 minute", grace="0 seconds") -> DataFrame:
    """Rows kept by the activity parser whose record is not late."""
    marked = mark_late(positions(log, activity_policy), size, grace, raw=raw_times(log))
    return marked.where(F.col("_keep") & ~F.col("late")).select("partition", "offset", "ts", "account", "activity")


def late_aware_balances(log: DataFrame, size="10 seconds", grace="0 seconds") -> DataFrame:
    """Windowed balances after dropping late records."""
    return windowed_balance(on_time_account_amounts(log, size, grace), size)


def lateness_profile(log: DataFrame) -> DataFrame:
    """Per partition and UTC hour: out-of-order and late counts and the worst delay."""
    ms = positions(log).withColumn("_ms", F.unix_millis("ts"))
    ms = running_max_before(ms, "_ms", "_prev_max", maxima_from=raw_times(log))
    delay = F.col("_prev_max") - F.col("_ms")

    def late(size_ms: int) -> Column:
        end = window_start_ms(F.col("ts"), size_ms) + F.lit(size_ms)
        return F.coalesce(end <= F.col("_prev_max"), F.lit(False))

    return (ms.groupBy("partition", utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(delay > 0).alias("out_of_order"),
                 F.count_if(late(10_000)).alias("late_10s"),
                 F.count_if(late(60_000)).alias("late_60s"),
                 F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("long").alias("max_delay_ms")))


# ---------------------------------------------------------------- other window shapes

WINDOWS_PER_RUN = 32
WINDOW_BYTES = 8 << 20  # of stored input, whose windows are added up in one task


def sliding_stats(pa: DataFrame, size="5 minutes", slide="1 minute") -> DataFrame:
    """Sum, count and average per account over overlapping windows.

    A row goes to the runs of neighbouring windows that it touches, mostly one.
    There rows are summed once into panes that no window cuts, and only the pane
    sums are copied into the windows over them.  Runs are dealt to as many tasks as
    the input's size asks for, so what one task holds does not grow with the input."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    width, run_ms = gcd(size_ms, slide_ms), slide_ms * WINDOWS_PER_RUN
    earliest = F.col("_pane") + width - size_ms
    rows = (pa.select("account", cents(F.col("amount")).alias("_cents"), window_start_ms(F.col("ts"), width).alias("_pane"))
            .withColumn("_last", F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_ms)))
            .withColumn("_first", earliest + F.pmod(-earliest, F.lit(slide_ms))).where(F.col("_first") <= F.col("_last")))
    runs = F.sequence(F.floor(F.col("_first") / run_ms), F.floor(F.col("_last") / run_ms))
    dealt = (rows.select("account", "_cents", "_first", "_last", F.explode(runs).alias("_run"))
             .repartition(range_partitions(pa, WINDOW_BYTES), "account", "_run"))
    panes = dealt.groupBy("account", "_run", "_first", "_last").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_cents").alias("_c"))
    starts = F.sequence(F.greatest("_first", F.col("_run") * run_ms),
                        F.least("_last", (F.col("_run") + 1) * run_ms - slide_ms), F.lit(slide_ms))
    return (panes.withColumn("window_start", F.explode(starts)).groupBy("account", "_run", "window_start")
            .agg(F.sum("_rows").alias("records"), from_cents(F.sum("_c")).alias("total"))
            .select("account", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "records", "total",
                    (F.col("total") / F.col("records")).alias("average")))


def session_stats(pa: DataFrame, gap="30 seconds") -> DataFrame:
    """Count and total per burst of an account's activity; rows at most ``gap`` apart merge.

    Rows are numbered in (account, ts, partition, offset) order over balanced
    ranges; a row starts a session when the row before it belongs to another
    account or lies more than ``gap`` earlier.  Session numbers are running
    counts of starts, and each session is one partial aggregate, so a hot
    account is spread over as many tasks as its rows need.
    """
    gap_ms = duration_ms(gap)
    numbered = global_number(pa.select("partition", "offset", "ts", "account", "amount")
                             .withColumn("_ms", F.unix_millis("ts")), ["account", *CONSUMPTION_ORDER], name="_g")
    prev = with_previous(numbered, "_g", ["account", "_ms"])
    starts = prev.withColumn("_start", (F.col("_prev_account").isNull()
                                        | (F.col("_prev_account") != F.col("account"))
                                        | (F.col("_ms") - F.col("_prev__ms") > gap_ms)).cast("long"))
    sessions = prefix_sums(starts, "_g", {"_session": F.col("_start")})
    return (sessions.groupBy("account", "_session")
            .agg(F.min("ts").alias("session_start"), F.max("_ms").alias("_last"),
                 F.count(F.lit(1)).alias("records"), exact_sum(F.col("amount")).alias("total"))
            .select("account", "session_start", F.timestamp_millis(F.col("_last") + gap_ms).alias("session_end"),
                    "records", "total"))


# ---------------------------------------------------------------- records of the output topics

def alert_message(account: Column, total: Column, threshold: float, size_label: str = "1 minute") -> Column:
    return F.format_string(f"Account %s has $%s activity in {size_label} (threshold: ${float(threshold)!r})",
                           none_text(account), two_decimals(total))


def alert_fields(alerts: DataFrame, threshold: float = 5000.0) -> DataFrame:
    return alerts.select(
        "account", "window_start", "window_end", "total_activity",
        F.lit(float(threshold)).alias("threshold"), F.lit(ALERT_TYPE).alias("alert_type"),
        alert_message(F.col("account"), F.col("total_activity"), threshold).alias("message"))


def alert_records(alerts: DataFrame, threshold: float = 5000.0) -> DataFrame:
    """Alerts as unkeyed five-field JSON values; the window stays out of the value."""
    full = alert_fields(alerts, threshold)
    value = F.to_json(F.struct("account", "total_activity", "threshold", "alert_type", "message"),
                      {"ignoreNullFields": "false"})
    return full.select("account", "window_start", value.alias("value"))


def balance_value(account: Column, balance: Column, start: Column, end: Column) -> Column:
    return F.format_string('{"account":%d,"balance":%.2f,"window_start":%d,"window_end":%d}',
                           account, balance.cast("double"), start, end)


def balance_records(balances: DataFrame) -> DataFrame:
    """Windowed balances as keyed JSON records of the balance topic."""
    return balances.select(
        F.concat_ws("-", F.col("account").cast("string"), F.col("window_start").cast("string")).alias("key"),
        balance_value(F.col("account"), F.col("balance"), F.col("window_start"), F.col("window_end")).alias("value"))


def activity_alerts(log: DataFrame, size="1 minute", threshold: float = 5000.0) -> DataFrame:
    """The activity alert job's result: on-time activity summed per account and
    window, strictly above the threshold, for windows closed by the greatest
    log time."""
    act = on_time_activity(log, size)
    horizon = log.agg(F.max(F.unix_millis("timestamp")).alias("m")).scalar()
    alerts = (windowed_activity(act, size)
              .where((F.col("total_activity") > F.lit(threshold)) & (F.col("window_end") <= horizon)))
    return alert_fields(alerts, threshold)
