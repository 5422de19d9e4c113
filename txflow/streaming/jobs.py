"""Long-running Structured Streaming jobs over the transaction and change topics.

Every job reads its topic as a stream (a Kafka topic, or a folder of log
files in tests), processes each micro-batch in ``foreachBatch`` and writes
its outputs, state and high-water marks into one job folder keyed by batch
id.  A replayed batch rewrites exactly the folders it wrote before, and a
batch reads only state written by earlier batches, so a restart from the
stream's checkpoint neither repeats nor loses output.

State between batches is small by construction:

* per log partition, the greatest log time and offset seen (one row per partition);
* per open window, a partial sum - a window leaves the state once every log
  partition has moved past its end, so the state holds only open windows;
* for the replica, the live rows plus deleted ids with their sequence number.

Lateness follows the per-partition rule of ``txflow.operators.windows``: the
stream guarantees that a micro-batch holds later offsets of each partition
than earlier batches, which a Kafka source does by construction.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txflow.functions.money import cents, from_cents
from txflow.functions.timefmt import duration_ms, window_start_ms
from txflow.operators import cdc, metrics, windows
from txflow.operators.ordered import prefix_sums
from txflow.operators.parse import account_amount_policy, activity_policy, payload_fields
from txflow.sources.log import POSITION
from txflow.streaming.batches import (HWM, LOG_SCHEMA, JobFolder, advance_marks, carry_forward, file_stream, log_stream,
                                      run_batches, unread)

# ---------------------------------------------------------------- activity alerts

ACTIVITY_STATE = "account int, window_start bigint, window_end bigint, _cents decimal(38,0)"


def activity_alert_job(spark: SparkSession, source: str, root: str, table: str | None = "txn_log",
                       size="1 minute", threshold: float = 5000.0,
                       available_now: bool = True, max_files: int | None = None):
    """Stream the log and alert on accounts moving more than ``threshold`` in a window.

    Per batch: parse under the activity policy and route unparsable records
    to ``dead_letters``; drop late records; add window sums to the open
    window state; emit an alert for every window that has now closed (its end
    at or before the greatest log time seen) above the threshold.  A window
    stays in the state until every log partition has passed its end, so when
    a lagging partition still adds on-time records to a closed window, the
    window's alert is issued again with the new total; readers keep the
    latest issue per (account, window).
    """
    folder = JobFolder(root)
    size_ms = duration_ms(size)

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        fields = payload_fields(unread(batch, marks), ["account", "amount"], (*POSITION, "timestamp", "key", "value"))
        # Parsed once and kept while the handler writes its outputs.
        rows = activity_policy(fields.withColumnRenamed("timestamp", "ts"),
                               (*POSITION, "ts", "key", "value")).persist()
        if rows.isEmpty():
            carry_forward(folder, spark, bid, {"marks": HWM, "state": ACTIVITY_STATE})
            rows.unpersist()
            return
        state = folder.read_batch(spark, "state", bid - 1, ACTIVITY_STATE)
        (rows.where(~F.col("_keep"))
         .select("partition", "offset", "ts", F.col("key").cast("string").alias("key"),
                 F.col("value").cast("string").alias("value"),
                 F.lit("not a JSON object with an integer account and a numeric amount").alias("reason"))
         .write.mode("overwrite").parquet(folder.part("dead_letters", bid)))
        marked = windows.mark_late(rows.drop("key", "value"), size, "0 seconds", marks)
        on_time = marked.where(F.col("_keep") & ~F.col("late"))
        sums = (on_time.groupBy("account", window_start_ms(F.col("ts"), size_ms).alias("window_start"))
                .agg(F.sum(cents(F.col("activity"))).alias("_cents"))
                .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))
        merged = (state.unionByName(sums.select(*T.StructType.fromDDL(ACTIVITY_STATE).fieldNames()))
                  .groupBy("account", "window_start", "window_end").agg(F.sum("_cents").alias("_cents"))
                  .persist())
        new_marks = advance_marks(rows, marks).persist()
        new_marks.write.mode("overwrite").parquet(folder.part("marks", bid))
        # One row per log partition: a bounded table, read once for the three bounds.
        horizon, slowest = new_marks.agg(F.max("_carry_ms"), F.min("_carry_ms")).first()
        before = marks.agg(F.max("_carry_ms")).first()[0]
        before = -(1 << 62) if before is None else before
        total = from_cents(F.col("_cents"))
        # Windows closing now, and windows closed earlier that a lagging partition
        # changed in this batch: both are (re-)issued; readers keep the latest per window.
        closing = merged.where((F.col("window_end") <= F.lit(horizon)) & (F.col("window_end") > F.lit(before)))
        revised = (merged.where(F.col("window_end") <= F.lit(before))
                   .join(sums.select("account", "window_start"), ["account", "window_start"], "left_semi"))
        alerts = closing.unionByName(revised).where(total > F.lit(threshold))
        (windows.alert_fields(alerts.withColumn("total_activity", total), threshold)
         .write.mode("overwrite").json(folder.part("alerts", bid)))
        merged.where(F.col("window_end") > F.lit(slowest)).write.mode("overwrite").parquet(folder.part("state", bid))
        for df in (rows, merged, new_marks):
            df.unpersist()

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


ALERT_SCHEMA = ("account int, window_start bigint, window_end bigint, total_activity double, threshold double, "
                "alert_type string, message string")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as a reader of the alert topic holds them: the latest issue per window."""
    cols = T.StructType.fromDDL(ALERT_SCHEMA).fieldNames()
    issued = spark.read.schema(ALERT_SCHEMA + ", batch int").json(JobFolder(root).part("alerts"))
    latest = issued.groupBy("account", "window_start").agg(F.max_by(F.struct(*cols), "batch").alias("a"))
    return latest.select("a.*")


# ---------------------------------------------------------------- balance updates

BALANCE_STATE = "account int, window_start bigint, window_end bigint, _cents decimal(38,0)"


def balance_update_job(spark: SparkSession, source: str, root: str, table: str | None = "txn_log",
                       size="10 seconds", available_now: bool = True,
                       max_files: int | None = None):
    """Stream net amount per account and window as keyed update records.

    Per batch, the windows touched by on-time records get their new running
    balance written as ``<account>-<window_start>`` keyed JSON records;
    readers keep the last value per key.  Windows leave the state once every
    log partition has passed their end.
    """
    folder = JobFolder(root)
    size_ms = duration_ms(size)

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        fields = payload_fields(unread(batch, marks), ["account", "amount"]).withColumnRenamed("timestamp", "ts")
        rows = account_amount_policy(fields, (*POSITION, "ts")).persist()
        if rows.isEmpty():
            carry_forward(folder, spark, bid, {"marks": HWM, "state": BALANCE_STATE})
            rows.unpersist()
            return
        state = folder.read_batch(spark, "state", bid - 1, BALANCE_STATE)
        on_time = windows.mark_late(rows, size, "0 seconds", marks).where(F.col("_keep") & ~F.col("late"))
        sums = (on_time.groupBy("account", window_start_ms(F.col("ts"), size_ms).alias("window_start"))
                .agg(F.sum(cents(F.col("amount"))).alias("_cents"))
                .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))
        cols = T.StructType.fromDDL(BALANCE_STATE).fieldNames()
        merged = (state.unionByName(sums.select(*cols))
                  .groupBy("account", "window_start", "window_end").agg(F.sum("_cents").alias("_cents"))
                  .persist())
        touched = merged.join(sums.select("account", "window_start"), ["account", "window_start"], "left_semi")
        bal = touched.withColumn("balance", from_cents(F.col("_cents")))
        key = F.concat_ws("-", F.col("account").cast("string"), F.col("window_start").cast("string"))
        value = windows.balance_value(F.col("account"), F.col("balance"), F.col("window_start"), F.col("window_end"))
        (bal.select(key.alias("key"), "account", "balance", "window_start", "window_end", value.alias("value"))
         .write.mode("overwrite").parquet(folder.part("updates", bid)))
        new_marks = advance_marks(rows, marks)
        new_marks.write.mode("overwrite").parquet(folder.part("marks", bid))
        slowest = new_marks.agg(F.min("_carry_ms")).scalar()
        merged.where(F.col("window_end") > slowest).write.mode("overwrite").parquet(folder.part("state", bid))
        for df in (rows, merged):
            df.unpersist()

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


CORRECTIONS = 1 << 40  # corrections count as later than any micro-batch of the stream


def latest_balances(spark: SparkSession, root: str, corrected: bool = True) -> DataFrame:
    """What a reader of the balance topic holds: the last update per key, corrections included if wanted."""
    ups = spark.read.parquet(JobFolder(root).part("updates"))
    if not corrected:
        ups = ups.where(F.col("batch") < CORRECTIONS)
    last = ups.groupBy("key").agg(F.max_by(F.struct("account", "balance", "window_start", "window_end", "value"),
                                           "batch").alias("u"))
    return last.select("key", "u.account", "u.balance", "u.window_start", "u.window_end", "u.value")


def correct_balances(spark: SparkSession, log: DataFrame, root: str, size="10 seconds") -> DataFrame:
    """Publish the complete balance of every window that lost late records over the streamed one.

    Only windows with late records are summed again.  Corrections have one place
    in the topic's folder, so running again replaces them with the same balances.
    Returns ``account, window_start, late_records, published, complete, adjustment``.
    """
    marked = windows.mark_late(windows.positions(log, account_amount_policy), size, "0 seconds", raw=windows.raw_times(log))
    rows = windows.with_window(marked.where("_keep").drop("window_end"), size)
    complete = (rows.groupBy("account", "window_start", "window_end")
                .agg(F.count_if("late").alias("late_records"), F.sum(cents(F.col("amount"))).alias("_cents"))
                .where(F.col("late_records") > 0))
    published = latest_balances(spark, root, corrected=False).select("account", "window_start",
                                                                     F.col("balance").alias("published"))
    fixed = complete.join(published, ["account", "window_start"], "left").select(
        "account", "window_start", "window_end", "late_records", "published", from_cents(F.col("_cents")).alias("complete"),
        from_cents(F.col("_cents") - F.coalesce(cents(F.col("published")), F.lit(0))).alias("adjustment"))
    out = JobFolder(root).part("corrections")
    fixed.write.mode("overwrite").parquet(out)
    fixed = spark.read.parquet(out)
    records = fixed.withColumnRenamed("complete", "balance")
    value = windows.balance_value(F.col("account"), F.col("balance"), F.col("window_start"), F.col("window_end"))
    key = F.concat_ws("-", F.col("account").cast("string"), F.col("window_start").cast("string"))
    (records.select(key.alias("key"), "account", "balance", "window_start", "window_end", value.alias("value"))
     .write.mode("overwrite").parquet(JobFolder(root).part("updates", CORRECTIONS)))
    return fixed.drop("window_end")


# ---------------------------------------------------------------- redelivery and fan-out

def dedupe_stream_job(spark: SparkSession, source: str, root: str, table: str | None = "txn_log",
                      available_now: bool = True, max_files: int | None = None):
    """Write each log position once to ``records``, whatever the redelivery and across restarts."""
    folder = JobFolder(root)

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        unread(batch, marks).write.mode("overwrite").parquet(folder.part("records", bid))
        written = spark.read.schema(LOG_SCHEMA).parquet(folder.part("records", bid)).withColumnRenamed("timestamp", "ts")
        advance_marks(written, marks).write.mode("overwrite").parquet(folder.part("marks", bid))

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


FANNED_OUT = {"activity_alerts": activity_alert_job, "balance_updates": balance_update_job, "raw_archive": dedupe_stream_job}


def fan_out(spark: SparkSession, source: str, root: str, table: str | None = "txn_log",
            available_now: bool = True) -> None:
    """Feed every record to several independent jobs at the same time, each with its own
    checkpoint (its own position) and its own output folder."""
    with ThreadPoolExecutor(len(FANNED_OUT)) as pool:
        runs = [pool.submit(job, spark, source, f"{root.rstrip('/')}/{name}", table, available_now=available_now)
                for name, job in FANNED_OUT.items()]
    for run in runs:
        run.result()  # raises what the job raised


def positions_reached(spark: SparkSession, root: str) -> DataFrame:
    """Per job and log partition, the next offset that the job will read: ``job, partition, position``."""
    reached = None
    for name in FANNED_OUT:
        marks = spark.read.parquet(JobFolder(f"{root.rstrip('/')}/{name}").part("marks"))
        own = marks.groupBy("partition").agg((F.max("last_offset") + 1).alias("position")).select(
            F.lit(name).alias("job"), "partition", "position")
        reached = own if reached is None else reached.unionByName(own)
    return reached


# ---------------------------------------------------------------- stateful stream operators

def session_stats_stream(pa: DataFrame, gap="30 seconds", delay="1 minute") -> DataFrame:
    """Streaming sessions: a session is emitted once the watermark passes its end."""
    gap_ms = duration_ms(gap)
    s = F.session_window("ts", f"{gap_ms} milliseconds")
    return (pa.withWatermark("ts", delay).groupBy("account", s.alias("s"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(cents(F.col("amount"))).alias("_c"))
            .select("account", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "records", from_cents(F.col("_c")).alias("total")))


def active_accounts_stream(act: DataFrame, delay="10 minutes", rsd: float = 0.01) -> DataFrame:
    """Streaming estimate of distinct accounts per hour (HyperLogLog++ state per open hour)."""
    return (act.where(F.col("account").isNotNull()).withWatermark("ts", delay)
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("account", rsd).cast("double").alias("accounts"))
            .select(F.col("w.start").alias("hour"), "accounts"))


def parsed_log_stream(spark: SparkSession, source: str, table: str | None = "txn_log", policy=None,
                      max_files: int | None = None, redelivers: bool = True) -> DataFrame:
    """The log as a stream of rows kept by a parser policy (account/amount policies of
    ``txflow.operators.parse``), redeliveries removed.

    The state store keeps every position read, so that a record is never taken
    for a copy because it is late.  Topics written by ``topic_pipeline`` hold no
    copies: with ``redelivers=False`` such a topic is read without that state."""
    stream = log_stream(spark, source, table, max_files=max_files)
    if redelivers:
        stream = stream.dropDuplicates(POSITION)
    fields = payload_fields(stream, ["account", "amount"]).withColumnRenamed("timestamp", "ts")
    rows = (policy or account_amount_policy)(fields, (*POSITION, "ts"))
    return rows.where("_keep").drop("_keep")


# ---------------------------------------------------------------- sustained lag, as a stream

SAMPLE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())])
PENDING = "final_ms bigint, run_start_ms bigint, last_breach boolean"
RECENT = "metric string, labels string, ts timestamp, value double"


def sustained_lag_job(spark: SparkSession, source: str, root: str, table: str | None = "metric_samples",
                      threshold: float = 1000, hold="5 minutes", step="15 seconds", lookback="5 minutes",
                      delay="30 seconds", max_files: int | None = None, available_now: bool = True):
    """Fire once total consumer lag has stayed above ``threshold`` for ``hold``, as a stream.

    Grid steps are epoch-aligned.  A step is evaluated once the greatest
    sample time seen has passed it by ``delay``; each micro-batch evaluates the
    steps that became final, from its samples plus the samples of the last
    ``lookback`` kept from earlier batches.  The pending run (its first step
    and whether the last evaluated step breached) is state carried from batch
    to batch, so a restart continues an open run.
    """
    folder = JobFolder(root)
    step_ms, lb_ms, delay_ms, hold_ms = (duration_ms(x) for x in (step, lookback, delay, hold))

    def handle(batch: DataFrame, bid: int):
        lag_rows = batch.where(F.col("metric") == metrics.CONSUMER_LAG).select(*SAMPLE_SCHEMA.fieldNames())
        prev = folder.read_batch(spark, "pending", bid - 1, PENDING).first()
        recent = folder.read_batch(spark, "recent", bid - 1, RECENT)
        samples = recent.unionByName(lag_rows).persist()
        seen = samples.agg(F.max(F.unix_millis("ts"))).first()[0]
        last_final = prev.final_ms if prev else None
        if seen is None:
            carry_forward(folder, spark, bid, {"pending": PENDING, "recent": RECENT})
            samples.unpersist()
            return
        new_final = (seen - delay_ms) - (seen - delay_ms) % step_ms
        first_step = (last_final + step_ms) if last_final is not None else (
            samples.agg(F.min(F.unix_millis("ts"))).first()[0] // step_ms * step_ms + step_ms)
        run_start, last_breach = (prev.run_start_ms, prev.last_breach) if prev else (None, False)
        if new_final >= first_step:
            grid = metrics.Grid(first_step, new_final, step_ms)
            k = ((F.unix_millis("step") - F.lit(first_step)) / F.lit(step_ms)).cast("long")
            t = metrics.total_lag(samples, grid).select("step", "lag", k.alias("_k"),
                                                       (F.col("lag") > threshold).alias("_b"))
            before = t.select((F.col("_k") + 1).alias("_k"), F.col("_b").alias("_pb"))
            carried = F.lit(bool(last_breach)) if last_final is not None else F.lit(False)
            opened = (t.join(before, "_k", "left")
                      .withColumn("_pb", F.when(F.col("_k") == 0, carried).otherwise(F.coalesce("_pb", F.lit(False))))
                      .withColumn("_open", (F.col("_b") & ~F.col("_pb")).cast("long"))
                      .withColumn("_i", F.col("_k") + 1))
            runs = prefix_sums(opened, "_i", {"_run": F.col("_open")}).where("_b")
            firsts = runs.groupBy("_run").agg(F.min("step").alias("_first"))
            since_carried = F.timestamp_millis(F.lit(run_start)) if run_start is not None else F.lit(None)
            runs = (runs.join(firsts, "_run")
                    .withColumn("pending_since", F.when(F.col("_run") == 0, since_carried.cast("timestamp"))
                                .otherwise(F.col("_first")))
                    .persist())
            (runs.where(F.unix_millis("step") - F.unix_millis("pending_since") >= hold_ms)
             .select("step", "lag", "pending_since").write.mode("overwrite").parquet(folder.part("alerts", bid)))
            last = runs.where(F.unix_millis("step") == new_final).select(F.unix_millis("pending_since")).first()
            run_start, last_breach = (last[0], True) if last else (None, False)
            runs.unpersist()
            last_final = new_final
        spark.createDataFrame([(last_final, run_start, last_breach)], PENDING).write.mode("overwrite").parquet(
            folder.part("pending", bid))
        (samples.where(F.unix_millis("ts") > F.lit((last_final if last_final is not None else seen) - lb_ms))
         .write.mode("overwrite").parquet(folder.part("recent", bid)))
        samples.unpersist()

    return run_batches(file_stream(spark, SAMPLE_SCHEMA, source, table, max_files), folder, handle, available_now)


def read_lag_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(JobFolder(root).part("alerts")).select("step", "lag", "pending_since")
