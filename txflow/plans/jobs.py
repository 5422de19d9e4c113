"""End-to-end jobs: each reads the tables, writes its outputs into a new folder
under the session's checkpoint root and returns what it wrote, read back.

Streaming jobs run as Structured Streaming queries with an ``availableNow``
trigger here, which processes everything present and stops; deployed, the
same functions run with a processing-time trigger against Kafka.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.render import contract_line
from txflow.functions.timefmt import ntz_from_micros
from txflow.operators import cdc, contracts, metrics, ordered, parse, stats
from txflow.plans.monitoring import DASHBOARD
from txflow.session import job_folder
from txflow.sources import log as logsrc
from txflow.sources import sinks
from txflow.sources.tables import read_table
from txflow.streaming import jobs as streams
from txflow.streaming import limits, replica, topics


# ---------------------------------------------------------------- transaction topic

def activity_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log, drop late records, alert on windows above 5,000 once they close."""
    root = job_folder(spark, "activity-alerts")
    streams.activity_alert_job(spark, folder, root, "txn_log")
    return streams.read_alerts(spark, root)


def balance_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream windowed balances as keyed update records; return the last value per key."""
    root = job_folder(spark, "balance-updates")
    streams.balance_update_job(spark, folder, root, "txn_log")
    return streams.latest_balances(spark, root).select("key", "account", "balance", "window_start", "window_end",
                                                       "value")


def balance_correction_job(spark: SparkSession, folder: str, balance_folder: str | None = None) -> DataFrame:
    """Correct the streamed balances that lost late records; return every corrected window.

    ``balance_folder`` is the output folder of the streaming job; without it the
    stream runs first.  Corrections are records of the balance topic like any
    other, so readers that keep the last value per key end with complete balances.
    """
    root = balance_folder or job_folder(spark, "balance-updates")
    if balance_folder is None:
        streams.balance_update_job(spark, folder, root, "txn_log")
    return streams.correct_balances(spark, read_table(spark, folder, "txn_log"), root)


def consumer_stats_job(spark: SparkSession, folder: str, group: str = "stats-reporter",
                       commit_folder: str | None = None) -> DataFrame:
    """Fold the records a group has not read into statistics, then commit its new positions.

    Positions come from the commit table and from the commits this job wrote
    before (``commit_folder``), so a second run right after the first reads
    nothing.
    """
    log = read_table(spark, folder, "txn_log")
    commit_folder = commit_folder or job_folder(spark, "consumer-commits")
    commits = group_commits(spark, folder, commit_folder)
    unread = logsrc.unread(log, commits, group)
    # The one-row result is fixed before the new positions are committed; the
    # unread records themselves are scanned twice rather than kept.
    result = stats.consumer_summary(parse.parse_transactions(unread)).cache()
    result.count()
    new_positions = (unread.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed"))
                     .select(F.lit(group).alias("consumer_group"), "topic", "partition", "committed",
                             F.current_timestamp().alias("ts")))
    new_positions.write.mode("append").parquet(commit_folder)
    return result


def group_commits(spark: SparkSession, folder: str, commit_folder: str | None = None) -> DataFrame:
    """The commit table together with the commits that jobs have written to ``commit_folder``."""
    commits = read_table(spark, folder, "group_commits").select("consumer_group", "topic", "partition", "committed", "ts")
    try:
        return commits.unionByName(spark.read.parquet(commit_folder)) if commit_folder else commits
    except AnalysisException:  # nothing written there yet
        return commits


def group_reset_job(spark: SparkSession, folder: str, group: str = "stats-reporter", start="2026-03-02 12:00:00",
                    commit_folder: str | None = None) -> DataFrame:
    """Move a consumer group to the topic's start, its end or a time; show what it will read again or skip.

    The new positions are committed to ``commit_folder``; other groups keep theirs."""
    commit_folder = commit_folder or job_folder(spark, "consumer-commits")
    log, commits = read_table(spark, folder, "txn_log"), group_commits(spark, folder, commit_folder)
    moves = logsrc.reset_positions(log, commits, group, start).cache()
    # A reset is the group's latest commit even if an earlier one carries a later time.
    latest = commits.where((F.col("consumer_group") == group) & (F.col("topic") == "transactions")).agg(F.max("ts")).first()[0]
    now = F.greatest(F.current_timestamp(), F.lit(latest).cast("timestamp") + F.expr("INTERVAL 1 MILLISECOND"))
    (moves.select(F.lit(group).alias("consumer_group"), F.lit("transactions").alias("topic"), "partition",
                  F.col("new_position").alias("committed"), now.alias("ts"))
     .coalesce(1).write.mode("append").parquet(commit_folder))
    return moves


def transaction_publish_job(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """Publish ledger rows as account-keyed JSON records and report where each landed."""
    ledger = read_table(spark, folder, "ledger")
    # Cast to text directly: a formatter would go through the session's zone.
    ts_text = F.replace(F.col("ts").cast("string"), F.lit(" "), F.lit("T"))
    recs = sinks.keyed_json(ledger, sinks.falsy_key(F.col("account")),
                            ["id", "account", "amount", ts_text.alias("ts")], "transactions")
    run = sinks.write_topic(recs, topic_folder or job_folder(spark, "published-transactions"))
    back = spark.read.parquet(run)
    v = F.from_json(F.col("value").cast("string"), "id bigint, account int, amount double, ts string")
    return back.select(v["id"].alias("id"), F.col("key").cast("string").alias("key"), v["account"].alias("account"),
                       v["amount"].alias("amount"), v["ts"].cast("timestamp_ntz").alias("ts"), "partition", "offset")


def topic_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the transactions that fit the contract as a topic of their own; return its records."""
    root = job_folder(spark, "contract-topic")
    topics.topic_pipeline(spark, folder, lambda log: contracts.contract_log(parse.with_transactions(log)), root,
                          "contract-transactions")
    value = F.from_json(F.col("value").cast("string"), "account int, amount double, type string")
    return topics.read_published(spark, root).select(
        "source_partition", "source_offset", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
        value["account"].alias("account"), value["amount"].alias("amount"), value["type"].alias("type"))


def topic_archive_job(spark: SparkSession, folder: str, archive_folder: str | None = None) -> DataFrame:
    """Land the log in an archive by date and hour; return the archive's manifest.

    A later run with the same ``archive_folder`` adds only records that it does not hold yet."""
    root = archive_folder or job_folder(spark, "topic-archive")
    topics.archive_job(spark, folder, root)
    return topics.read_manifest(spark, root)


def limit_watch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transactions with the money spent that day and the limit in force; flag those beyond it."""
    root = job_folder(spark, "limit-watch")
    limits.limit_watch_job(spark, folder, root, lambda: read_table(spark, folder, "accounts"),
                           lambda: read_table(spark, folder, "ledger_changes"))
    return limits.read_watched(spark, root)


def dead_letter_replay_job(spark: SparkSession, folder: str, replay_folder: str | None = None) -> DataFrame:
    """Repair dead letters whose numbers were sent as text, publish them again and keep the rest with the reason.

    Records carry their original position, so a later run with the same
    ``replay_folder`` works off only dead letters that none has seen."""
    root = replay_folder or job_folder(spark, "dead-letter-replay")
    judged = parse.repair_dead_letters(read_table(spark, folder, "txn_log"))
    try:
        done = spark.read.parquet(root).select(*logsrc.POSITION)
        judged = judged.join(done, logsrc.POSITION, "left_anti")
    except AnalysisException:  # the first run
        pass
    # One write for both outputs, so that a run is seen whole or not at all.
    out = judged.withColumn("output", F.when(F.col("repaired"), "republished").otherwise("kept"))
    out.write.partitionBy("output").mode("append").parquet(root)
    return spark.read.parquet(root).select("partition", "offset", "repaired", "account", "amount", "type")


def dedupe_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Each log position once with the number of copies delivered."""
    log = read_table(spark, folder, "txn_log")
    return log.groupBy(*logsrc.POSITION).agg(F.count(F.lit(1)).alias("copies"))


def producer_retry_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Records a producer wrote twice: same key and value at a later offset of a partition."""
    log = logsrc.records(read_table(spark, folder, "txn_log").select(*logsrc.POSITION, "timestamp", "key", "value"))
    return cdc.replay_copies(log).select("partition", "offset", "first_offset", "ts")


def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Run several independent streaming jobs off the same log at once, each with its own position and
    output; return the position each has reached in every log partition."""
    root = job_folder(spark, "fan-out")
    streams.fan_out(spark, folder, root, "txn_log")
    return streams.positions_reached(spark, root)


# ---------------------------------------------------------------- ledger and changes

def change_capture_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger snapshot followed by the flattened change log, written as one change stream."""
    snap, flat = cdc.flat_change_stream(read_table(spark, folder, "ledger"), read_table(spark, folder, "ledger_changes"))
    out = job_folder(spark, "change-stream")
    snap.withColumn("_seq", F.lit(0)).write.mode("append").parquet(out)
    flat.withColumn("_seq", F.lit(1)).write.mode("append").parquet(out)
    return spark.read.parquet(out).drop("_seq")


def replica_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply captured changes to a replica batch by batch; return the final replica."""
    root = job_folder(spark, "replica")
    replica.replica_sync_job(spark, folder, root, read_table(spark, folder, "ledger"), "ledger_changes")
    return replica.current_replica(spark, root)


def warehouse_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Money in and out per branch and day, kept current from the captured changes; return the final report."""
    root = job_folder(spark, "warehouse-report")
    replica.replica_sync_job(spark, folder, root, read_table(spark, folder, "ledger"), "ledger_changes", report=True)
    return replica.branch_report(spark, root, read_table(spark, folder, "accounts"))


def ledger_load_job(spark: SparkSession, folder: str, now=None, ledger_folder: str | None = None) -> DataFrame:
    """Bulk-insert staged rows: new serial ids after the ledger's greatest id, default times,
    incomplete rows to quarantine.

    Ids go on after those of earlier loads into the same ``ledger_folder``; the
    result holds the rows of this load only."""
    ledger = read_table(spark, folder, "ledger")
    staging = read_table(spark, folder, "ledger_staging")
    root = ledger_folder or job_folder(spark, "ledger-load")
    now_col = F.lit(now).cast("timestamp_ntz") if now is not None else ntz_from_micros(
        F.unix_micros(F.current_timestamp()))
    ok = F.col("account").isNotNull() & F.col("amount").isNotNull()
    staging.where(~ok).withColumn("reason", F.lit("account or amount missing")).write.mode("append").parquet(
        f"{root}/quarantine")
    accepted = staging.where(ok).select("batch_id", "account", "amount", "ts", "memo")
    numbered = ordered.number_any(accepted, "_n")
    taken = ledger.agg(F.max("id")).first()[0] or 0
    try:
        taken = max(taken, spark.read.parquet(f"{root}/appended").agg(F.max("id")).first()[0] or 0)
    except AnalysisException:  # the first load into this folder
        pass
    rows = numbered.select((F.lit(taken) + F.col("_n")).alias("id"), "account", "amount",
                           F.coalesce(F.col("ts"), now_col).alias("ts"), "batch_id")
    rows.write.mode("append").parquet(f"{root}/appended")
    return spark.read.parquet(f"{root}/appended").where(F.col("id") > taken)


# ---------------------------------------------------------------- contracts

def _publish(spark: SparkSession, folder: str, root: str) -> None:
    outbox = read_table(spark, folder, "contract_outbox")
    contracts.unwritable_records(outbox).write.mode("append").parquet(f"{root}/quarantine")
    recs = contracts.valid_records(outbox).where(F.col("timestamp").isNotNull())
    for version, contract in contracts.CONTRACTS.items():
        rows = recs.where(F.col("schema_version") == version).select("outbox_id", *contract.fields)
        sinks.write_avro(rows, f"{root}/v{version}", contract.avro_schema(), key="account", tiebreak="outbox_id")


def _read_published(spark: SparkSession, root: str) -> DataFrame:
    """Each version's files read under its own writer schema, presented in the version 2 shape."""
    parts = []
    for version, contract in contracts.CONTRACTS.items():
        df = sinks.read_avro(spark, f"{root}/v{version}", contract.avro_schema())
        for f in contracts.V2.fields:
            if f not in df.columns:
                df = df.withColumn(f, F.lit(None).cast("string"))
        parts.append(df.select("outbox_id", F.lit(version).alias("schema_version"), *contracts.V2.fields))
    return parts[0].unionByName(parts[1])


def contract_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate records, write valid ones as Avro under their contract, quarantine the rest."""
    root = job_folder(spark, "contract-publish")
    _publish(spark, folder, root)
    return _read_published(spark, root)


def contract_consume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read published contract records back, each under its writer's version, and render lines."""
    root = job_folder(spark, "contract-consume")
    _publish(spark, folder, root)
    recs = _read_published(spark, root)
    numbered = ordered.global_number(recs, ["timestamp", "outbox_id"])
    return numbered.select("outbox_id", "schema_version",
                           contract_line(F.col("n"), F.col("account"), F.col("amount"), F.col("type"),
                                         F.col("description")).alias("line"))


# ---------------------------------------------------------------- monitoring

def monitoring_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both alert rules at every step and write the events to an alert sink."""
    samples = read_table(spark, folder, "metric_samples")
    out = job_folder(spark, "monitoring-alerts")
    metrics.alert_events(samples, DASHBOARD).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel at every step, written as one refresh and read back."""
    samples = read_table(spark, folder, "metric_samples")
    out = job_folder(spark, "dashboard")
    metrics.dashboard_panels(samples, DASHBOARD).write.mode("append").parquet(out)
    return spark.read.parquet(out)
