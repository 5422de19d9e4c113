"""End-to-end jobs: streams across several files and restarts, replicas,
consumer positions, publishing and loading."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.rows import T0, log, tx
from txflow.operators import windows
from txflow.streaming import jobs as streams


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="txflow-job-", dir="/tmp")


def _files(spark, folder, parts):
    for rows in parts:
        log(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _alert_log_parts():
    # Made up for the test.  Two partitions, offsets in time order; account 7 moves 6,000 in minute 0 across files,
    # account 8 only 5,000; a late record in partition 1 is dropped; minute 2 stays open.
    p0 = [(0, i, T0 + i * 5_000, tx(7, 1000)) for i in range(6)]
    p1 = [(1, i, T0 + i * 5_000, tx(8, 1000)) for i in range(5)]
    late = [(1, 10, T0 + 61_000, tx(9, 9000)), (1, 11, T0 + 59_000, tx(9, 9000))]
    tail = [(0, 20, T0 + 125_000, tx(7, 9000))]
    return [p0[:3] + p1[:2], p0[3:] + p1[2:], late + tail]


def test_streaming_alerts_equal_batch_across_restart(spark):
    src, root = _scratch() + "/log", _scratch()
    parts = _alert_log_parts()
    _files(spark, src, parts[:2])
    streams.activity_alert_job(spark, src, root, table=None, max_files=1)
    _files(spark, src, parts[2:])
    streams.activity_alert_job(spark, src, root, table=None, max_files=1)
    got = sorted((r.account, r.window_start, r.total_activity) for r in streams.read_alerts(spark, root).collect())
    batch = windows.activity_alerts(spark.read.parquet(src))
    want = sorted((r.account, r.window_start, r.total_activity) for r in batch.collect())
    assert got == want == [(7, T0, 6000.0), (9, T0 + 60_000, 9000.0)]


def test_balance_updates_keep_last_value_per_key(spark):
    src, root = _scratch() + "/log", _scratch()
    _files(spark, src, [[(0, 0, T0 + 1_000, tx(1, 100))], [(0, 1, T0 + 5_000, tx(1, 200))],
                        [(0, 2, T0 + 12_000, tx(1, -50))]])
    streams.balance_update_job(spark, src, root, table=None, max_files=1)
    got = {r.key: r.balance for r in streams.latest_balances(spark, root).collect()}
    assert got == {f"1-{T0}": 300.0, f"1-{T0 + 10_000}": -50.0}


def _change(id_, op, lsn, account=None, amount=None):
    """A made-up change envelope for the test."""
    import json
    after = None if op == "d" else {"id": id_, "account": account, "amount": amount, "ts": 1_700_000_000_000_000}
    before = {"id": id_, "account": None, "amount": None, "ts": None} if op == "d" else None
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": lsn,
                       "source": {"ts_ms": lsn, "lsn": lsn, "txId": lsn, "schema": "public", "table": "transactions"}})


def test_consumer_stats_second_run_reads_nothing(spark):
    from txflow.plans import jobs
    import os
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    commits = _scratch() + "/commits"
    first = jobs.consumer_stats_job(spark, small, commit_folder=commits).first()
    second = jobs.consumer_stats_job(spark, small, commit_folder=commits).first()
    assert first.total + first.rejected > 0
    assert (second.total, second.rejected, second.total_amount) == (0, 0, 0.0)


def test_publish_round_trip_and_repeat(spark):
    from txflow.plans import jobs
    import os
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    topic = _scratch() + "/topic"
    out1 = jobs.transaction_publish_job(spark, small, topic)
    out2 = jobs.transaction_publish_job(spark, small, topic)
    ledger = spark.read.parquet(os.path.join(small, "ledger.parquet"))
    cols = ["id", "account", "amount", "ts"]
    assert out1.select(*cols).exceptAll(ledger.select(*cols)).count() == 0
    assert ledger.select(*cols).exceptAll(out1.select(*cols)).count() == 0
    both = out1.unionByName(out2)
    assert both.select("partition", "offset").distinct().count() == both.count()
    assert out1.where(F.col("account").isNotNull() & (F.col("account") != 0) & F.col("key").isNull()).count() == 0


def test_ledger_load_assigns_new_ids(spark):
    from txflow.plans import jobs
    import os
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = jobs.ledger_load_job(spark, small, now="2026-03-02 12:00:00", ledger_folder=_scratch())
    staging = spark.read.parquet(os.path.join(small, "ledger_staging.parquet"))
    ledger = spark.read.parquet(os.path.join(small, "ledger.parquet"))
    top = ledger.agg(F.max("id")).first()[0]
    assert out.count() == staging.where("account IS NOT NULL AND amount IS NOT NULL").count()
    assert out.agg(F.min("id")).first()[0] > top
    assert out.select("id").distinct().count() == out.count()
    assert out.where("ts IS NULL").count() == 0


def test_streaming_alerts_revise_windows_changed_by_a_lagging_partition(spark):
    # Made up for the test: partition 0 runs ahead and closes minute 0 while partition 1,
    # which lags, still adds on-time records to it in the next file.
    src, root = _scratch() + "/log", _scratch()
    first = [(0, 0, T0 + 1_000, tx(7, 3000)), (0, 1, T0 + 70_000, tx(5, 1)), (1, 0, T0 + 2_000, tx(7, 1000))]
    second = [(1, 1, T0 + 30_000, tx(7, 1500)), (1, 2, T0 + 45_000, tx(7, 600)), (1, 3, T0 + 75_000, tx(5, 1))]
    _files(spark, src, [first, second])
    streams.activity_alert_job(spark, src, root, table=None, max_files=1)
    got = sorted((r.account, r.window_start, r.total_activity) for r in streams.read_alerts(spark, root).collect())
    batch = windows.activity_alerts(spark.read.parquet(src))
    want = sorted((r.account, r.window_start, r.total_activity) for r in batch.collect())
    assert got == want == [(7, T0, 6100.0)]


def test_streams_keep_records_of_a_partition_hours_behind(spark):
    # Made up for the test: partition 1 trails partition 0 by three hours, the table is a folder
    # of part files, the second file comes after a restart and repeats a record of the first.
    src, hours = _scratch(), 3 * 3_600_000
    first = [(0, 0, T0 + hours, tx(5, 1)), (1, 0, T0 + 1_000, tx(7, 3000))]
    second = [(1, 0, T0 + 1_000, tx(7, 3000)), (1, 1, T0 + 2_000, tx(7, 5000)), (1, 2, T0 + 70_000, tx(5, 1))]
    alerts, balances, archive = _scratch(), _scratch(), _scratch()
    for rows in (first, second):
        _files(spark, f"{src}/txn_log.parquet", [rows])
        streams.activity_alert_job(spark, src, alerts)
        streams.balance_update_job(spark, src, balances)
        streams.dedupe_stream_job(spark, src, archive)
    log_rows = spark.read.parquet(f"{src}/txn_log.parquet")
    got = sorted((r.account, r.window_start, r.total_activity) for r in streams.read_alerts(spark, alerts).collect())
    want = sorted((r.account, r.window_start, r.total_activity) for r in windows.activity_alerts(log_rows).collect())
    assert got == want == [(7, T0, 8000.0)]
    got = sorted((r.account, r.window_start, r.balance) for r in streams.latest_balances(spark, balances).collect())
    want = sorted((r.account, r.window_start, r.balance) for r in windows.late_aware_balances(log_rows).collect())
    assert got == want and len(got) == 3
    kept = spark.read.parquet(f"{archive}/records").select("partition", "offset").collect()
    assert sorted(map(tuple, kept)) == [(0, 0), (1, 0), (1, 1), (1, 2)]


def test_second_ledger_load_gets_new_ids(spark, small_dir):
    from txflow.plans import jobs
    folder = _scratch()
    first = {r.id for r in jobs.ledger_load_job(spark, small_dir, ledger_folder=folder).collect()}
    second = {r.id for r in jobs.ledger_load_job(spark, small_dir, ledger_folder=folder).collect()}
    assert len(first) == len(second) > 0 and not first & second


def test_payload_times_that_are_no_times_are_null(spark):
    from txflow.operators import parse
    times = [1_704_067_200_000_000_000, "12:30:45", -5, "2024-01-01T00:00:00", 1_704_067_200]
    rows = [(0, i, T0, tx(1, 1, timestamp=t)) for i, t in enumerate(times)]
    got = parse.normalize_time(log(spark, rows)).orderBy("offset").select(F.unix_millis("payload_ts")).collect()
    assert [r[0] for r in got] == [None, None, None, T0, T0]
