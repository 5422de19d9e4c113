"""Stateful stream operators against their batch definitions, across restarts."""

from __future__ import annotations

import tempfile

from tests.rows import T0, log, tx
from txflow.streaming import jobs as streams


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="txflow-stream-", dir="/tmp")


def _run_to_folder(df, out, ck):
    q = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def test_session_stream_emits_closed_sessions(spark):
    src, out, ck = _scratch() + "/log", _scratch(), _scratch()
    rows = [(0, 0, T0, tx(1, 1)), (0, 1, T0 + 20_000, tx(1, 2)), (0, 2, T0 + 200_000, tx(1, 4)),
            (0, 3, T0 + 900_000, tx(2, 8))]  # the last row moves the watermark past the first sessions
    log(spark, rows).coalesce(1).write.mode("append").parquet(src)
    stream = streams.session_stats_stream(streams.parsed_log_stream(spark, src, table=None))
    _run_to_folder(stream, out, ck)
    got = sorted((r.account, r.records, r.total) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1, 4.0), (1, 2, 3.0)]


def test_sustained_lag_stream_continues_runs_across_batches(spark):
    # Made-up lag samples of two series every 15 s; total lag crosses 1,000 for 8 minutes
    # in the middle, split over three files so a run spans micro-batches and a restart.
    import datetime as dt
    from txflow.operators import metrics
    src, root = _scratch() + "/samples", _scratch()
    base = T0 // 1000
    rows = []
    for i in range(80):
        ts = dt.datetime.fromtimestamp(base + i * 15 + 1, tz=dt.timezone.utc)
        high = 20 <= i < 52
        for g in ("a", "b"):
            labels = '{"consumer_group":"%s","job":"kafka","topic":"t"}' % g
            rows.append(("kafka_consumer_lag_sum", labels, ts, 700.0 if high else 10.0))
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    parts = [r for r in (df.where(f"ts < timestamp_seconds({base + 30 * 15})"),
                         df.where(f"ts >= timestamp_seconds({base + 30 * 15}) and ts < timestamp_seconds({base + 45 * 15})"),
                         df.where(f"ts >= timestamp_seconds({base + 45 * 15})"))]
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(src)
    streams.sustained_lag_job(spark, src, root, table=None, max_files=1, delay="0 seconds")
    parts[2].coalesce(1).write.mode("append").parquet(src)
    streams.sustained_lag_job(spark, src, root, table=None, max_files=1, delay="0 seconds")
    got = sorted((r.step, r.lag, r.pending_since) for r in streams.read_lag_alerts(spark, root).collect())
    grid = metrics.Grid(T0 + 15_000, T0 + 79 * 15_000, 15_000)
    want = sorted((r.step, r.lag, r.pending_since)
                  for r in metrics.sustained_lag_alerts(spark.read.parquet(src), grid).collect())
    assert got and got == want


def test_hourly_distinct_accounts_stream(spark):
    # Made-up records over two hours; a later record moves the watermark past both hours.
    from txflow.operators.parse import activity_policy
    src, out, ck = _scratch() + "/log", _scratch(), _scratch()
    rows = [(0, i, T0 + (i % 120) * 60_000, tx(100 + i % 37, 5)) for i in range(240)]
    rows.append((0, 999, T0 + 5 * 3_600_000, tx(1, 1)))
    log(spark, rows).coalesce(1).write.mode("append").parquet(src)
    act = streams.parsed_log_stream(spark, src, table=None, policy=activity_policy)
    _run_to_folder(streams.active_accounts_stream(act), out, ck)
    got = sorted((r.hour.timestamp(), r.accounts) for r in spark.read.parquet(out).collect())
    assert [a for _, a in got] == [37.0, 37.0]
