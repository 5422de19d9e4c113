"""Reports and profiles whose results SQL does not check, on made-up rows."""

from __future__ import annotations

import json
import os
import statistics
import tempfile

import pytest

from tests.rows import T0, log, tx
from txflow.operators import parse, windows
from txflow.plans import jobs, transactions

HOUR = 3_600_000


@pytest.fixture(scope="module")
def folder(spark):
    """Tables with a small made-up log."""
    root = tempfile.mkdtemp(prefix="txflow-reports-", dir="/tmp")
    rows = [(0, 0, T0, tx(1, 6000, "deposit", timestamp="2024-01-01T00:00:01Z")), (0, 1, T0 + 5, "{broken"),
            (0, 2, T0 + 10, tx(1, 5, "deposit", timestamp="soon")), (1, 0, T0 + HOUR, tx(2, "7")),
            (1, 1, T0 + HOUR + 1, tx(2, "8"))]
    log(spark, [*rows, rows[1]]).write.parquet(f"{root}/txn_log.parquet")
    return root


def test_alert_records_have_five_fields(spark, folder):
    (row,) = transactions.alert_records(spark, folder).collect()
    assert json.loads(row["value"]) == {
        "account": 1, "total_activity": 6005.0, "threshold": 5000.0, "alert_type": "HIGH_ACTIVITY",
        "message": "Account 1 has $6005.00 activity in 1 minute (threshold: $5000.0)"}


def test_dead_letter_summary_counts_each_record_once(spark, folder):
    got = {(r["partition"], r["records"], r["first_offset"], r["last_offset"]) for r in
           transactions.dead_letter_summary(spark, folder).collect()}
    assert got == {(0, 1, 1, 1), (1, 2, 0, 1)}


def test_producer_skew_profile(spark, folder):
    rows = {r["records"]: r for r in transactions.producer_skew_profile(spark, folder).collect()}
    assert (rows[3]["unreadable"], rows[3]["median_skew_ms"], rows[3]["min_skew_ms"]) == (2, -1000, -1000)
    assert (rows[2]["unreadable"], rows[2]["p99_skew_ms"]) == (2, None)


def test_every_fanned_out_job_reaches_the_end_of_the_log(spark, folder):
    got = {(r["job"], r["partition"]): r["position"] for r in jobs.fan_out(spark, folder).collect()}
    assert got == {(j, p): p_end for j in ("activity_alerts", "balance_updates", "raw_archive") for p, p_end in ((0, 3), (1, 2))}


def test_sliding_windows_of_uneven_steps(spark):
    rows = parse.parse_account_amount(log(spark, [(0, i, T0 + 7000 * i, tx(1, i)) for i in range(20)]))
    got = {(r["window_start"], r["window_end"], r["records"], r["total"]) for r in
           windows.sliding_stats(rows, "50 seconds", "20 seconds").collect()}
    want = set()
    for start in range(T0 - 60_000, T0 + 160_000, 20_000):
        inside = [i for i in range(20) if start <= T0 + 7000 * i < start + 50_000]
        want |= {(start, start + 50_000, len(inside), float(sum(inside)))} if inside else set()
    assert got == want


def test_sliding_windows_are_dealt_by_the_size_of_the_input(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="txflow-sliding-", dir="/tmp") + "/log"
    log(spark, [(0, i, T0 + 7000 * i, tx(i % 2, i)) for i in range(60)]).coalesce(1).write.parquet(folder)
    monkeypatch.setattr(windows, "WINDOW_BYTES", 100)
    found = windows.sliding_stats(parse.parse_account_amount(spark.read.parquet(folder)), "40 seconds", "1 second")
    assert found.rdd.getNumPartitions() > 16  # twice the session's shuffle partitions
    got = {(r["account"], r["window_start"]): (r["records"], r["total"]) for r in found.collect()}
    want = {}
    for start in range(T0 - 40_000, T0 + 420_000, 1000):
        for account in (0, 1):
            inside = [i for i in range(account, 60, 2) if start <= T0 + 7000 * i < start + 40_000]
            want |= {(account, start): (len(inside), float(sum(inside)))} if inside else {}
    assert got == want and found.count() == len(want)
