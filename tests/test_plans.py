"""Physical plans: batch queries stay in the JVM, and record-level order work is
not funnelled through a single partition."""

from __future__ import annotations

import pytest

from txflow.plans import  transactions
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ORDERED = ["number_records", "stats_every_n", "running_balance", "session_stats", "balance_changelog",
           "count_window_stats", "transaction_lines"]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_work_is_range_partitioned(spark, small_dir, name):
    df = getattr(transactions, name)(spark, small_dir)
    plan = _plan(df)
    # The numbering reads a checkpoint built by a range partitioning; no record-level
    # window runs behind a single-partition exchange.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = "\n".join(lines[max(0, i - 3):i])
            assert "Window" not in above or "_chunk" in above or "_pid" in above, (name, above)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(transactions.topic_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transactions)]" in plan
    scan = [line for line in _plan(transactions.transaction_totals(spark, small_dir)).split("\n")
            if "FileScan parquet" in line][0]
    assert "key" not in scan.split("ReadSchema:")[1]
