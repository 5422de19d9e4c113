"""Order-dependent operators against brute-force pandas versions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import T0, log, tx
from txflow.operators import ordered, parse


@pytest.fixture(scope="module")
def sample(spark):
    # A made-up log for the test: random accounts, amounts and types with ties and copies.
    rnd = random.Random(11)
    rows, offsets = [], {0: 0, 1: 0, 2: 0}
    for i in range(400):
        p = rnd.randrange(3)
        ms = T0 + rnd.randrange(0, 120) * 1000  # many equal times across partitions
        acct = rnd.choice([1500, 1500, 1500, 1501, 1502, None, 9])  # one hot account, some missing
        amount = rnd.choice([0, 0.01, -0.01, 12.5, -3.25, 100.0])
        rows.append((p, offsets[p], ms, tx(acct, amount, rnd.choice(["deposit", "Deposit", None]))))
        offsets[p] += rnd.choice([1, 2, 7])
        if i % 50 == 0:
            rows.append(rows[-1])  # a redelivered copy of the same position
    return log(spark, rows)


def _accepted_pdf(sample):
    return parse.accepted_transactions(sample).toPandas().sort_values(["ts", "partition", "offset"]).reset_index(
        drop=True)


def test_number_records(spark, sample):
    got = ordered.number_records(sample.selectExpr("topic", "partition", "offset", "timestamp as ts")
                                 .dropDuplicates(["topic", "partition", "offset"])).toPandas()
    want = (sample.toPandas().drop_duplicates(["topic", "partition", "offset"])
            .sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True))
    want["n"] = range(1, len(want) + 1)
    merged = got.merge(want[["partition", "offset", "n"]], on=["partition", "offset"], suffixes=("", "_w"))
    assert len(merged) == len(want) == len(got)
    assert (merged["n"] == merged["n_w"]).all()


@pytest.mark.parametrize("gap_s", [5, 30])
def test_session_stats_brute_force(spark, sample, gap_s):
    from txflow.operators import windows
    pa = parse.parse_account_amount(sample)
    got = windows.session_stats(pa, f"{gap_s} seconds").toPandas()
    pdf = pa.toPandas().sort_values(["account", "ts", "partition", "offset"])
    want = []
    for acct, g in pdf.groupby("account"):
        start = prev = None
        total, n = 0.0, 0
        for ts, amount in zip(g["ts"], g["amount"]):
            if prev is not None and (ts - prev).total_seconds() > gap_s:
                want.append((acct, start, prev + pd.Timedelta(seconds=gap_s), n, round(total, 2)))
                start, total, n = None, 0.0, 0
            start = ts if start is None else start
            total, n, prev = total + amount, n + 1, ts
        want.append((acct, start, prev + pd.Timedelta(seconds=gap_s), n, round(total, 2)))
    rows = sorted((int(r.account), r.session_start, r.session_end, int(r.records), round(r.total, 2))
                  for r in got.itertuples())
    assert rows == sorted(want)


def test_session_window_merges_exact_gap(spark):
    from txflow.operators import windows
    lg = log(spark, [(0, 0, T0, tx(1, 1)), (0, 1, T0 + 30_000, tx(1, 2)), (0, 2, T0 + 60_001, tx(1, 4))])
    got = sorted((r.records, r.total) for r in windows.session_stats(parse.parse_account_amount(lg)).collect())
    assert got == [(1, 4.0), (2, 3.0)]


def test_hot_account_is_split_across_ranges(spark):
    # Made-up rows: one account holds 90 % of them.
    from pyspark.sql import functions as F
    rows = [(1500 if i % 10 else 7 + i % 3, T0 + i, i % 3, i) for i in range(40_000)]
    df = spark.createDataFrame(rows, "account int, ms long, partition int, offset long").withColumn(
        "ts", F.timestamp_millis("ms"))
    order = ["account", "ts", "partition", "offset"]
    sizes = [r[1] for r in df.repartitionByRange(8, *order).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    numbered = ordered.global_number(df, order, name="g", partitions=8)
    assert numbered.agg(F.min("g"), F.max("g"), F.count_distinct("g")).first() == (1, 40_000, 40_000)


def test_numbering_within_a_few_groups_leaves_them_spread(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(4000).selectExpr("id", "id % 2 AS part")
        got = ordered.number_within(rows, ["part"], ["id"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(got) == 4000 and all(r["n"] == r["id"] // 2 for r in got)
    assert all(len({r["task"] for r in got if r["part"] == part}) > 2 for part in (0, 1))
