"""The limit watch over late records and restarts against a plain version."""

from __future__ import annotations

import json
import random
import tempfile

from tests.rows import T0, log, tx
from txflow.operators import cdc
from txflow.streaming import limits

HOUR = 3_600_000


def limit_change(id_, op, lsn, ms, account=None, limit=None) -> str:
    """A made-up change of the limits table."""
    row = {"id": id_, "account": account, "daily_limit": limit, "updated_at": ms * 1000}
    return json.dumps({"before": {"id": id_} if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": ms,
                       "source": {"ts_ms": ms, "lsn": lsn, "txId": lsn, "schema": "public", "table": "account_limits"}})


# id, op, lsn, time, account, limit; the third event was committed before the second one took effect.
CHANGES = [(1, "c", 1, T0 + 2 * HOUR, 7, 50.0), (1, "u", 2, T0 + 6 * HOUR, 7, 80.0), (1, "u", 3, T0 + 5 * HOUR, 7, 20.0),
           (2, "c", 4, T0 + 8 * HOUR, 7, 10.0), (2, "d", 5, T0 + 9 * HOUR), (3, "c", 6, T0 + HOUR, 8, None)]


def changes(spark):
    rows = [(0, i, c[3], limit_change(*c)) for i, c in enumerate(CHANGES)]
    return log(spark, [*rows, (0, 9, T0, rows[0][3])], cdc.LIMITS_TOPIC)  # the first one is sent again


def limit_of(account, ms, usual, events=CHANGES):
    latest = {}
    for id_, op, lsn, at, *row in events:
        if at <= ms and lsn > latest.get(id_, (0,))[0]:
            latest[id_] = (lsn, op, row)
    found = [row[1] for _, op, row in latest.values() if op != "d" and row[0] == account and row[1] is not None]
    return min(found, default=usual.get(account))


def test_late_records_change_the_sums_after_them(spark):
    r = random.Random(6)
    usual, accounts = {7: 100.0, 8: 30.0}, [(7, "Ann", 100.0), (8, "Bo", 30.0), (9, "Cy", None)]
    # Made-up records of two partitions over two days; a third of them are late by up to five hours.
    rows = [(p, i, T0 + i * HOUR - r.choice([0, 0, r.randint(0, 5 * HOUR)]),
             tx(r.choice([7, 7, 8, 9, 10]), r.choice([-20.01, -9.99, 15, 0, -3.3])))
            for i in range(36) for p in (0, 1)] + [(0, 99, T0, tx(None, -5)), (1, 99, T0, "broken")]
    src, root = tempfile.mkdtemp(prefix="txflow-limits-", dir="/tmp") + "/log", tempfile.mkdtemp(prefix="txflow-limits-", dir="/tmp")
    lookup = spark.createDataFrame(accounts, "account long, holder string, daily_limit double")
    for a, b in ((0, 30), (30, 50), (48, 74)):  # the last two records of the second part come again
        log(spark, rows[a:b]).coalesce(1).write.mode("append").parquet(src)
        limits.limit_watch_job(spark, src, root, lambda: lookup, lambda: changes(spark), table=None)
    want, spent = {}, {}
    for ms, part, offset, value in sorted((ms, p, o, json.loads(v)) for p, o, ms, v in rows[:72]):
        account, amount, day = value["account"], value["amount"], (value["account"], ms // (24 * HOUR))
        spent[day] = spent.get(day, 0) + max(0, -round(amount * 100))
        limit = limit_of(account, ms, usual)
        want[part, offset] = (account, amount, dict((a, h) for a, h, _ in accounts).get(account), limit, spent[day] / 100,
                              amount < 0 and limit is not None and spent[day] / 100 > limit)
    got = {(r[0], r[1]): tuple(r)[2:] for r in limits.read_watched(spark, root).collect()}
    assert got == want and any(w[-1] for w in want.values())


def test_overlapping_limits_take_no_more_work_than_there_are_changes(spark):
    r = random.Random(3)
    # Made up: one account with 300 limits rows that all overlap, and as many records between their changes.
    rows = [(i, "c" if i < 300 else r.choice("uud"), i, T0 + r.randint(0, 5 * HOUR), 7, r.choice([None, *range(5, 90)]))
            for i in range(300)]
    rows += [(i % 300, r.choice("uud"), 300 + i, T0 + r.randint(5 * HOUR, 9 * HOUR), 7, float(r.randint(5, 90))) for i in range(300)]
    sent = log(spark, [(0, i, c[3], limit_change(*c)) for i, c in enumerate(rows)], cdc.LIMITS_TOPIC)
    times = [(r.randint(T0 - HOUR, T0 + 10 * HOUR),) for _ in range(200)] + [(c[3] + d,) for c in rows[::9] for d in (-1, 0)]
    asked = spark.createDataFrame(times, "ms long").selectExpr("ms", "timestamp_millis(ms) ts", "7 account")
    usual = spark.createDataFrame([(7, "Ann", 100.0)], "account int, holder string, daily_limit double")
    found = limits.limits_at(asked, usual, sent)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    got = {x["ms"]: x["daily_limit"] for x in found.collect()}
    assert got == {ms: limit_of(7, ms, {7: 100.0}, rows) for ms, in times}
