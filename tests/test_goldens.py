"""Worked examples of the platform's behaviour, on small hand-built logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import T0, log, tx
from txflow.operators import metrics, parse, windows


@pytest.mark.parametrize("amounts,spacing,expected", [
    ([1000, 2000, 3000, 1000], 1, [7000.0]),
    ([600] * 10, 1, [6000.0]),
    ([2500, 2500], 1, []),
    ([2500, 2500.01], 1, [5000.01]),
    ([3000, -3000], 1, [6000.0]),
])
def test_activity_alerts(spark, amounts, spacing, expected):
    lg = log(spark, [(0, i, T0 + i * spacing * 1000, tx(7, a)) for i, a in enumerate(amounts)])
    got = [r.total_activity for r in windows.high_activity_alerts(parse.parse_activity(lg)).collect()]
    assert got == expected


def test_alerts_split_at_a_minute_boundary(spark):
    rows = [(0, i, T0 + 55_000 + i * 1000, tx(7, 600)) for i in range(10)]
    assert windows.high_activity_alerts(parse.parse_activity(log(spark, rows))).count() == 0


def test_late_records_per_partition(spark):
    # Three deliveries of (second, amount) in one partition: (101, 1), (115, 2); (102, 10), (112, 20);
    # (103, 100), (121, 200); windows of 10 s, no grace.
    seq = [(101, 1), (115, 2), (102, 10), (112, 20), (103, 100), (121, 200)]
    lg = log(spark, [(0, i, T0 + s * 1000, tx(1, a)) for i, (s, a) in enumerate(seq)])
    late = {r.offset: r.late for r in windows.late_records(lg).collect()}
    assert late == {0: False, 1: False, 2: True, 3: False, 4: True, 5: False}
    sums = {(r.window_start - T0) // 1000: r.balance for r in windows.late_aware_balances(lg).collect()}
    assert sums == {100: 1.0, 110: 22.0, 120: 200.0}
    everything = {(r.window_start - T0) // 1000: r.balance
                  for r in windows.windowed_balance(parse.parse_account_amount(lg)).collect()}
    assert everything == {100: 111.0, 110: 22.0, 120: 200.0}


# Made-up payloads covering each parser policy.
PAYLOADS = [
    ('{"account":1,"amount":-2.5,"type":"payment"}', -2.5, 2.5, -2.5),
    ('{"account":1,"amount":2}', 2.0, 2.0, 2.0),
    ('{"account":1,"amount":"12.5","type":"deposit"}', None, 12.5, None),
    ('{"account":1,"type":"deposit"}', 0.0, 0.0, None),
    ('{"account":1,"amount":null,"type":"deposit"}', None, None, None),
    ('{"amount":3,"type":"deposit"}', 3.0, 3.0, None),
    ('{"account":1,"amount":NaN}', None, None, None),
    ('{"account":1,"amount":Infinity}', None, None, None),
    ('{"account":"1","amount":1}', None, None, None),
    ('{"account":1,"amount":true}', None, None, None),
    ("oops", None, None, None),
    ("[1]", None, None, None),
    ("null", None, None, None),
    ("", None, None, None),
]


@pytest.mark.parametrize("payload,stats_amount,activity,signed", PAYLOADS)
def test_parser_policies(spark, payload, stats_amount, activity, signed):
    lg = log(spark, [(0, 0, T0, payload)])
    p = parse.parse_transactions(lg).first()
    assert p.accepted == (stats_amount is not None)
    assert (p.reject_reason is None) == p.accepted
    if p.accepted:
        assert p.amount == stats_amount
    a = parse.parse_activity(lg).collect()
    assert [r.activity for r in a] == ([] if activity is None else [activity])
    s = parse.parse_account_amount(lg).collect()
    assert [r.amount for r in s] == ([] if signed is None else [signed])
    dead = parse.dead_letters(lg).count()
    assert dead == (0 if p.accepted else 1)


def test_missing_type_and_id_take_defaults(spark):
    p = parse.parse_transactions(log(spark, [(0, 0, T0, '{"account":5,"amount":1,"type":null}')])).first()
    assert (p.type, p.transaction_id) == ("unknown", "N/A")


def test_payload_time_encodings(spark):
    rows = [(0, 0, T0, '{"timestamp": "2024-01-01T00:00:00.5"}'), (0, 1, T0, '{"timestamp": "2024-01-01T00:00:00Z"}'),
            (0, 2, T0, '{"timestamp": 1704067200}'), (0, 3, T0, '{"timestamp": "1704067200000"}'),
            (0, 4, T0, '{"timestamp": "not a time"}'), (0, 5, T0, "oops")]
    got = {r.offset: r.skew_ms for r in parse.normalize_time(log(spark, rows)).collect()}
    assert got == {0: -500, 1: 0, 2: 0, 3: 0, 4: None, 5: None}


# Made-up contract records: version 1, version 2 with a merchant, version 2 with null new fields,
# version 2 with the new type symbol, and broken ones.
OUTBOX = [
    (1, 1, '{"id":"TXN-1","account":1,"amount":1.5,"timestamp":1,"type":"deposit","description":"x"}'),
    (2, 2, '{"id":"TXN-2","account":2,"amount":2,"timestamp":2,"type":"payment","merchant":"m"}'),
    (3, 2, '{"id":"TXN-3","account":3,"amount":3,"timestamp":3,"type":"payment","merchant":null,"location":null}'),
    (4, 2, '{"id":"TXN-4","account":4,"amount":4,"timestamp":4,"type":"refund"}'),
    (5, 1, '{"id":"TXN-5","account":5,"amount":5,"timestamp":5,"type":"refund"}'),
    (6, 1, '{"id":"TXN-6","account":3000000000,"amount":"6","timestamp":"2024","type":"Deposit"}'),
    (7, None, '{"id":"TXN-7","account":7,"amount":7,"timestamp":7,"type":"deposit"}'),
    (8, 1, '{"id":"TXN-8","account":8'),
]


def test_rate_rule(spark):
    # Step 60 s, range 60 s; samples at 10..60 s.
    def rate(times, values):
        rows = [("m", '{"topic":"t"}', at_ms(T0 + t * 1000), float(v)) for t, v in zip(times, values)]
        df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
        g = metrics.Grid(T0 + 60_000, T0 + 60_000, 60_000)
        return [r.rate for r in metrics.counter_rate(df, "m", g, "1 minute").collect()]

    assert rate([10, 20, 30, 40, 50, 60], [100, 110, 120, 130, 140, 150]) == pytest.approx([1.0])
    assert rate([10, 20, 30, 40, 50, 60], [100, 110, 120, 5, 15, 25]) == pytest.approx([0.9])
    assert rate([40, 50, 60], [0, 10, 20]) == pytest.approx([1 / 3])
    assert rate([60], [7]) == []


def at_ms(ms):
    from tests.rows import at
    return at(ms)


def test_gauge_lookback_and_staleness(spark):
    rows = [("g", '{"b":"2","a":"1"}', at_ms(T0 + 1_000), 5.0), ("g", '{"a":"1","b":"2"}', at_ms(T0 + 31_000), 7.0),
            ("g", '{"a":"1","b":"2"}', at_ms(T0 + 31_000), 7.0), ("g", '{"a":"1","b":"2"}', at_ms(T0 + 46_000),
                                                                  float("nan"))]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    g = metrics.Grid(T0 + 15_000, T0 + 400_000, 15_000)
    got = [(r.series_id, (int(r.step.timestamp() * 1000) - T0) // 1000, r.value)
           for r in metrics.gauge_at(df, "g", g).orderBy("step").collect()]
    assert got == [('g{a="1",b="2"}', 15, 5.0), ('g{a="1",b="2"}', 30, 5.0), ('g{a="1",b="2"}', 45, 7.0)]
