"""Topic-to-topic jobs and the archive, across batches, restarts and redelivery."""

from __future__ import annotations

import json
import tempfile


from tests.rows import T0, log, tx
from txflow.operators import parse, windows
from txflow.streaming import jobs as streams
from txflow.streaming import topics


def scratch() -> str:
    return tempfile.mkdtemp(prefix="txflow-topics-", dir="/tmp")


def append(spark, folder: str, rows) -> None:
    log(spark, rows).coalesce(1).write.mode("append").parquet(folder)


# Made-up transactions: two source partitions, a refund and a broken record that the contract refuses.
FIRST = [(0, 0, T0, tx(1, 5, "deposit")), (0, 1, T0 + 1, tx(2, 6.25, "payment", note="ü")), (0, 2, T0 + 2, "{broken"),
         (1, 0, T0 + 3, tx(1, -1, "refund")), (1, 1, T0 + 4, tx(1, 7, "deposit"))]
SECOND = [(0, 3, T0 + 5, tx(1, 8, "transfer")), (1, 2, T0 + 6, tx(None, 9, "deposit")), (1, 3, T0 + 7, tx(1, 10, "deposit"))]


def test_archive_lands_each_record_once_in_its_hour(spark):
    src, root = scratch() + "/log", scratch()
    hour = 3_600_000
    rows = [(0, 0, T0 - 1, "a", "k"), (0, 1, T0, "", None), (0, 2, T0 + hour, None), (1, 0, T0 + 25 * hour, "éé"),
            (0, 3, T0 + 5, "late")]
    append(spark, src, rows[:3])
    topics.archive_job(spark, src, root, table=None)
    append(spark, src, [*rows[3:], rows[1]])
    for _ in range(2):
        topics.archive_job(spark, src, root, table=None)
    held = topics.read_archive(spark, root)
    assert sorted(map(str, held.drop("date", "hour", "batch").collect())) == sorted(map(str, log(spark, rows).collect()))
    assert {(str(r["date"]), r["hour"]) for r in held.collect()} == {
        ("2023-12-31", 23), ("2024-01-01", 0), ("2024-01-01", 1), ("2024-01-02", 1)}
    found = {(round(r["hour"].timestamp() * 1000) - T0, r["partition"]): tuple(r)[2:]
             for r in topics.read_manifest(spark, root).collect()}
    assert found == {(-hour, 0): (1, 0, 0, 1), (0, 0): (2, 1, 3, 4), (hour, 0): (1, 2, 2, 0), (25 * hour, 1): (1, 0, 0, 4)}


def test_dead_letters_are_repaired_without_touching_the_rest(spark):
    # Made-up payloads: value, and what it is repaired to (None: kept as it is).
    cases = [('{"account": "0012", "amount": "-07.50", "note": "x  y", "n": 1.10}',
              '{"account": 12, "amount": -7.50, "note": "x  y", "n": 1.10}'),
             ('{"account":"5","amount":3,"old":{"account":"9"}}', '{"account":5,"amount":3,"old":{"account":"9"}}'),
             (r'{"account":"7","amount":"1"}', '{"account":7,"amount":1}'),
             (r'{"note":"\"account\": \"4\"","account":"8"}', r'{"note":"\"account\": \"4\"","account":8}'),
             *((f'{{"account":{a},"amount":{b}}}', None) for a, b in [
                 ('" 5"', 1), ('"+5"', 1), ('"5"', '"1e3"'), ('"٣"', 1), ('""', 1), ('"5"', '"1."'), ('"99999999999"', 1),
                 ('"5\\n"', 1), ("true", '"1"'), (5, "null")]), ("[1]", None), ("", None)]
    rows = [(0, i, T0, value, "k") for i, (value, _) in enumerate(cases)]
    got = {r["offset"]: r for r in parse.repair_dead_letters(log(spark, [*rows, rows[0], (1, 0, T0, tx(1, 2))])).collect()}
    assert len(got) == len(cases)
    for i, (value, repaired) in enumerate(cases):
        assert got[i]["repaired"] == (repaired is not None), value
        assert got[i]["value"].decode() == (repaired or value) and bytes(got[i]["key"]) == b"k" and got[i]["reason"]


def test_corrected_balances_are_complete(spark):
    src, root = scratch() + "/log", scratch()
    late = [(0, 0, T0, tx(1, 5)), (0, 1, T0 + 30_000, tx(1, 1)), (0, 2, T0 + 1, tx(1, 2.5)), (0, 3, T0 + 2, tx(2, 4)),
            (0, 4, T0 + 3, tx(3, 4)), (0, 5, T0 + 4, tx(3, -4))]  # made up: the last four come after their window closed
    append(spark, src, late)
    streams.balance_update_job(spark, src, root, table=None)
    for _ in range(2):  # the second run changes nothing
        rows = spark.read.parquet(src)
        got = {r["account"]: tuple(r)[2:] for r in streams.correct_balances(spark, rows, root).collect()}
        assert got == {1: (1, 5.0, 7.5, 2.5), 2: (1, None, 4.0, 4.0), 3: (2, None, 0.0, 0.0)}
        held = {(r["account"], r["window_start"]): r["balance"] for r in streams.latest_balances(spark, root).collect()}
        whole = windows.windowed_balance(parse.parse_account_amount(rows)).collect()
        assert held == {(r["account"], r["window_start"]): r["balance"] for r in whole}
