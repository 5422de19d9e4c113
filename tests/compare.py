"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["txn_log", "group_commits", "ledger", "ledger_staging", "ledger_changes", "contract_outbox",
          "metric_samples", "accounts", "check_requests", "check_replies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _coarse(rows):
    """Pair each row with a sort key in which floats are rounded coarsely."""
    return [(tuple(round(v, 2) if isinstance(v, float) else str(v) for v in r), r) for r in rows]


def _close(x, y, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_):
                return False
        elif u != v:
            return False
    return len(x) == len(y)


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in records)


def assert_same(spark_df, sql: str, folder: str, digits: int = 6, columns: list[str] | None = None):
    con = duck(folder)
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    d_rows = rel.fetchall()
    cols = columns or d_cols
    got = rows_of(spark_df.select(*cols).collect(), digits)
    idx = [d_cols.index(c) for c in cols]
    want = rows_of([[r[i] for i in idx] for r in d_rows], digits)
    missing, extra = want - got, got - want
    if missing and extra and sum(missing.values()) == sum(extra.values()):
        # Same rows up to floating-point noise in the last digits?
        a, b = sorted(_coarse(missing.elements())), sorted(_coarse(extra.elements()))
        if all(_close(x, y) for (_, x), (_, y) in zip(a, b)):
            return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
