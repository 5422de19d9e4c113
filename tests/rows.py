"""Builders for small log tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def log(spark: SparkSession, rows, topic: str = "transactions") -> DataFrame:
    """rows: (partition, offset, ms, value text or None[, key text])."""
    out = []
    for r in rows:
        part, off, ms, value = r[:4]
        key = r[4] if len(r) > 4 else None
        out.append((key.encode() if key is not None else None, value.encode() if value is not None else None,
                    topic, part, off, at(ms)))
    return spark.createDataFrame(out, LOG)


def tx(account, amount, type_=None, **extra) -> str:
    import json
    d = {"account": account, "amount": amount}
    if type_ is not None:
        d["type"] = type_
    d.update(extra)
    return json.dumps(d)
