"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna
summaries) as partial aggregates, so per-task state is bounded and merged
after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.functions.timefmt import utc_hour


def approx_active_accounts(act: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null accounts per UTC hour (HyperLogLog++, relative sd ``rsd``)."""
    return (act.where(F.col("account").isNotNull())
            .groupBy(utc_hour(F.col("ts")).alias("hour"))
            .agg(F.approx_count_distinct("account", rsd).cast("double").alias("accounts")))


def heavy_hitters(act: DataFrame, key: str = "account", phi: float = 0.01) -> DataFrame:
    """Keys holding more than ``phi`` of all rows, with their counts.

    Counts per key are a partial aggregate (each task sends one row per key it
    saw), so the answer is exact, which satisfies any error bound; the total
    comes from a scalar subquery.
    """
    total = act.agg(F.count(F.lit(1))).scalar()
    counts = act.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") > total * F.lit(phi)).select(key, F.col("records").cast("double"))


def quantiles(df: DataFrame, group: str, value: str, qs, out: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` (NULL is a group), one row per q.

    ``percentile_approx`` with accuracy A keeps the rank error within 1/A of
    the group's size.
    """
    qs = [float(q) for q in qs]
    per = df.groupBy(group).agg(F.percentile_approx(value, qs, accuracy).alias("_vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("v"))
    return per.select(group, F.inline(pairs)).select(group, F.col("q"), F.col("v").cast("double").alias(out))


def amount_quantiles(tx: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of absolute amounts per standard type."""
    rows = (tx.where(F.col("type").isin("deposit", "withdrawal", "transfer", "payment"))
            .select("type", F.abs("amount").alias("_v")))
    return quantiles(rows, "type", "_v", [0.25, 0.5, 0.75, 0.99], "value")


def reply_latency_quantiles(matched: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile reply latency per channel."""
    rows = matched.where(F.col("latency_ms").isNotNull())
    return quantiles(rows, "channel", "latency_ms", [0.5, 0.95, 0.99], "latency_ms")
