"""Named queries over scraped metrics and over the log's own positions.

Each query takes the grid of steps, or the day, that it covers; by default the
last two hours of ``DAY`` in 15 s steps, and all of ``DAY`` for tick series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.operators import lag, metrics
from txflow.sources.tables import read_table

DAY_MS = 86_400_000


def day_start_ms(day: dt.date) -> int:
    """Epoch ms of the UTC midnight that starts ``day``."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def dashboard_grid(day: dt.date, hours: int = 2, step_ms: int = 15_000) -> metrics.Grid:
    """Steps every 15 s over the last ``hours`` of ``day``."""
    end = day_start_ms(day) + DAY_MS
    return metrics.Grid(end - hours * 3_600_000 + step_ms, end, step_ms)


DAY = dt.date(2026, 3, 2)
DASHBOARD = dashboard_grid(DAY)


def _samples(spark, folder) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def gauge_at(spark, folder, metric: str = metrics.CONSUMER_LAG, lookback="5 minutes", grid: metrics.Grid = DASHBOARD):
    """Each gauge series' value at every dashboard step."""
    s = _samples(spark, folder)
    return metrics.gauge_at(s, metric, grid, lookback).select("series_id", "step", "value")


def total_lag(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Consumer lag summed over all lag series per step."""
    return metrics.total_lag(_samples(spark, folder), grid)


def lag_by_group(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Consumer lag per consumer group per step."""
    return metrics.lag_by_group(_samples(spark, folder), grid)


def series_count(spark, folder, metric: str = metrics.CONSUMER_LAG, by: str | None = None, grid: metrics.Grid = DASHBOARD):
    """Live series of a metric per step."""
    s = _samples(spark, folder)
    return metrics.series_count(s, grid, metric, by)


def broker_health(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Broker state labelled per step."""
    return metrics.broker_health(_samples(spark, folder), grid)


def broker_down_alerts(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Broker series in state 0 per step."""
    return metrics.broker_down_alerts(_samples(spark, folder), grid)


def counter_rate(spark, folder, metric: str = metrics.MESSAGES_IN, range_="1 minute", grid: metrics.Grid = DASHBOARD):
    """Per-second increase of each counter series per step."""
    s = _samples(spark, folder)
    return metrics.counter_rate(s, metric, grid, range_).select("series_id", "step", "rate")


def byte_rates(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Bytes in and out per second per label set."""
    return metrics.byte_rates(_samples(spark, folder), grid)


def total_rate(spark, folder, range_="5 minutes", grid: metrics.Grid = DASHBOARD):
    """Messages per second over all topics."""
    s = _samples(spark, folder)
    return metrics.total_rate(s, grid, range_)


def rate_by_topic(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Messages per second per topic."""
    return metrics.rate_by_topic(_samples(spark, folder), grid)


def top_topics(spark, folder, k: int = 5, grid: metrics.Grid = DASHBOARD):
    """The k busiest topics per step."""
    s = _samples(spark, folder)
    return metrics.top_topics(s, grid, k)


def threshold_bands(spark, folder, grid: metrics.Grid = DASHBOARD):
    """Throughput and lag coloured by the dashboard's thresholds."""
    return metrics.threshold_bands(_samples(spark, folder), grid)


def throughput_health(spark, folder, drop_ratio: float = 0.5, grid: metrics.Grid = DASHBOARD):
    """Topic series whose rate drops to zero or falls sharply."""
    s = _samples(spark, folder)
    return metrics.throughput_health(s, grid, drop_ratio)


def sustained_lag_alerts(spark, folder, threshold: float = 1000, hold="5 minutes", grid: metrics.Grid = DASHBOARD):
    """Steps at which total lag has stayed above the threshold for the hold period."""
    s = _samples(spark, folder)
    return metrics.sustained_lag_alerts(s, grid, threshold, hold)


def consumer_lag(spark, folder):
    """Lag per consumer group and partition from log end and latest commit."""
    return lag.consumer_lag(read_table(spark, folder, "txn_log"), read_table(spark, folder, "group_commits"))


def consumer_lag_timeline(spark, folder, day: dt.date = DAY):
    """Each group's lag per partition minute by minute over the day."""
    log = read_table(spark, folder, "txn_log")
    start = day_start_ms(day)
    return lag.consumer_lag_timeline(log, read_table(spark, folder, "group_commits"), start + 60_000,
                                     start + DAY_MS, "1 minute")


def topic_counters(spark, folder, every="10 seconds", day: dt.date = DAY):
    """Exporter-style cumulative counters per partition every 10 seconds over the day."""
    log = read_table(spark, folder, "txn_log")
    start = day_start_ms(day)
    return lag.topic_counters(log, start + 10_000, start + DAY_MS, every)


def partition_watermarks(spark, folder, day: dt.date = DAY):
    """Each log partition's greatest log time minute by minute over the day, and the slowest partition."""
    log = read_table(spark, folder, "txn_log")
    start = day_start_ms(day)
    return lag.partition_watermarks(log, start + 60_000, start + DAY_MS, "1 minute")
