"""Dashboard queries over scraped broker and consumer metrics.

A series is one metric with one label set; its id is the metric name and the
labels sorted by name, ``metric{a="x",b="y"}``.  Queries are evaluated on a
grid of steps ``start, start + step, ..., end``.

Range lookups ("the latest sample in (T - lookback, T]", "all samples in
(T - range, T]") are not joins here: each sample is expanded to the grid
steps it can serve - at most lookback/step or range/step of them, a fixed
factor - and the steps are then grouped.  Work grows linearly with the
samples and no step-by-sample pairs are formed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.functions.timefmt import duration_ms
from txflow.operators.ordered import prefix_sums

MESSAGES_IN = "kafka_server_brokertopicmetrics_messagesin_total"
BYTES_IN = "kafka_server_brokertopicmetrics_bytesin_total"
BYTES_OUT = "kafka_server_brokertopicmetrics_bytesout_total"
CONSUMER_LAG = "kafka_consumer_lag_sum"
BROKER_STATE = "kafka_server_kafkaserver_brokerstate"
OFFLINE_PARTITIONS = "kafka_controller_kafkacontroller_offlinepartitionscount"


@dataclass(frozen=True)
class Grid:
    """Steps start, start + step, ..., up to end, all in epoch milliseconds."""
    start_ms: int
    end_ms: int
    step_ms: int = 15_000

    @property
    def steps(self) -> int:
        return (self.end_ms - self.start_ms) // self.step_ms + 1

    def step_ts(self, k: Column) -> Column:
        return F.timestamp_millis(F.lit(self.start_ms) + k * F.lit(self.step_ms))


def labels_map(labels: Column) -> Column:
    return F.from_json(labels, "map<string,string>")


def labels_id(m: Column) -> Column:
    """Labels sorted by name as name="value" joined by ','."""
    entries = F.array_sort(F.map_entries(m))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"'))), ",")


def series(samples: DataFrame, metrics=None) -> DataFrame:
    """Samples with ``labels`` as a map, ``labels_id`` and ``series_id``; copies once."""
    rows = samples
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(*([metrics] if isinstance(metrics, str) else metrics)))
    m = labels_map(F.col("labels"))
    out = rows.select("metric", m.alias("lmap"), "ts", "value").withColumn("labels_id", labels_id(F.col("lmap")))
    out = out.withColumn("series_id", F.concat(F.col("metric"), F.lit("{"), F.col("labels_id"), F.lit("}")))
    return out.dropDuplicates(["series_id", "ts"])


def _step_index_from(ms: Column, grid: Grid) -> Column:
    """Index of the first grid step at or after ``ms``."""
    return F.greatest(F.ceil((ms - F.lit(grid.start_ms)) / F.lit(grid.step_ms)), F.lit(0)).cast("long")


def _step_index_before(ms: Column, grid: Grid) -> Column:
    """Index of the last grid step strictly before ``ms``."""
    last = F.ceil((ms - F.lit(grid.start_ms)) / F.lit(grid.step_ms)).cast("long") - 1
    return F.least(last, F.lit(grid.steps - 1))


def _explode_steps(df: DataFrame, first: Column, last: Column, grid: Grid) -> DataFrame:
    """One row per grid step index in [first, last]; none when last < first
    (``sequence`` would count down)."""
    return (df.withColumn("_k", F.explode(F.when(last >= first, F.sequence(first, last))))
            .where((F.col("_k") >= 0) & (F.col("_k") < grid.steps)))


def _within(samples: DataFrame, grid: Grid, before_ms: int) -> DataFrame:
    """Samples that a step of ``grid`` can see, looking back ``before_ms``; the scan prunes by this."""
    def at(ms: int) -> Column:
        return F.timestamp_millis(F.lit(ms))
    return samples.where((F.col("ts") > at(grid.start_ms - before_ms)) & (F.col("ts") <= at(grid.end_ms)))


def gauge_at(samples: DataFrame, metric, grid: Grid, lookback="5 minutes") -> DataFrame:
    """Each series' latest sample in (T - lookback, T] at every step T; NaN means none.

    A sample serves the steps from its own time until the next sample of the
    series or the end of the lookback, whichever comes first.
    """
    lb = duration_ms(lookback)
    s = series(_within(samples, grid, lb), metric).withColumn("_ms", F.unix_millis("ts"))
    nxt = F.lead("_ms").over(Window.partitionBy("series_id").orderBy("_ms"))
    s = s.withColumn("_until", F.least(F.coalesce(nxt, F.lit(1 << 62)), F.col("_ms") + F.lit(lb)))
    ex = _explode_steps(s, _step_index_from(F.col("_ms"), grid), _step_index_before(F.col("_until"), grid), grid)
    return ex.where(~F.isnan("value")).select("series_id", grid.step_ts(F.col("_k")).alias("step"), "value",
                                               "lmap", "labels_id", "metric")


def counter_rate(samples: DataFrame, metric, grid: Grid, range_="1 minute") -> DataFrame:
    """Per-second increase of each counter series at each step, allowing for resets.

    Per series and step T the samples in (T - R, T] give n, first and last
    time and the first value; each sample's increase over the series'
    previous sample (its value when the counter fell) is summed, less the
    first sample's own increase, which refers to a sample outside the range.
    The extrapolation rule then scales the increase to the whole range.
    """
    r = duration_ms(range_)
    s = series(_within(samples, grid, r), metric).where(~F.isnan("value")).withColumn("_ms", F.unix_millis("ts"))
    prev = F.lag("value").over(Window.partitionBy("series_id").orderBy("_ms"))
    s = s.withColumn("_inc", F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev)
                     .otherwise(F.col("value")))
    ex = _explode_steps(s, _step_index_from(F.col("_ms"), grid),
                        _step_index_before(F.col("_ms") + F.lit(r), grid), grid)
    agg = ex.groupBy("series_id", "_k").agg(
        F.count(F.lit(1)).alias("n"), F.min("_ms").alias("t_first"), F.max("_ms").alias("t_last"),
        F.min_by("value", "_ms").alias("v_first"), F.sum("_inc").alias("_sum_inc"),
        F.min_by("_inc", "_ms").alias("_first_inc"),
        F.first("lmap").alias("lmap"), F.first("labels_id").alias("labels_id"), F.first("metric").alias("metric"))
    t = F.lit(grid.start_ms) + F.col("_k") * F.lit(grid.step_ms)
    delta = F.col("_sum_inc") - F.col("_first_inc")
    span = (F.col("t_last") - F.col("t_first")) / 1000.0
    avg = span / (F.col("n") - 1)
    head0 = (F.col("t_first") - (t - F.lit(r))) / 1000.0
    tail0 = (t - F.col("t_last")) / 1000.0
    head1 = F.when(head0 >= avg * 1.1, avg / 2).otherwise(head0)
    tail = F.when(tail0 >= avg * 1.1, avg / 2).otherwise(tail0)
    head = F.when((delta > 0) & (F.col("v_first") >= 0), F.least(head1, span * F.col("v_first") / delta)).otherwise(head1)
    rate = delta * (span + head + tail) / span / F.lit(r / 1000.0)
    return (agg.where(F.col("n") >= 2)
            .select("series_id", grid.step_ts(F.col("_k")).alias("step"), rate.alias("rate"),
                    "lmap", "labels_id", "metric"))


def by_label(df: DataFrame, label: str, value: str, out: str, extra=None) -> DataFrame:
    """Sum ``value`` per step and label value (a missing label is the NULL group)."""
    aggs = [F.sum(value).alias(out)] + (extra or [])
    return df.groupBy(F.col("lmap")[label].alias(label), "step").agg(*aggs)


def total_lag(samples: DataFrame, grid: Grid) -> DataFrame:
    g = gauge_at(samples, CONSUMER_LAG, grid)
    return g.groupBy("step").agg(F.sum("value").alias("lag"), F.count(F.lit(1)).alias("series"))


def lag_by_group(samples: DataFrame, grid: Grid) -> DataFrame:
    g = gauge_at(samples, CONSUMER_LAG, grid)
    return by_label(g, "consumer_group", "value", "lag").select("consumer_group", "step", "lag")


def series_count(samples: DataFrame, grid: Grid, metric: str = CONSUMER_LAG, by: str | None = None) -> DataFrame:
    g = gauge_at(samples, metric, grid)
    label = F.col("lmap")[by] if by else F.lit(None).cast("string")
    return g.groupBy("step", label.alias("label_value")).agg(F.count(F.lit(1)).alias("series"))


def broker_health(samples: DataFrame, grid: Grid) -> DataFrame:
    g = gauge_at(samples, BROKER_STATE, grid)
    health = F.when(F.col("value") == 3, F.lit("healthy")).when(F.col("value") == 2, F.lit("warning")).when(
        F.col("value") == 0, F.lit("critical")).otherwise(F.lit("unknown"))
    return g.select("series_id", "step", F.col("value").alias("state"), health.alias("health"))


def broker_down_alerts(samples: DataFrame, grid: Grid) -> DataFrame:
    return gauge_at(samples, BROKER_STATE, grid).where(F.col("value") == 0).select("series_id", "step")


def total_rate(samples: DataFrame, grid: Grid, range_="5 minutes") -> DataFrame:
    return counter_rate(samples, MESSAGES_IN, grid, range_).groupBy("step").agg(F.sum("rate").alias("rate"))


def rate_by_topic(samples: DataFrame, grid: Grid, range_="1 minute") -> DataFrame:
    return by_label(counter_rate(samples, MESSAGES_IN, grid, range_), "topic", "rate", "rate").select(
        "topic", "step", "rate")


def top_topics(samples: DataFrame, grid: Grid, k: int = 5) -> DataFrame:
    """The k busiest topics per step, ranked on rates rounded to 6 decimals."""
    r = rate_by_topic(samples, grid)
    w = Window.partitionBy("step").orderBy(F.round("rate", 6).desc(), F.col("topic").asc_nulls_last())
    return (r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("step", "rank", "topic", "rate"))


def byte_rates(samples: DataFrame, grid: Grid, range_="1 minute") -> DataFrame:
    """Bytes in and out per second side by side per label set; one grouping, no join."""
    r = counter_rate(samples, [BYTES_IN, BYTES_OUT], grid, range_)
    return r.groupBy("labels_id", "step").agg(
        F.max(F.when(F.col("metric") == BYTES_IN, F.col("rate"))).alias("bytes_in"),
        F.max(F.when(F.col("metric") == BYTES_OUT, F.col("rate"))).alias("bytes_out"))


def bands(df: DataFrame, value: str, yellow: float, red: float) -> Column:
    return (F.when(F.col(value) >= red, F.lit("red")).when(F.col(value) >= yellow, F.lit("yellow"))
            .otherwise(F.lit("green")))


def threshold_bands(samples: DataFrame, grid: Grid) -> DataFrame:
    """Throughput (yellow from 1,000/s, red from 5,000/s) and total lag (yellow from 100, red from 1,000)."""
    tp = total_rate(samples, grid).select(F.lit("throughput").alias("panel"), "step", F.col("rate").alias("value"))
    lag = total_lag(samples, grid).select(F.lit("lag").alias("panel"), "step", F.col("lag").alias("value"))
    tp = tp.withColumn("band", bands(tp, "value", 1000, 5000))
    lag = lag.withColumn("band", bands(lag, "value", 100, 1000))
    return tp.unionByName(lag)


def throughput_health(samples: DataFrame, grid: Grid, drop_ratio: float = 0.5) -> DataFrame:
    """'critical' at a zero rate, 'warning' on a sharp fall from the previous step, else 'ok'."""
    r = counter_rate(samples, MESSAGES_IN, grid, "1 minute")
    w = Window.partitionBy("series_id").orderBy("step")
    prev_step, prev_rate = F.lag("step").over(w), F.lag("rate").over(w)
    consecutive = F.unix_millis(F.col("step")) - F.unix_millis(prev_step) == F.lit(grid.step_ms)
    health = (F.when(F.col("rate") == 0, F.lit("critical"))
              .when(F.coalesce(consecutive, F.lit(False)) & (F.col("rate") < prev_rate * drop_ratio), F.lit("warning"))
              .otherwise(F.lit("ok")))
    return r.select("series_id", "step", "rate", health.alias("health"))


def sustained_lag_alerts(samples: DataFrame, grid: Grid, threshold: float = 1000, hold="5 minutes") -> DataFrame:
    """Steps of a run of consecutive breaching grid steps that has lasted at least ``hold``.

    A breaching step opens a run when the grid step before it has no total or
    does not breach (an equi-join on the step index); run numbers are running
    counts of openings (chunked prefix sums) and a run's first step is a
    grouped minimum.  No window spans the whole grid.
    """
    hold_ms = duration_ms(hold)
    k = ((F.unix_millis("step") - F.lit(grid.start_ms)) / F.lit(grid.step_ms)).cast("long")
    t = total_lag(samples, grid).select("step", "lag", k.alias("_k"), (F.col("lag") > threshold).alias("_b"))
    before = t.select((F.col("_k") + 1).alias("_k"), F.col("_b").alias("_pb"))
    opened = (t.join(before, "_k", "left")
              .withColumn("_open", (F.col("_b") & ~F.coalesce(F.col("_pb"), F.lit(False))).cast("long"))
              .withColumn("_i", F.col("_k") + 1))
    runs = prefix_sums(opened, "_i", {"_run": F.col("_open")}).where("_b")
    first = runs.groupBy("_run").agg(F.min("step").alias("pending_since"))
    return (runs.join(first, "_run")
            .where(F.unix_millis("step") - F.unix_millis("pending_since") >= hold_ms)
            .select("step", "lag", "pending_since"))


def alert_events(samples: DataFrame, grid: Grid) -> DataFrame:
    """Both alert rules as one event table: rule, step, series, value."""
    lag = sustained_lag_alerts(samples, grid).select(
        F.lit("high_consumer_lag").alias("rule"), "step", F.lit(None).cast("string").alias("series"),
        F.col("lag").alias("value"))
    down = broker_down_alerts(samples, grid).select(
        F.lit("broker_down").alias("rule"), "step", F.col("series_id").alias("series"), F.lit(0.0).alias("value"))
    return lag.unionByName(down)


def dashboard_panels(samples: DataFrame, grid: Grid) -> DataFrame:
    """Every dashboard panel at every step, as (panel, step, series, value)."""
    def panel(df, name, series_col, value_col):
        return df.select(F.lit(name).alias("panel"), "step",
                         (F.col(series_col) if series_col else F.lit(None).cast("string")).alias("series"),
                         F.col(value_col).cast("double").alias("value"))
    parts = [
        panel(total_rate(samples, grid), "messages_per_second", None, "rate"),
        panel(total_lag(samples, grid), "consumer_lag", None, "lag"),
        panel(gauge_at(samples, BROKER_STATE, grid), "broker_state", "series_id", "value"),
        panel(counter_rate(samples, BYTES_IN, grid), "bytes_in_per_second", "series_id", "rate"),
        panel(counter_rate(samples, BYTES_OUT, grid), "bytes_out_per_second", "series_id", "rate"),
        panel(series_count(samples, grid, OFFLINE_PARTITIONS), "partition_count", None, "series"),
        panel(series_count(samples, grid, CONSUMER_LAG), "active_consumers", None, "series"),
        panel(lag_by_group(samples, grid), "lag_by_group", "consumer_group", "lag"),
        panel(rate_by_topic(samples, grid), "messages_by_topic", "topic", "rate"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
