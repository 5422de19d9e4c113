"""Running totals over a stream whose records may come late, and the jobs that are little more than such totals."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.money import CENTS, cents, from_cents
from txflow.operators.ordered import CONSUMPTION_ORDER, running_sums_by
from txflow.operators.parse import account_amount_policy, payload_fields
from txflow.sources.log import POSITION
from txflow.streaming.batches import HWM, JobFolder, advance_marks, log_stream, run_batches, unread
from txflow.streaming.replica import CREATED, BucketTable

PLACE_TYPE = "struct<ts:timestamp,partition:int,offset:bigint>"


def place() -> Column:
    return F.struct(*CONSUMPTION_ORDER)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


@dataclass
class RunningTotals:
    """Totals per ``keys`` after each row, in (ts, partition, offset) order, whatever the batches.

    Between batches one total per key is kept, in buckets, and a batch reads only
    the buckets of its keys.  When a row comes late, the rows of its key after it
    are read back from the job's output and get new totals, so they are written
    again; readers take each row as last written (``latest``).

    ``sums`` maps the name of each total to what a row adds to it.  ``rows`` is the
    schema of what goes in: the keys, ``partition, offset, ts, day`` and all that
    ``sums`` reads.
    """

    folder: JobFolder
    keys: tuple[str, ...]
    sums: dict[str, Column]
    rows: str
    state: BucketTable = field(init=False)

    def __post_init__(self) -> None:
        types = dict(c.strip().split(" ", 1) for c in self.rows.split(","))
        kept = [*(f"{k} {types[k]}" for k in self.keys), *(f"{n} {CENTS}" for n in self.sums), f"last {PLACE_TYPE}"]
        self.state = BucketTable(self.folder, "totals", ", ".join(kept), self.keys)

    def add(self, new: DataFrame, bid: int) -> DataFrame:
        """The batch's rows, and those that they overtook, with their totals."""
        spark, keys, state = new.sparkSession, list(self.keys), self.state
        if bid == 0:
            state.write(spark.createDataFrame([], state.schema), CREATED, {})
        own = {n: c.cast(CENTS) for n, c in self.sums.items()}
        touched = new.groupBy(*keys).agg(*[F.sum(c).cast(CENTS).alias(n) for n, c in own.items()],
                                         F.min(place()).alias("first"), F.max(place()).alias("last")).persist()
        buckets = [r[0] for r in touched.select(state.bucket).distinct().collect()]
        before = state.read(spark, bid - 1, buckets).persist()
        overtaken = (touched.select(*keys, "first").join(before.select(*keys, "last"), keys)
                     .where(F.col("first") < F.col("last")).drop("last"))
        since = overtaken.agg(F.min("first")["ts"]).first()[0]
        again = new.limit(0)
        if since is not None:
            written = spark.read.schema(f"{self.rows}, batch bigint").parquet(self.folder.part("records"))
            again = (written.where((F.col("day") >= utc_day(F.lit(since))) & (F.col("batch") < bid)).join(overtaken, keys)
                     .where(place() > F.col("first")).dropDuplicates(["partition", "offset"]).select(*new.columns))
        carried = before.select(*keys, *own).unionByName(again.select(*keys, *[(-c).alias(n) for n, c in own.items()]))
        carried = carried.groupBy(*keys).agg(*[F.sum(n).alias(f"_carried_{n}") for n in own])
        out = running_sums_by(new.unionByName(again), keys, CONSUMPTION_ORDER, own).join(carried, keys, "left")
        merged = (before.unionByName(touched.drop("first")).groupBy(*keys)
                  .agg(*[F.sum(n).cast(CENTS).alias(n) for n in own], F.max("last").alias("last")))
        state.write(merged, bid, state.versions(spark, bid - 1))
        touched.unpersist()
        before.unpersist()
        return out.select(*new.columns, *[(F.col(n) + F.coalesce(f"_carried_{n}", F.lit(0))).alias(n) for n in own])

    def write(self, rows: DataFrame, bid: int) -> None:
        """Write a batch's records by day; a replay overwrites only its own."""
        (rows.withColumn("batch", F.lit(bid)).write.partitionBy("day", "batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.folder.part("records")))


def latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Each row of a job's records as last written."""
    rows = spark.read.schema(f"{schema}, day date, batch bigint").parquet(JobFolder(root).part("records"))
    columns = [c for c in rows.columns if c not in ("partition", "offset", "day", "batch")]
    return (rows.groupBy("partition", "offset").agg(F.max_by(F.struct(*columns), "batch").alias("r"))
            .select("partition", "offset", "r.*"))


# ---------------------------------------------------------------- balances and runs of transactions

BALANCES = "partition int, offset bigint, ts timestamp, account int, amount double, balance double, number bigint"


def running_balance_job(spark: SparkSession, source: str, root: str, table: str | None = "txn_log",
                        available_now: bool = True, max_files: int | None = None):
    """Write each transaction with its account's balance after it and its number within the account."""
    folder = JobFolder(root)
    totals = RunningTotals(folder, ("account",), {"_balance": cents(F.col("amount")), "number": F.lit(1)},
                           "partition int, offset bigint, ts timestamp, account int, amount double, day date")

    def handle(batch: DataFrame, bid: int):
        marks = folder.read_batch(spark, "marks", bid - 1, HWM)
        fields = payload_fields(unread(batch, marks), ["account", "amount"]).withColumnRenamed("timestamp", "ts")
        rows = account_amount_policy(fields, (*POSITION, "ts")).persist()
        new = rows.where("_keep").select("partition", "offset", "ts", "account", "amount", utc_day(F.col("ts")).alias("day"))
        summed = totals.add(new, bid).withColumn("balance", from_cents(F.col("_balance"))).drop("_balance")
        totals.write(summed.withColumn("number", F.col("number").cast("long")), bid)
        advance_marks(rows, marks).coalesce(1).write.mode("overwrite").parquet(folder.part("marks", bid))
        rows.unpersist()

    return run_batches(log_stream(spark, source, table, max_files=max_files), folder, handle, available_now)


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root, BALANCES).select("partition", "offset", "account", "amount", "balance")


def count_windows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Complete runs of ``n`` consecutive transactions of an account, from the job's numbered records."""
    rows = latest(spark, root, BALANCES)
    runs = rows.groupBy("account", F.floor((F.col("number") - 1) / n).alias("run")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        from_cents(F.sum(cents(F.col("amount")))).alias("total"))
    return runs.where(F.col("_rows") == n).drop("_rows")
