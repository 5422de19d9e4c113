"""Order-dependent operators that scale past one task.

An unpartitioned window (``row_number() over (order by ...)``) moves the whole
input into one task, and a window partitioned by account or log partition puts
a hot account or a hot partition into one task.  The helpers here avoid both:

* ``global_number`` range-partitions on the (total) order with sampled bounds,
  so every task gets a similar share however skewed the keys are, numbers rows
  inside each range, and adds the sizes of the earlier ranges.  The table of
  range sizes has one row per shuffle partition, a fixed bound, so it is
  broadcast.
* ``prefix_sums`` cuts a numbered input into chunks of a fixed number of rows,
  totals each chunk, takes prefix totals over the small chunk table and adds
  them to running sums inside each chunk.
* ``running_max_before`` does the same with maxima, per log partition, in
  offset blocks.

The numbered table is checkpointed into the session's checkpoint folder, which
fixes the range bounds and row ids once and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.functions.money import cents, from_cents
from txflow.session import checkpoint_root, shuffle_partitions

CONSUMPTION_ORDER = ["ts", "partition", "offset"]
DEFAULT_CHUNK = 1 << 20


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


TARGET_RANGE_BYTES = 128 << 20
UNKNOWN_BYTES = 1 << 50  # Spark gives inputs of unknown size more than any table has


def range_partitions(df: DataFrame, target_bytes: int = TARGET_RANGE_BYTES) -> int:
    """How many parts to cut ``df`` into: the size of the tables it reads over
    ``target_bytes``, and never fewer than the session's shuffle partitions.
    Adaptive execution can merge small ranges but cannot split a large one,
    so the count has to grow with the input.

    Only stored and cached inputs are counted: Spark's estimate for a join is the
    product of its sides, and for a plain RDD it has none."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i) for i in range(leaves.size())]
    sizes = [int(str(leaf.stats().sizeInBytes())) for leaf in read if leaf.getClass().getSimpleName() != "LogicalRDD"]
    known = sum(size for size in sizes if size < UNKNOWN_BYTES)
    return max(shuffle_partitions(df.sparkSession), -(-known // target_bytes))


def global_number(df: DataFrame, order, name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..count without gaps in ``order``, which must be total."""
    cols = _order_cols(order)
    return _number(df.repartitionByRange(partitions or range_partitions(df), *cols).sortWithinPartitions(*cols), name)


def number_any(df: DataFrame, name: str = "n") -> DataFrame:
    """Add ``name``: 1..count without gaps, in whatever order the rows lie; nothing is sorted or moved."""
    return _number(df, name)


def _number(df: DataFrame, name: str) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ranged = (df.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (ranged.join(F.broadcast(sizes.select("_pid", "_first", "_base")), "_pid")
            .withColumn(name, F.col("_base") + (F.col("_rid") - F.col("_first")) + 1)
            .drop("_pid", "_rid", "_first", "_base"))


def number_within(df: DataFrame, keys: list[str], order, name: str = "n") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each ``keys`` group, in ``order``, which must be total.

    Rows are numbered over balanced ranges, so a hot group is spread over many tasks.  Made for few
    groups, such as a topic's partitions: where each begins is sent to every task, one row per group,
    so that the rows stay in their ranges and are not gathered by group."""
    numbered = global_number(df, [*keys, *order], name="_g")
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_first"))
    return numbered.join(F.broadcast(firsts), keys).withColumn(name, F.col("_g") - F.col("_first")).drop("_g", "_first")


def prefix_sums(df: DataFrame, index: str, values: dict[str, Column], chunk: int = DEFAULT_CHUNK,
                inclusive: bool = True) -> DataFrame:
    """Add running totals of ``values`` (name -> numeric column) over a dense 1-based ``index``."""
    work = df.withColumn("_chunk", F.floor((F.col(index) - 1) / chunk))
    for n, c in values.items():
        work = work.withColumn(f"_v_{n}", c)
    totals = work.groupBy("_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_c_{n}")
                                      for n in values])
    upto = Window.partitionBy("_chunk").orderBy(index).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    out = work.join(carry, "_chunk")
    for n in values:
        out = out.withColumn(n, F.col(f"_c_{n}") + F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)))
    return out.drop("_chunk", *[f"_v_{n}" for n in values], *[f"_c_{n}" for n in values])


def running_max_before(df: DataFrame, value: str, name: str, group=("topic", "partition"),
                       order: str = "offset", block: int = DEFAULT_CHUNK,
                       maxima_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same group at a
    lower ``order`` (NULL for the first row).

    Rows are cut into blocks of ``block`` consecutive order values, so a hot
    log partition is spread over many tasks; each block gets the maximum of
    all earlier blocks of its group from a small per-block table.  A maximum
    does not change with repeated rows, so ``maxima_from`` may give the rows
    before de-duplication: the block table is then a partial aggregate of the
    scan and does not wait for the de-duplicating shuffle.
    """
    group = list(group)
    work = df.withColumn("_blk", F.floor(F.col(order) / block))
    src = work if maxima_from is None else maxima_from.withColumn("_blk", F.floor(F.col(order) / block))
    per_block = src.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (work.join(carry, [*group, "_blk"], "left")
            .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(inside)))
            .drop("_blk", "_carry"))


def with_previous(df: DataFrame, index: str, cols: list[str], chunk: int = DEFAULT_CHUNK,
                  prefix: str = "_prev_") -> DataFrame:
    """Add ``<prefix><col>``: the values of the row whose dense 1-based ``index`` is one lower.

    Inside a chunk of ``chunk`` consecutive indexes this is a ``lag``; the
    first row of a chunk takes the last row of the chunk before, from a small
    table with one row per chunk.  No task holds more than one chunk.
    """
    work = df.withColumn("_chunk", F.floor((F.col(index) - 1) / chunk))
    tails = (work.groupBy("_chunk").agg(F.max_by(F.struct(*cols), F.col(index)).alias("_tail"))
             .select((F.col("_chunk") + 1).alias("_chunk"), "_tail"))
    w = Window.partitionBy("_chunk").orderBy(index)
    first = F.lag(index).over(w).isNull()
    out = work.join(tails, "_chunk", "left")
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col("_tail")[c]).otherwise(F.lag(c).over(w)))
    return out.drop("_chunk", "_tail")


def with_next(df: DataFrame, index: str, cols: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``_next_<col>``: the values of the row whose dense 1-based ``index`` is one higher."""
    total = df.agg(F.max(index)).scalar()
    rev = with_previous(df.withColumn("_rev", total - F.col(index) + 1), "_rev", cols, chunk, prefix="_next_")
    return rev.drop("_rev")


def running_sums_by(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add running sums of ``values`` (name -> numeric column) within each ``keys`` group in ``order``.

    Rows are numbered globally in (keys, order) over balanced ranges, prefix
    sums are taken in fixed-size chunks, and a group's running sum is the
    prefix sum less the prefix sum just before the group's first row.  A hot
    group is spread over as many tasks as its rows need.
    """
    numbered = global_number(df, [*keys, *order], name="_g")
    for n, c in values.items():
        numbered = numbered.withColumn(f"_of_{n}", c)
    summed = prefix_sums(numbered, "_g", {f"_to_{n}": F.col(f"_of_{n}") for n in values})
    base = summed.groupBy(*keys).agg(*[F.min_by(F.col(f"_to_{n}") - F.col(f"_of_{n}"), "_g").alias(f"_base_{n}")
                                       for n in values])
    out = summed.join(base, keys)
    for n in values:
        out = out.withColumn(n, F.col(f"_to_{n}") - F.col(f"_base_{n}"))
    return out.drop("_g", *[f"{p}_{n}" for n in values for p in ("_of", "_to", "_base")])


def running_sum_by(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``running_sums_by`` for a single value."""
    return running_sums_by(df, keys, order, {name: value})


def number_records(records_df: DataFrame) -> DataFrame:
    """Number every record from 1 in consumption order (ts, partition, offset)."""
    return global_number(records_df.select("partition", "offset", "ts"), CONSUMPTION_ORDER).select(
        "partition", "offset", "n")


def running_statistics(numbered: DataFrame, every: int) -> DataFrame:
    """Cumulative totals after every ``every``-th row of a numbered input.

    Rows are grouped into blocks of ``every``; each block's count, cents,
    deposits and first-seen accounts are totalled, then prefix sums over the
    block table give the statistics at k = every, 2*every, ...  Distinct
    accounts up to k are the accounts whose first appearance is at or before
    k, so no per-row distinct state is needed.
    """
    blk = F.floor((F.col("n") - 1) / every)
    per_block = numbered.groupBy(blk.alias("_b")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(cents(F.col("amount"))).alias("_cents"),
        F.count_if(F.col("amount") > 0).alias("_dep"),
        F.count_if(~(F.col("amount") > 0)).alias("_wd"))
    firsts = (numbered.groupBy("account").agg(F.min("n").alias("_first"))
              .groupBy(F.floor((F.col("_first") - 1) / every).alias("_b")).agg(F.count(F.lit(1)).alias("_new")))
    table = (per_block.join(firsts, "_b", "left").fillna(0, ["_new"])
             .withColumn("_idx", F.col("_b") + 1))
    sums = prefix_sums(table, "_idx", {"cum_rows": F.col("_rows"), "cum_cents": F.col("_cents"),
                                       "cum_dep": F.col("_dep"), "cum_wd": F.col("_wd"),
                                       "cum_acc": F.col("_new")})
    return (sums.where(F.col("_rows") == every)
            .select((F.col("_idx") * every).cast("long").alias("k"),
                    from_cents(F.col("cum_cents")).alias("total_amount"),
                    F.col("cum_dep").cast("long").alias("deposits"),
                    F.col("cum_wd").cast("long").alias("withdrawals"),
                    F.col("cum_acc").cast("long").alias("active_accounts")))
