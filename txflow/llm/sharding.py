"""Shards of nearly equal size cut by a k-d tree over document metadata.

Every node of the tree is split at the weighted median - weighted by bytes -
of the metadata dimension in which the node is widest, until each leaf holds
one shard's share.  Documents that resemble each other in length or alphabet
so lie in the same shard, and all shards cost about the same to read.

Only a narrow table of sizes, coordinates and text hashes takes part.  A level
is one distributed sort with running sums, so a node of any size is split
exactly without passing through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import stored
from txflow.operators.ordered import global_number, running_sum_by


def text_dimensions(text: Column) -> dict[str, Column]:
    """Length in characters, and characters per byte, which tells alphabets apart."""
    value = F.coalesce(text, F.lit(""))
    return {"chars": F.length(value).cast("double"),
            "chars_per_byte": F.coalesce(F.try_divide(F.length(value), F.octet_length(value)), F.lit(1.0))}


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, text: str = "text",
              key: str = "doc_id", dimensions: dict[str, Column] | None = None,
              keep_together: float = 0.002) -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for every row of ``docs``.

    Give either the number of ``shards`` or the ``target_bytes`` of one.
    ``size`` is the text's UTF-8 length plus 1 (null: 1); ``slot`` numbers a
    shard's rows from 0 without gaps.  Rows with equal text follow each other
    in every split and go to the same side, unless they hold more than
    ``keep_together`` of the node: then the node is cut inside the group, so
    that a text copied very often cannot unbalance the shards.
    """
    dims = dimensions or text_dimensions(F.col(text))
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("row_key"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), F.xxhash64(F.col(text)).alias("text_hash"),
        *[c.cast("double").alias(f"dim_{i}") for i, c in enumerate(dims.values())]), "shard-sizes")
    names = [f"dim_{i}" for i in range(len(dims))]
    whole = rows.agg(F.sum("size"), *[F.max(n) - F.min(n) for n in names]).first()
    total, spans = whole[0] or 0, [s or 1.0 for s in whole[1:]]
    if shards is None:
        shards = max(1, -(-total // target_bytes))

    # A node is named by its first shard and the number of shards it still has to fill.
    tree = rows.withColumn("first", F.lit(0)).withColumn("parts", F.lit(shards))
    parts = shards
    while parts > 1:
        tree = stored(split_level(tree, names, spans, keep_together), "shard-level")
        parts = -(-parts // 2)
    numbered = global_number(tree.select("row_key", "size", "text_crc32", F.col("first").alias("shard")),
                             ["shard", "row_key", "text_crc32"], "n")
    firsts = numbered.groupBy("shard").agg(F.min("n").alias("lowest"))
    return numbered.join(firsts, "shard").select(
        F.col("row_key").alias(key), "size", "text_crc32", "shard", (F.col("n") - F.col("lowest")).alias("slot"))


def split_level(tree: DataFrame, names: list[str], spans: list[float], keep_together: float) -> DataFrame:
    """Cut every node that still has to fill several shards in two."""
    node = ["first", "parts"]
    extents = tree.groupBy(*node).agg(F.sum("size").alias("bytes"),
                                      *[(F.max(n) - F.min(n)).alias(f"w_{n}") for n in names])
    widest = F.greatest(*[F.struct((F.col(f"w_{n}") / s).alias("width"), F.lit(-i).alias("i"))
                          for i, (n, s) in enumerate(zip(names, spans))])
    extents = extents.select(*node, (-widest["i"]).alias("axis"),
                             (F.col("bytes") * F.floor(F.col("parts") / 2) / F.col("parts")).alias("target"),
                             (F.col("bytes") * keep_together).alias("slack"))
    along = F.element_at(F.array(*names), F.col("axis") + 1)
    ranked = running_sum_by(tree.join(extents, node).withColumn("along", along), node,
                            ["along", "text_hash", "row_key"], F.col("size"), "upto")
    # The group of equal texts that the target falls into, and where it begins and ends.
    group = F.struct("along", "text_hash")
    crossed = ranked.where(F.col("upto") >= F.col("target")).groupBy(*node).agg(F.min_by(group, "upto").alias("met"))
    cut = (ranked.join(crossed, node).where(group == F.col("met")).groupBy(*node)
           .agg(F.min(F.col("upto") - F.col("size")).alias("begin"), F.max("upto").alias("end"),
                F.first("target").alias("goal"), F.first("slack").alias("spare")))
    nearer = F.when(F.col("goal") - F.col("begin") < F.col("end") - F.col("goal"), F.col("begin")).otherwise(
        F.col("end"))
    cut = cut.select(*node, F.when(F.col("end") - F.col("begin") <= F.col("spare"), nearer)
                     .otherwise(F.col("goal")).alias("cut"))
    left, low = F.floor(F.col("parts") / 2).cast("int"), F.col("upto") <= F.col("cut")
    done = F.col("parts") == 1
    return ranked.join(cut, node).select(
        "row_key", "size", "text_crc32", "text_hash", *names,
        F.when(done | low, F.col("first")).otherwise(F.col("first") + left).alias("first"),
        F.when(done, F.lit(1)).when(low, left).otherwise(F.col("parts") - left).alias("parts"))
