"""Removing bytes that lie in a string found at two places or more.

A difference cover ``COVER`` modulo ``PERIOD`` holds, for any two offsets, a
common shift of less than ``PERIOD`` that brings both into the cover.  If a
string of n bytes occurs twice, two sampled suffixes therefore agree in their
first ``n - PERIOD + 1`` bytes.  So it is enough to bring the sampled suffixes
together by that prefix: only starts within a period before a sampled suffix
with an equal partner can begin a repeat, and only their full n-byte strings are
brought together in the second step.

Texts lie in blocks of a few megabytes.  A block names its strings by hashes and
asks, in one packed row per hash bucket, which of them other blocks have too; the
answer is one bit per string.  A string found often in a block is asked for once,
so a passage that very many texts share stays small.  Texts with equal copies
take part once, as every string in them is known to repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import slices, stored, utf8_bytes

PERIOD = 73
COVER = np.array([1, 2, 4, 8, 16, 32, 37, 55, 64])
MIN_BYTES = 200
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20  # text whose strings share a bucket, which bounds what one task compares
VALUES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
COUNTS = ("n_bytes", "n_removed", "n_spans")
BASE = 0xD1342543DE82EF95


class Rolling:
    """Hashes of all substrings of one length of a text, taken from prefix sums."""

    def __init__(self):
        self.power = self.inverse = np.ones(1, np.uint64)

    def hashes(self, data: np.ndarray, starts: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        if len(data) >= len(self.power):
            for name, base in (("power", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(2 * len(data) + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[which][data] * self.power[:len(data)])])
        return (sums[starts + size] - sums[starts]) * self.inverse[starts]


def text_blocks(texts: DataFrame) -> DataFrame:
    """``block, keys, alone, ends, data``: the texts one after another, compressed, with where each one ends."""
    kind = texts.schema["key"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(3)
        for batch in batches:
            for part in slices(batch, 1, BLOCK_BYTES):
                rows = part.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [*[pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), c) for c in (part.column(0), part.column(2))],
                     pa.array([np.cumsum([len(t) for t in rows])], pa.list_(pa.int64())),
                     pa.array([press.compress(b"".join(rows))], pa.binary())], ["keys", "alone", "ends", "data"])

    joined = texts.select("key", "text", "alone").mapInArrow(
        join, f"keys array<{kind}>, alone array<boolean>, ends array<long>, data binary")
    return stored(joined.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


class Strings:
    """The strings of ``size`` bytes at some places of a block, each different one named once, by bucket."""

    def __init__(self, rolling: Rolling, data: np.ndarray, starts: np.ndarray, size: int, buckets: int):
        self.starts = starts
        names, first, self.which, self.count = np.unique(
            rolling.hashes(data, starts, size), return_index=True, return_inverse=True, return_counts=True)
        bucket = (rolling.hashes(data, starts[first], size, 1) % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.names, sizes = names[self.order], np.bincount(bucket, minlength=buckets)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes

    def repeated(self, answers: list[dict]) -> np.ndarray:
        """The places whose string occurs again, in this block or, by the ``answers``, in another."""
        elsewhere = np.zeros(len(self.names), bool)
        for answer in answers:
            a, b = self.begins[answer["bucket"]], self.ends[answer["bucket"]]
            elsewhere[a:b] = np.unpackbits(np.frombuffer(answer["found"], np.uint8), count=b - a)
        known = self.count > 1
        known[self.order] |= elsewhere
        return self.starts[known[self.which]]


class Reader:
    """What each step works out anew from a block and the answers so far."""

    def __init__(self, min_bytes: int, buckets: int):
        self.rolling, self.min_bytes, self.buckets = Rolling(), min_bytes, buckets
        self.press = zstandard.ZstdDecompressor()

    def opened(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(self.press.decompress(row["data"]), np.uint8), np.array(row["ends"])

    def sampled(self, data: np.ndarray, ends: np.ndarray) -> Strings:
        prefix, starts = self.min_bytes - PERIOD + 1, []
        for begin, end in zip([0, *ends[:-1]], ends):
            at = (np.arange(begin, max(begin, end - prefix + 1), PERIOD)[:, None] + COVER).ravel()
            starts.append(at[at + prefix <= end])
        return Strings(self.rolling, data, np.concatenate(starts).astype(np.int64), prefix, self.buckets)

    def close_by(self, data: np.ndarray, ends: np.ndarray, answers: list[dict]) -> Strings:
        """Full strings at the places up to a period before a sampled suffix that has a partner."""
        at, change = self.sampled(data, ends).repeated(answers), np.zeros(len(data) + 1, np.int64)
        np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        found = np.flatnonzero(np.cumsum(change) > 0)
        inside = found + self.min_bytes <= ends[np.searchsorted(ends, found, "right")]
        return Strings(self.rolling, data, found[inside], self.min_bytes, self.buckets)


def found_elsewhere(asked: DataFrame, width: str, name: str) -> DataFrame:
    """``block, name``: for each ``bucket, block, names`` row, one bit per name that another block asked for too."""

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, width) for x in table["names"].to_pylist()]
        names = np.concatenate(parts)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        found = np.zeros(len(names), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(x) for x in parts])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "found": pa.array(bits, pa.binary())})

    answers = asked.groupBy("bucket").applyInArrow(compare, "block long, bucket int, found binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias(name))


def without_repeats(texts: DataFrame, min_bytes: int) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` for each of the different texts ``key, text, alone``.

    Texts that are not ``alone`` only take part in the comparison."""
    kind = texts.schema["key"].dataType.simpleString()
    blocks = text_blocks(texts)
    total = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    buckets = max(32, total // BUCKET_BYTES)

    def ask(width: str, step: str):
        def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader(min_bytes, buckets)
            for batch in batches:
                for row in batch.to_pylist():
                    data, ends = reader.opened(row)
                    strings = reader.sampled(data, ends) if step == "sampled" else reader.close_by(
                        data, ends, row["sampled"] or [])
                    # The upper half of a hash is enough where a chance hit only costs a second look.
                    sent = (strings.names >> np.uint64(64 - 8 * np.dtype(width).itemsize)).astype(width)
                    filled = np.flatnonzero(strings.ends > strings.begins)
                    yield pa.record_batch(
                        [pa.array(filled, pa.int32()), pa.repeat(pa.scalar(row["block"], pa.int64()), len(filled)),
                         pa.array([sent[strings.begins[b]:strings.ends[b]].tobytes() for b in filled], pa.binary())],
                        ["bucket", "block", "names"])
        return names

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(min_bytes, buckets)
        for batch in batches:
            for keys, row in zip(batch["keys"], batch.select([c for c in batch.schema.names if c != "keys"]).to_pylist()):
                data, ends = reader.opened(row)
                at = reader.close_by(data, ends, row["sampled"] or []).repeated(row["full"] or [])
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + min_bytes, -1)
                gone, out = np.cumsum(change)[:-1] > 0, []
                for begin, end in zip([0, *ends[:-1]], ends):
                    own = gone[begin:end]
                    runs = np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)
                    out.append((end - begin, np.count_nonzero(own), runs, data[begin:end][~own].tobytes()))
                columns = [keys.values, *[pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])]]
                yield pa.RecordBatch.from_arrays(columns, ["key", *COUNTS, "kept"]).filter(pa.array(row["alone"]))

    asked = "bucket int, block long, names binary"
    sampled = found_elsewhere(blocks.select("block", "ends", "data").mapInArrow(ask("<u4", "sampled"), asked), "<u4", "sampled")
    once = blocks.join(stored(sampled, "sampled-suffixes"), "block", "left")
    # Both uses of ``once`` read the same columns, so its blocks are moved a single time.
    full = found_elsewhere(once.mapInArrow(ask("<u8", "full"), asked), "<u8", "full")
    return once.join(full, "block", "left").mapInArrow(
        cover, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` holds the remaining bytes.

    A byte goes if any string of ``min_bytes`` over it also starts elsewhere,
    in the same text or another.  A null text counts as empty.
    """
    if min_bytes < 2 * PERIOD:
        raise ValueError(f"min_bytes must be at least {2 * PERIOD}")
    rows = docs.select(F.col(key).alias("key"), utf8_bytes(F.col(text)).alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long"))
    short = rows.where(F.col("n_bytes") < min_bytes).select("key", "n_bytes", F.lit(0).alias("n_removed"),
                                                            F.lit(0).alias("n_spans"), F.col("text").alias("kept"))
    long = rows.where(F.col("n_bytes") >= min_bytes).withColumn("ref", F.xxhash64("text"))
    copied = long.groupBy("ref").agg(F.count("*").alias("copies"), F.min("key").alias("one")).where("copies > 1")
    judged = long.join(copied, "ref", "left")
    whole = judged.where("copies is not null").select(
        "key", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).alias("n_spans"), F.lit(b"").alias("kept"))
    texts = judged.where(F.col("copies").isNull() | F.col("key").eqNullSafe(F.col("one"))).select(
        "key", "text", F.col("copies").isNull().alias("alone"))
    return without_repeats(texts, min_bytes).unionByName(whole).unionByName(short).withColumnRenamed("key", key)
