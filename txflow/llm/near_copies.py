"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Its sketch has ``REGISTERS``
buckets; a bucket keeps the smallest hash that falls into it as a count of
leading zeros and ten further bits, sixteen bits in all.  Documents that agree
in a band of four registers are candidates, the share of equal registers,
corrected for chance agreement, discards the hopeless ones, and the full
shingle sets decide.

Documents with equal sets are one class, and only classes are compared.  Each
class is first compared with the one hub that shares most bands with it, which
joins a large group of near copies at a cost that grows with its size.  What
then still lies in different components but in a common band is compared block
by block, except inside the largest component of a band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import slices, stored, utf8_bytes
from txflow.operators.ordered import global_number, prefix_sums

BANDS = 20
REGISTERS = 4 * BANDS
CHANCE = 0.001  # two different minima agree in zeros and ten bits about this often
WORST_ESTIMATE_ERROR = 0.25  # more than five standard deviations of the estimate
BLOCK_SHINGLES = 1 << 18  # a block holds about 2 MB of shingle sets, or one longer set
BLOCK_IDS = 1 << 10
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
RANDOM = np.random.default_rng(20)
BYTE_VALUE = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
PROBES = np.array([[i, *RANDOM.permutation(np.delete(np.arange(REGISTERS), i))] for i in range(REGISTERS)])
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Shingle sets of texts as sorted 64-bit numbers: a bucket number, then 56 hash bits."""

    def __init__(self, words: int):
        self.words = words
        self.power = self.inverse = np.ones(1, np.uint64)

    def reserve(self, size: int) -> None:
        if size > len(self.power):
            for name, base in (("power", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(2 * size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def word_hashes(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text.lower(), np.uint8)
        self.reserve(len(data) + 1)
        edge = np.flatnonzero(np.diff(SEPARATOR[data], prepend=True, append=True))
        start, end = edge[::2], edge[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * self.power[:len(data)])])
        return mix((sums[end] - sums[start]) * self.inverse[start])

    def shingles(self, text: bytes) -> np.ndarray:
        word = self.word_hashes(text)
        if not len(word):
            return word
        n = min(self.words, len(word))
        total = np.full(len(word) - n + 1, n, np.uint64)
        for i in range(n):
            total = mix(total + word[i:len(word) - n + 1 + i])
        bucket = (total >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
        return np.unique(bucket << np.uint64(56) | mix(total) >> np.uint64(8))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty; an empty bucket borrows from the first filled one it probes.

    A filled bucket probes itself first, so it keeps its value whatever the others hold.
    """
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56))
    lowest = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (lowest >> np.uint64(56) == np.arange(REGISTERS, dtype=np.uint64))
    part, exponent = np.frexp((lowest & np.uint64((1 << 56) - 1)).astype(np.float64))
    values = ((56 - exponent) << 10 | ((2 * part - 1) * 1024).astype(np.int64) & 1023).astype(np.uint16)
    return values if filled.all() else values[PROBES[np.arange(REGISTERS), filled[PROBES].argmax(axis=1)]]


def sketches(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """``doc_key, ref, n_shingles, class, bands`` of every row; ``class`` is a hash of the set, null if it is empty."""
    import xxhash

    source = docs.select(F.col(key).alias("doc_key"), F.xxhash64(F.col(key), F.col(text)).alias("ref"),
                         utf8_bytes(F.col(text)).alias("text"))
    schema = f"doc_key {docs.schema[key].dataType.simpleString()}, ref long, n_shingles long, class long, bands array<long>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for part in slices(batch, 2):
                sets = [shingler.shingles(t) for t in part.column(2).to_pylist()]
                names = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
                bands = [registers(s).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_key", "ref", "n_shingles", "class", "bands"])

    return source.mapInArrow(sketch, schema)


def shelved(classes: DataFrame) -> DataFrame:
    """The classes that share a band with another one: ``id`` and the columns of ``classes``.

    Ids follow the fullest band a class lies in, so a group of near copies has
    neighbouring ids.  ``block_of`` cuts them into blocks of bounded size.
    """
    bands = classes.select("class", F.posexplode("bands").alias("band", "value"))
    met = bands.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    shelf = bands.join(met, ["band", "value"]).groupBy("class").agg(F.max(F.struct("size", "band", "value")).alias("s"))
    numbered = global_number(classes.join(shelf.select("class", "s.*"), "class"), ["size", "band", "value", "class"])
    # A class weighs BLOCK_SHINGLES / BLOCK_IDS or more, so the numbers in a block differ modulo BLOCK_IDS.
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_IDS))
    block = F.floor(F.col("upto") / BLOCK_SHINGLES)
    return stored(prefix_sums(numbered, "n", {"upto": weight}).select(
        (block * BLOCK_IDS + F.col("n") % BLOCK_IDS).alias("id"), *classes.columns), "shelved")


def block_of(name: str) -> Column:
    return F.floor(F.col(name) / BLOCK_IDS)


def cell(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("low"), F.greatest(x, y).alias("high")]


def promising(sketch: np.ndarray, size: np.ndarray, i: np.ndarray | int, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes of two sets and the estimate from their sketches allow ``percent``.

    The estimate is the share of equal registers, corrected for those that agree by chance.
    """
    same = (sketch[i] == sketch[j]).mean(axis=1)
    return ((100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]))
            & ((same - CHANCE) / (1 - CHANCE) >= percent / 100 - WORST_ESTIMATE_ERROR))


def sketch_table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = np.concatenate([pc.list_flatten(c).to_numpy() for c in rows["bands"].chunks])
    return flat.view(np.uint16).reshape(-1, REGISTERS), rows["n_shingles"].to_numpy()


def renumbered(rows: pa.Table) -> list[np.ndarray]:
    """The shingle sets of column ``set``, with shingles numbered from 0."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["set"]]
    return np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum([len(x) for x in sets])[:-1])


def similar(sets: list[np.ndarray], i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` overlap with set ``i`` by ``percent`` or more; no set is empty."""
    if not len(others):
        return np.zeros(0, bool)
    flat, size = np.concatenate([sets[k] for k in others]), np.array([len(sets[k]) for k in others])
    seen = np.zeros(max(flat.max(), sets[i].max()) + 1, bool)
    seen[sets[i]] = True
    common = np.add.reduceat(seen[flat], np.cumsum(size) - size, dtype=np.int64)
    return 100 * common >= percent * (size + len(sets[i]) - common)


def tested(pairs: DataFrame, values: DataFrame, test: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The pairs ``a, b`` that pass ``test(rows of values, places of a, places of b)``.

    Two blocks of ids meet in one group, which gets each value once however
    many pairs it is in, so many pairs among few classes move little data.
    """
    placed = pairs.select(*cell(block_of("a"), block_of("b")), "a", "b")
    needed = placed.select("low", "high", F.explode(F.array("a", "b")).alias("id")).distinct()

    def run(group: pa.Table, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        order = np.argsort(ids)
        i, j = (order[np.searchsorted(ids, group[side].to_numpy(), sorter=order)] for side in "ab")
        return group.select(["a", "b"]).filter(pa.array(test(rows, i, j)))

    held = needed.join(values, "id").withColumnsRenamed({"low": "first", "high": "second"})
    return placed.groupBy("low", "high").cogroup(held.groupBy("first", "second")).applyInArrow(run, "a long, b long")


def full_sets(ids: DataFrame, classes: DataFrame, docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """``id, set`` for the classes in ``ids``."""
    @F.pandas_udf("binary")
    def full_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler(words)
        for batch in texts:
            yield batch.map(lambda t: shingler.shingles(bytes(t)).tobytes())

    refs = classes.join(ids.distinct(), "id").select("id", "ref")
    texts = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("ref"), utf8_bytes(F.col(text)).alias("text"))
    return stored(texts.join(refs, "ref").dropDuplicates(["id"]).select("id", full_set("text").alias("set")),
                  "shingle-sets")


def hub_links(pairs: DataFrame, classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
              percent: int) -> DataFrame:
    """The pairs of a hub ``a`` and a class ``b`` whose full sets are similar enough."""
    def hopeful(rows: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return promising(*sketch_table(rows), i, j, percent)

    def confirmed(rows: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        sets, out = renumbered(rows), np.zeros(len(i), bool)
        for hub in np.unique(i):
            out[i == hub] = similar(sets, hub, j[i == hub], percent)
        return out

    likely = stored(tested(pairs, classes.select("id", "n_shingles", "bands"), hopeful), "likely-pairs")
    return stored(tested(likely, sets_of(likely.select(F.explode(F.array("a", "b")).alias("id"))), confirmed), "links")


def partners(rows: pa.Table, component: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of the lower block, with the rows of the higher one that are promising and in other components.

    ``component`` is read anew for every row, so a caller may merge components on the way.
    """
    sketch, size = sketch_table(rows)
    ids, low, high = rows["id"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
    for i in np.flatnonzero(ids // BLOCK_IDS == low):
        j = np.flatnonzero((ids // BLOCK_IDS == high) & (component != component[i]) & ((low < high) | (ids > ids[i])))
        yield i, j[promising(sketch, size, i, j, percent)]


def links_between(placed: DataFrame, classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
                  percent: int) -> DataFrame:
    """Links ``a, b`` that join all components with similar members in a common band.

    ``placed`` holds ``band, value, id, component``.  In each band only the
    members outside its largest component look for partners: their blocks meet
    the blocks of the band, first with sketches, then with the full sets of
    those that have a promising partner.  Pairs exist only inside such a
    meeting; what leaves it is at most one link per component.
    """
    bucket = ["band", "value"]
    largest = (placed.groupBy(*bucket, "component").agg(F.count("*").alias("n")).groupBy(*bucket)
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    mixed = placed.join(largest, bucket).withColumn("block", block_of("id"))
    few = mixed.where("component <> largest")
    sides = [one.join(other.select(*bucket, F.col("block").alias("other")).distinct(), bucket).select(
        *cell(F.col("block"), F.col("other")), "id", "component") for one, other in ((few, mixed), (mixed, few))]
    members = sides[0].unionAll(sides[1]).distinct().join(classes.select("id", "n_shingles", "bands"), "id")

    def hopeful(rows: pa.Table) -> pa.Table:
        keep = np.zeros(len(rows), bool)
        for i, j in partners(rows, rows["component"].to_numpy(), percent):
            keep[j] = True
            keep[i] |= len(j) > 0
        return rows.filter(pa.array(keep))

    def join(rows: pa.Table) -> pa.Table:
        sets, ids, component, links = renumbered(rows), rows["id"].to_numpy(), rows["component"].to_numpy().copy(), []
        for i, j in partners(rows, component, percent):
            j = j[similar(sets, i, j, percent)]
            merged, first = np.unique(component[j], return_index=True)
            links += [(ids[i], ids[k]) for k in j[first]]
            component[np.isin(component, merged)] = component[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    members = stored(members.groupBy("low", "high").applyInArrow(hopeful, members.schema), "meetings")
    return stored(members.join(sets_of(members.select("id")), "id").groupBy("low", "high").applyInArrow(
        join, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Alternates between linking larger and smaller neighbours to the smallest
    one, until the links form stars.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, before = links.where("a <> b"), None
    while (now := mark(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(down.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                percent: int = 80) -> DataFrame:
    """``key, ref, n_shingles, component, component_id, kept`` for every row.

    Documents are linked when their shingle sets overlap by ``percent`` or
    more; ``component_id`` is the smallest key reachable over links, and
    ``kept`` marks the document that has it.  A document without words is
    linked with nothing.  ``ref`` is a hash of key and text.

    Keys can be null or used twice, so groups with different texts can have the
    same ``component_id``; ``component`` tells them apart.  It is null for a
    document without words.
    """
    rows = stored(sketches(docs, text, key, words), "sketches")
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min("ref").alias("ref"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes")
    classes = shelved(classes)
    bands = classes.select("id", F.posexplode("bands").alias("band", "value"))
    bucket = ["band", "value"]

    def sets_of(ids: DataFrame) -> DataFrame:
        return full_sets(ids, classes, docs, text, key, words)

    hubs = bands.groupBy(*bucket).agg(F.max("id").alias("hub"), F.min("id").alias("other")).where("hub <> other")
    nearest = (bands.join(hubs, bucket).where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("shared"))
               .groupBy("id").agg(F.max_by("hub", F.struct("shared", "hub")).alias("a")).select("a", F.col("id").alias("b")))
    links = hub_links(nearest, classes, sets_of, percent)

    found = components(links).select(F.col("node").alias("id"), "component")
    placed = stored(bands.join(hubs.select(*bucket), bucket, "left_semi").join(found, "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "bands")
    links = links.unionAll(links_between(placed, classes, sets_of, percent))

    names = classes.select("id", "class")
    found = (components(links).join(names.toDF("node", "class"), "node").drop("node")
             .join(names.toDF("component", "name"), "component").select("class", F.col("name").alias("component")))
    named = rows.select("doc_key", "ref", "n_shingles", "class").join(found, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_key").alias("lowest"))
    return (named.join(smallest, "component", "left").withColumn("component_id", F.coalesce("lowest", "doc_key"))
            .select(F.col("doc_key").alias(key), "ref", "n_shingles", "component", "component_id",
                    F.col("doc_key").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Of several rows with the kept key and equal text one stays.
    """
    kept = near_copies(docs, text, key, words, percent).where("kept").select(F.col("ref").alias("_ref"), "component")
    one = kept.where("component is null").select("_ref").unionAll(
        kept.where("component is not null").groupBy("component").agg(F.min("_ref").alias("_ref")).select("_ref")).distinct()
    return (docs.withColumn("_ref", F.xxhash64(F.col(key), F.col(text))).join(one, "_ref", "left_semi")
            .dropDuplicates(["_ref"]).drop("_ref"))
