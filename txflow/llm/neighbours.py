"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by itself, so ``k`` centroids a half make
``k * k`` cells.  A query visits centroid pairs in order of their summed distance
with a heap, and the vectors of the visited cells are ranked by their true
distance.  How many vectors a query has to pass is measured, not guessed: trial
queries are compared with all vectors when the index is built, and the reach that
finds the wanted share of their neighbours is used from then on.

Centroids are fitted on ``FIT_ROWS`` vectors and the reach on ``TRIALS`` queries
drawn by hash from the whole table; every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txflow.llm import vectors
from txflow.llm.common import stored

FIT_ROWS = 20_000
TRIALS = 200
MOST_CENTROIDS = 128  # a half
CELL_ROWS = 12  # wanted, while the centroids last
FOUND = "query_id long, vec_id long, score double"
SLACK = 1e-9  # how far a matrix product may miss a squared distance, relative to the lengths


def squared(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances by matrix product; fast, exact to ``SLACK``."""
    return (queries ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * queries @ points.T


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; an empty cluster keeps its centroid."""
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:k]]
    for _ in range(rounds):
        nearest = squared(points, centroids).argmin(1)
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def nearest(query: np.ndarray, ids: np.ndarray, points: np.ndarray, rough: np.ndarray, k: int) -> tuple:
    """Positions and exact distances of the ``k`` nearest of the points, ties by smaller id."""
    if len(rough) > k:
        bound = np.partition(rough, k - 1)[k - 1]
        near = np.flatnonzero(rough <= bound + SLACK * (1 + abs(bound) + (query ** 2).sum()))
    else:
        near = np.arange(len(rough))
    exact = np.sqrt(((points[near] - query) ** 2).sum(1))
    best = np.lexsort((ids[near], exact))[:k]
    return near[best], exact[best]


@dataclass
class MultiIndex:
    """The centroids of both halves, the size of each cell, and the rows a query has to pass."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    reach: int = 0

    def split(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = points.shape[1] // 2
        return points[:, :cut], points[:, cut:]

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = (squared(p, c).argmin(1) for p, c in zip(self.split(points), self.halves))
        return first * len(self.halves[1]) + second

    def visits(self, points: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, its cells in order of summed centroid distance."""
        for first, second in zip(*(squared(p, c) for p, c in zip(self.split(points), self.halves))):
            yield self.visit(first, second)

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        rows, cols = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        a, b = first[rows].tolist(), second[cols].tolist()
        rows, cols, width = rows.tolist(), cols.tolist(), len(b)
        reached = [0] * (len(a) + 1)  # how many cells of each row have been visited
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * width + cols[j]
            reached[i] = j + 1
            # A pair enters once both pairs that cannot be farther have left.
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
            if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))

    def probes(self, points: np.ndarray) -> Iterator[list[int]]:
        """For each query, the filled cells it visits before it has passed ``reach`` vectors."""
        sizes = self.sizes.tolist()
        for cells in self.visits(points):
            passed, out = 0, []
            for cell in cells:
                if sizes[cell]:
                    out.append(cell)
                    passed += sizes[cell]
                    if passed >= self.reach:
                        break
            yield out


def build(rows: DataFrame, neighbours: int = 10, recall: float = 0.98) -> tuple[DataFrame, MultiIndex]:
    """Index ``vec_id, vector`` rows: the stored rows with their ``cell``, and the index itself.

    Vectors that are null, all zero, of unusual length, or with a component that
    is null or not finite are left out.  Fewer than ``FIT_ROWS`` vectors are all
    used for fitting.
    """
    usable = rows.where(vectors.finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    usable = vectors.same_length(usable, "vector").select("vec_id", "vector")
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()
    if not drawn.num_rows:
        return usable.withColumn("cell", F.lit(0)), MultiIndex((np.zeros((1, 0)), np.zeros((1, 0))), np.zeros(1, int))
    sample = np.array(drawn["vector"].to_pylist(), np.float64)
    k = min(MOST_CENTROIDS, max(1, isqrt(usable.count() // CELL_ROWS)))
    cut = sample.shape[1] // 2
    index = MultiIndex((fit_centroids(sample[:, :cut], k), fit_centroids(sample[:, cut:], k)), np.zeros(0, int))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                cells = index.cells(flat.reshape(batch.num_rows, -1))
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

    celled = stored(usable.mapInArrow(assign, T.StructType([*usable.schema, T.StructField("cell", T.IntegerType())])),
                    "indexed-vectors")
    sizes = np.zeros(len(index.halves[0]) * len(index.halves[1]), int)
    for cell, size in celled.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared rows
        sizes[cell] = size
    index = MultiIndex(index.halves, sizes)
    index.reach = needed_reach(celled, index, np.array(drawn["vec_id"].to_pylist())[:TRIALS], sample[:TRIALS],
                               neighbours, recall)
    return celled, index


def needed_reach(celled: DataFrame, index: MultiIndex, ids: np.ndarray, queries: np.ndarray, k: int,
                 recall: float) -> int:
    """How many vectors a query has to pass to find the share ``recall`` of its true neighbours."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, cells = batch["vec_id"].to_numpy(), batch["cell"].to_numpy()
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            points = flat.reshape(len(keys), -1)
            for i, rough in enumerate(squared(queries, points)):
                others = np.flatnonzero(keys != ids[i])
                at, far = nearest(queries[i], keys[others], points[others], rough[others], k)
                yield pa.record_batch([pa.repeat(i, len(at)), pa.array(cells[others][at]), pa.array(far)],
                                      ["i", "cell", "far"])

    near = celled.mapInArrow(compare, "i long, cell int, far double")
    best = near.groupBy("i").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "cell"))), 1, k).alias("best"))
    truth = {i: [b["cell"] for b in best] for i, best in best.collect()}
    passed = []
    for i, cells in enumerate(index.visits(queries)):
        missing, seen = truth.get(i, []), 0
        while missing:
            cell = next(cells)
            seen += int(index.sizes[cell])
            passed += [seen] * missing.count(cell)
            missing = [c for c in missing if c != cell]
    return max(k + 1, int(np.quantile(passed, recall, method="higher"))) if passed else k + 1


def search(celled: DataFrame, index: MultiIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found for each of the ``vec_id, vector`` queries: ``query_id, rank, vec_id, score``.

    A query never finds itself; ties go to the smaller id.  Cells are gathered in
    packs of bounded size; a cell fuller than a pack is spread over several.
    """
    room, packs, first, parts = vectors.PACK_ROWS, 0, [], []
    filled = room
    for size in index.sizes.tolist():
        if filled + size > room:
            packs, filled = packs + 1, 0
        first.append(packs - 1)
        parts.append(max(1, -(-size // room)))
        filled += size
        packs += parts[-1] - 1
    where = {cell: range(first[cell], first[cell] + parts[cell]) for cell in np.flatnonzero(index.sizes).tolist()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, counts = np.array(first), np.array(parts)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            spread = batch["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            packs_ = starts[cells] + spread.astype(np.int64) % counts[cells]
            yield batch.append_column("pack", pa.array(packs_, pa.int32()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            for i, cells in enumerate(index.probes(flat.reshape(batch.num_rows, -1)) if batch.num_rows else ()):
                wanted: dict[int, list[int]] = {}
                for cell in cells:
                    for pack in where[cell]:
                        wanted.setdefault(pack, []).append(cell)
                asked = batch.take(pa.array([i] * len(wanted)))
                yield pa.record_batch(
                    [pa.array(list(wanted), pa.int32()), asked["vec_id"], asked["vector"],
                     pa.array(list(wanted.values()), pa.list_(pa.int32()))], ["pack", "query_id", "query", "cells"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries, asked in zip(batch["entries"], batch["asked"]):
                ids, points = vectors.column(entries, "vec_id"), vectors.matrix(entries, "vector")
                held, cell_of = np.unique(vectors.column(entries, "cell"), return_inverse=True)
                names, wanted = vectors.column(asked, "query_id"), vectors.matrix(asked, "query")
                out = []
                for name, query, rough, cells in zip(names, wanted, squared(wanted, points), asked.values.field("cells")):
                    visited = np.zeros(len(held), bool)
                    visited[np.searchsorted(held, cells.values.to_numpy())] = True
                    at = np.flatnonzero(visited[cell_of] & (ids != name))
                    best, far = nearest(query, ids[at], points[at], rough[at], k)
                    out.append((np.full(len(best), name), ids[at][best], far))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    count = queries.count()
    kind = celled.schema["vector"].dataType.simpleString()
    entries = vectors.packed(celled.mapInArrow(place, T.StructType([*celled.schema, T.StructField("pack", T.IntegerType())])),
                             "entries", "pack")
    routed = queries.select("vec_id", "vector").mapInArrow(
        route, f"pack int, query_id long, query {kind}, cells array<int>")
    asked = vectors.packed(routed.withColumn("part", vectors.pack_of(F.col("query_id"), count, vectors.QUERY_ROWS)),
                           "asked", "pack", "part")
    found = asked.join(entries, "pack").select("entries", "asked").mapInArrow(rank, FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
