"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest against
it; its hard negatives for a positive are the highest rows of other labels whose
score lies in a window below the positive's.  Scores are inner products of
integer vectors.

Vectors lie in packs.  In a pack every dimension has a list of its rows sorted
by component.  An anchor reads the lists from the end that its own sign favours,
scores each new row in full, and knows that no unread row can beat the sum of the
components last read.  It stops once that threshold is strictly below the k-th
score of each window, so ties are all seen and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.llm import vectors
from txflow.llm.common import stored

FIRST_READ = 32  # a list's first reading takes one in so many of its rows, each later one twice the last
Range = tuple[float, float]  # least and greatest score


class SortedLists:
    """The rows of a pack with one list per dimension, sorted by component."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.rising = np.argsort(points, axis=0, kind="stable").T.copy()

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[Range], k: int) -> list[tuple]:
        """For each window of scores, ids and scores of its ``k`` best wanted rows, ties by smaller id."""
        size = len(self.ids)
        scores, seen = np.full(size, np.nan), np.zeros(size, bool)
        dims = np.flatnonzero(anchor)
        up, read, step = anchor[dims] > 0, 0, max(k, size // FIRST_READ)
        while True:
            to = min(size, read + step)
            seen[self.rising[dims[up], size - to:size - read]] = True
            seen[self.rising[dims[~up], read:to]] = True
            done = to == size or not len(dims)
            new = np.flatnonzero((seen | done) & np.isnan(scores))
            scores[new] = self.points[new] @ anchor
            known = np.flatnonzero(wanted & ~np.isnan(scores))
            inside = [known[(scores[known] >= low) & (scores[known] <= high)] for low, high in windows]
            # The k-th best score of each window, or its lower end while it has fewer rows.
            floors = [np.partition(scores[at], len(at) - k)[len(at) - k] if len(at) >= k else low
                      for at, (low, _) in zip(inside, windows)]
            if not done:
                last = np.where(up, self.rising[dims, size - to], self.rising[dims, to - 1])
                done = self.points[last, dims] @ anchor[dims] < min(floors)
            if done:
                break
            read, step = to, 2 * step
        out = []
        for at, floor in zip(inside, floors):
            at = at[scores[at] >= floor]
            at = at[np.lexsort((self.ids[at], -scores[at]))[:k]]
            out.append((self.ids[at], scores[at].astype(np.int64)))
        return out


def meetings(rows: DataFrame, anchors: DataFrame, size: int, *shared: str) -> DataFrame:
    """Each pack of ``anchors`` beside each pack of ``rows`` that agrees with it in the ``shared`` columns.

    ``size`` is the greatest number of rows that agree in them."""
    split = rows.withColumn("pack", vectors.pack_of(F.col("vec_id"), size, vectors.PACK_ROWS))
    entries = vectors.packed(split, "entries", *shared, "pack")
    turn = vectors.pack_of(F.col("vec_id"), anchors.count(), vectors.QUERY_ROWS, seed=1)
    asked = vectors.packed(anchors.withColumn("turn", turn), "asked", *shared, "turn")
    packs = F.sequence(F.lit(0), F.lit((max(size, 1) - 1) // vectors.PACK_ROWS))
    return asked.withColumn("pack", F.explode(packs)).join(entries, [*shared, "pack"]).select("entries", "asked")


def ranked(found: DataFrame, k: int, row: str, score: str, *by: str) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``, ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def find_positives(rows: DataFrame, anchors: DataFrame, k: int, scale: float) -> DataFrame:
    """The ``k`` best rows of each anchor's own label: ``anchor_id, rank, positive_id, positive_score``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries, asked in zip(batch["entries"], batch["asked"]):
                lists = SortedLists(vectors.column(entries, "vec_id"), np.floor(scale * vectors.matrix(entries, "vector")))
                out = []
                for name, anchor in zip(vectors.column(asked, "vec_id"),
                                        np.floor(scale * vectors.matrix(asked, "vector"))):
                    (ids, scores), = lists.best(anchor, lists.ids != name, [(-np.inf, np.inf)], k)
                    out.append((np.full(len(ids), name), ids, scores))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)],
                                      ["anchor_id", "positive_id", "positive_score"])

    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found = meetings(rows, anchors, largest, "label").mapInArrow(
        best, "anchor_id long, positive_id long, positive_score long")
    return ranked(found, k, "positive_id", "positive_score", "anchor_id")


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """Hard negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, vector``; ``anchors`` is the condition that makes
    a row an anchor.  A component counts as ``floor(scale * component)``.  A
    negative's score lies within ``percent`` of the positive's, both ends included,
    so a positive with a negative score has none.  Rows with a null label or a
    null vector, of unusual length, or with a component that is null or not finite
    take no part.  Scores are exact below 2 to the power 53.
    """
    usable = stored(vectors.same_length(rows.where(F.col("label").isNotNull() & vectors.finite(F.col("vector"))), "vector")
                    .select("vec_id", "label", "vector"), "labelled-vectors")
    chosen = usable.where(anchors)
    pairs = stored(find_positives(usable, chosen, positives, scale), "positives")
    lowest, highest = percent

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries, asked in zip(batch["entries"], batch["asked"]):
                lists = SortedLists(vectors.column(entries, "vec_id"), np.floor(scale * vectors.matrix(entries, "vector")))
                labels, out = vectors.column(entries, "label"), []
                for name, label, anchor, scores in zip(
                        vectors.column(asked, "vec_id"), vectors.column(asked, "label"),
                        np.floor(scale * vectors.matrix(asked, "vector")), asked.values.field("scores").to_pylist()):
                    windows = [(-(-lowest * s // 100), highest * s // 100) for s in scores]
                    for score, (ids, found) in zip(scores, lists.best(anchor, labels != label, windows, negatives)):
                        out.append((np.full(len(ids), name), np.full(len(ids), score), ids, found))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)],
                                      ["anchor_id", "positive_score", "negative_id", "negative_score"])

    # Positives with the same score share their window.
    windows = (pairs.where(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set("positive_score").alias("scores")))
    found = meetings(usable, chosen.join(windows, "vec_id"), usable.count()).mapInArrow(
        best, "anchor_id long, positive_score long, negative_id long, negative_score long")
    top = ranked(found, negatives, "negative_id", "negative_score", "anchor_id", "positive_score")
    return top.join(pairs.drop("rank"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
