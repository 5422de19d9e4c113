"""Vector search and hard-negative mining against comparisons with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txflow.llm import hard_negatives, neighbours, vectors

SCHEMA = "vec_id long, label int, vector array<float>, cell string"  # the last one clashes with a working name


@pytest.fixture(scope="module")
def rows():
    """Invented vectors around a few centres, with copies, ties and unusable ones."""
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 8))
    out = [(i, int(r.integers(4)), (centres[i % 6] + r.normal(size=8) * 0.5).tolist(), "x") for i in range(900)]
    out += [(900 + i, i % 4, out[7][2], None) for i in range(40)]  # one vector many times
    out += [(950, 1, None, "x"), (960, 1, [0.0] * 8, "x"), (970, None, out[3][2], "x"), (980, 1, [1.0] * 7 + [None], "x"),
            (1000, 2, [1.0] * 7 + [math.nan], "x"), (1010, 2, [math.inf] + [1.0] * 7, "x"), (1020, 2, [1.0, 2.0], "x"),
            (1030, 2, [], "x")]
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def usable(rows):
    kept = [r for r in rows if r[2] and len(r[2]) == 8 and all(x is not None and math.isfinite(x) for x in r[2])]
    return kept, np.array([r[0] for r in kept]), np.array([r[2] for r in kept], np.float32).astype(float)


def test_neighbours_are_nearly_all_found_and_exactly_scored(table, rows):
    _, ids, points = usable(rows)
    ids, points = ids[points.any(1)], points[points.any(1)]
    indexed, index = neighbours.build(table)
    assert indexed.count() == len(ids)
    found: dict[int, list] = {}
    for r in neighbours.search(indexed, index, indexed.where(F.col("vec_id") % 10 == 0), 5).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == {i for i in ids.tolist() if i % 10 == 0}
    hits = 0
    for query, got in found.items():
        far = np.sqrt(((points - points[ids == query]) ** 2).sum(1))
        want = [i for i in np.lexsort((ids, far)) if ids[i] != query][:5]
        assert [r for r, *_ in sorted(got)] == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(far[ids == i][0], abs=1e-12) for _, i, score in got)
        hits += len({i for _, i, _ in got} & set(ids[want].tolist()))
    assert hits >= 0.9 * 5 * len(found)


def test_cells_are_visited_in_order_of_summed_distance():
    r = np.random.default_rng(1)
    first, second = r.random(7), r.random(5)
    index = neighbours.MultiIndex((np.zeros((7, 1)), np.zeros((5, 1))), np.ones(35, int))
    order = list(index.visit(first, second))
    sums = [first[c // 5] + second[c % 5] for c in order]
    assert sorted(order) == list(range(35)) and sums == sorted(sums)


def test_a_cell_fuller_than_a_pack_is_spread(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PACK_ROWS", 16)
    rows = [(i, 0, [1.0, 1.0] if i % 3 else [float(i), 2.0], None) for i in range(120)]  # invented: two thirds are equal
    indexed, index = neighbours.build(spark.createDataFrame(rows, SCHEMA), 3, 1.0)
    got = neighbours.search(indexed, index, indexed.where("vec_id = 1"), 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 0.0), (4, 0.0), (5, 0.0)]


def test_hard_negatives_match_a_comparison_with_all_rows(table, rows, monkeypatch):
    monkeypatch.setattr(vectors, "PACK_ROWS", 200)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 16)
    kept, ids, points = usable([r for r in rows if r[1] is not None])
    labels, whole = np.array([r[1] for r in kept]), np.floor(16 * points).astype(int)
    want = set()
    for a in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(fit[:4])}
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, 3, 4, scale=16).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_reading_stops_before_the_end_of_the_lists():
    points = np.array([[i, 0] for i in range(1000)], float)
    points[::2] += 0.5
    lists = hard_negatives.SortedLists(np.arange(1000), np.where(points < 0, 0, points))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                read.append(len(at))
            return super().__getitem__(at)

    lists.points = lists.points.view(Counted)
    (ids, _), = lists.best(np.array([2.0, 0.0]), np.ones(1000, bool), [(-np.inf, np.inf)], 2)
    assert ids.tolist() == [998, 999] or ids.tolist() == [999, 998]
    assert max(read) < 100


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    indexed, index = neighbours.build(none)
    assert neighbours.search(indexed, index, indexed).count() == 0
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
