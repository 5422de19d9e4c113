"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of user and
assistant, or nothing at all.  Turns may be kept, given the role user or
assistant, or deleted, and empty turns may be inserted; blank and repeated turns
must go, and a truncated turn that stays has a price.  Iterative-deepening A*
finds the cheapest edits: depth-first search tries the edits in ASCII order
under a cost bound that grows until a path ends well, so the first such path is
also the first in ASCII order among the cheapest.  What a failed search learns
about a state is kept, so no state is searched twice with the same room.

Turns reach the search as one small code each, in order, never as texts, and a
long conversation is searched in stretches, so memory does not grow with texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.llm.common import stored
from txflow.session import shuffle_partitions

START, SYSTEM, USER, ASSISTANT = range(4)  # the role that spoke last; a turn's code has 0 for any other role
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (START, ASSISTANT)
SOUND, BLANK, REPEATED, CUT = range(4)  # faults; 4 * fault + role is a turn's code
DELETE, INSERT, REROLE, KEEP_CUT = 4, 3, 3, 3  # costs
STRETCH = 64  # turns searched at once, which keeps the recursion shallow
SPACES = " \t\n\x0b\x0c\r"


class Search:
    """Cheapest edits of a stretch of turn codes, from any state to one of ``ends``."""

    def __init__(self, codes: bytes, ends: tuple[int, ...]):
        self.turns = [divmod(c, 4) for c in codes]
        self.ends = ends
        self.open: set[tuple[int, int]] = set()
        forced = [0]
        for fault, _ in reversed(self.turns):
            forced.append(forced[-1] + (0, DELETE, DELETE, KEEP_CUT)[fault])
        # What is known about the cost from each state on: at least this much.
        self.least = {(i, state): cost for i, cost in enumerate(reversed(forced)) for state in range(4)}

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """The edits possible in a state in ASCII order, each with its cost and the state after it."""
        given = FOLLOWS[state][-1]
        if i == len(self.turns):
            yield "I", INSERT, (i, given)
            return
        fault, role = self.turns[i]
        yield "D", DELETE, (i + 1, state)
        yield "I", INSERT, (i, given)
        if fault in (SOUND, CUT):
            extra = KEEP_CUT if fault == CUT else 0
            if role in FOLLOWS[state]:
                yield "K", extra, (i + 1, role)
            yield "R", REROLE + extra, (i + 1, given)

    def within(self, at: tuple[int, int], room: int) -> str | None:
        """The first way to an end that costs at most ``room``."""
        if at[0] == len(self.turns) and at[1] in self.ends:
            return ""
        self.open.add(at)
        least = None
        for name, price, to in self.edits(*at):
            # A state still open is met again only by inserting in a circle, which is never cheapest.
            if price + self.least[to] <= room and to not in self.open:
                rest = self.within(to, room - price)
                if rest is not None:
                    self.open.discard(at)
                    return name + rest
            cost = price + self.least[to]
            least = cost if least is None else min(least, cost)
        self.open.discard(at)
        self.least[at] = max(least, room + 1)
        return None

    def reachable(self, state: int) -> bool:
        """Inserting leads to a user or assistant turn from anywhere, deleting keeps the state."""
        if state in self.ends or USER in self.ends or ASSISTANT in self.ends:
            return True
        return state == START and SYSTEM in self.ends and any(
            role == SYSTEM and fault in (SOUND, CUT) for fault, role in self.turns)

    def cheapest(self, state: int) -> tuple[int, str] | None:
        """Cost and edits from ``state``; None if no edits lead from it to an end."""
        if not self.reachable(state):
            return None
        while True:
            bound = self.least[0, state]
            found = self.within((0, state), bound)
            if found is not None:
                return bound, found


@lru_cache(1 << 14)
def repair_short(codes: bytes) -> tuple[int, str]:
    return Search(codes, ENDS).cheapest(START)


Path = tuple | None  # (path before, edits of the last stretch)


def edits_since(path: Path, ancestor: Path = None) -> str:
    parts = []
    while path is not ancestor:
        path, edits = path
        parts.append(edits)
    return "".join(reversed(parts))


def comes_first(path: Path, other: Path) -> bool:
    """Whether ``path`` is before ``other`` in ASCII order; both have as many stretches."""
    a, b = path, other
    while a is not b:
        a, b = a[0], b[0]
    return edits_since(path, a) < edits_since(other, a)


class Repair:
    """The repair of one conversation whose turn codes arrive piece by piece.

    Of all edits of the stretches so far, those that are cheapest, then first,
    are kept for each state they end in: any whole repair begins with one of them."""

    def __init__(self) -> None:
        self.waiting = bytearray()
        self.paths: dict[int, tuple[int, Path]] = {START: (0, None)}

    def add(self, codes: bytes) -> None:
        self.waiting += codes
        while len(self.waiting) > STRETCH:
            stretch = bytes(self.waiting[:STRETCH])
            del self.waiting[:STRETCH]
            self.paths = {end: way for end in range(4) if (way := self.best(stretch, (end,)))}

    def best(self, codes: bytes, ends: tuple[int, ...]) -> tuple[int, Path] | None:
        search, best = Search(codes, ends), None
        for state, (cost, path) in self.paths.items():
            if found := search.cheapest(state):
                way = cost + found[0], (path, found[1])
                if best is None or way[0] < best[0] or way[0] == best[0] and comes_first(way[1], best[1]):
                    best = way
        return best

    def result(self) -> tuple[int, str]:
        if self.paths == {START: (0, None)}:
            return repair_short(bytes(self.waiting))
        cost, path = self.best(bytes(self.waiting), ENDS)
        return cost, edits_since(path)


def search_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each conversation from ``conv_id, code`` rows, conversations one after another."""
    now, repair, out, schema = None, None, [], None

    def flush() -> pa.RecordBatch:
        ids, costs, edits = zip(*out)
        out.clear()
        return pa.record_batch([pa.array(ids, schema.field("conv_id").type), pa.array(costs, pa.int64()),
                                pa.array(edits, pa.string())], ["conv_id", "cost", "audit"])

    for batch in batches:
        schema, codes, i = batch.schema, batch["code"].to_numpy().astype(np.uint8), 0
        for conversation, turns in groupby(batch["conv_id"].to_pylist()):
            size = sum(1 for _ in turns)
            if repair is None or conversation != now:
                if repair:
                    out.append((now, *repair.result()))
                now, repair = conversation, Repair()
            repair.add(codes[i:i + size].tobytes())
            i += size
        if out:
            yield flush()
    if repair:
        out.append((now, *repair.result()))
        yield flush()


def steps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: its number, the turn it takes (none for an inserted one) and the role it gives."""
    for batch in batches:
        for conversation, audit in zip(batch["conv_id"], batch["audit"].to_pylist()):
            edits = np.frombuffer(audit.encode(), np.uint8)
            inserted, stays = edits == ord("I"), edits != ord("D")
            # Pairs follow the system turn, so an odd number of turns begins with one.
            place, said = np.cumsum(~inserted), np.cumsum(stays) - 1 - stays.sum() % 2
            for a in range(0, len(edits), 1 << 16):
                b = min(len(edits), a + (1 << 16))
                own = np.flatnonzero(stays[a:b]) + a
                kept = edits[own] == ord("K")
                roles = np.where(said[own] % 2 == 0, "user", "assistant").astype(object)
                yield pa.record_batch(
                    [pa.repeat(conversation, len(own)), pa.array(own + 1, pa.int64()),
                     pa.array(place[own], pa.int64(), mask=inserted[own]), pa.array(roles, pa.string(), mask=kept)],
                    ["conv_id", "step", "place", "given"])


def digests_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, one conversation after another, joined by newlines."""
    now, digest = None, None
    for batch in batches:
        ids, out = batch["conv_id"].to_pylist(), []
        for conversation, line in zip(ids, batch["line"]):
            if digest is None or conversation != now:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        kind = batch.schema.field("conv_id").type
        yield pa.record_batch([pa.array([c for c, _ in out], kind), pa.array([d for _, d in out], pa.string())],
                              ["conv_id", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def one_space(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def judge_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their ``place`` (from 1), ``fault`` and ``code``, written once.

    Turns follow each other by turn number, null first, then by role and text.
    A null role or text is one space.  The first fault counts: ``blank`` (nothing
    but spaces), ``duplicate`` (role and text of an earlier turn) or ``truncated``
    (no ``.``, ``!`` or ``?`` at the end).
    """
    rows = turns.select("conv_id", "turn", one_space("role").alias("role"), one_space("text").alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.select("*", F.row_number().over(order).cast("long").alias("place"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    core = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(core == "", BLANK).when(F.row_number().over(same) > 1, REPEATED)
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(SOUND))
    role = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role = F.when(F.col("role") == "", 0).otherwise(role)
    return stored(placed.select("*", fault.alias("fault"), (fault * 4 + role).alias("code")), "judged-turns")


def repair(judged: DataFrame) -> DataFrame:
    """One row per conversation of ``judge_turns``: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbours whose roles may not follow each other.  ``audit``
    has one letter per edit: Delete, Insert, Keep, Rerole.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    role, before = F.col("code") % 4, F.lag(F.col("code") % 4).over(order)
    legal = F.concat(before.cast("string"), role.cast("string")).isin("12", "23", "32")
    counted = judged.select("conv_id", "turn", "fault", (~legal).alias("illegal"),
                            (F.col("turn") != F.coalesce(F.lag("turn").over(order), F.col("turn") - 1)).alias("new"))
    facts = counted.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == code).alias(name)
          for code, name in ((BLANK, "blank"), (REPEATED, "duplicate"), (CUT, "truncated"))],
        F.count_if("illegal").alias("illegal"))
    kind = judged.schema["conv_id"].dataType.simpleString()
    codes = judged.select("conv_id", "place", "code").repartition(
        shuffle_partitions(judged.sparkSession), "conv_id").sortWithinPartitions("conv_id", "place")
    found = stored(codes.select("conv_id", "code").mapInArrow(search_in_order, f"conv_id {kind}, cost long, audit string"),
                   "turn-edits")
    return facts.join(found.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def repaired_turns(judged: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, step, role, text``, in order of ``step``."""
    kind = judged.schema["conv_id"].dataType.simpleString()
    steps = repairs.select("conv_id", "audit").mapInArrow(
        steps_of, f"conv_id {kind}, step long, place long, given string")
    texts = judged.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "role", "text")
    both = steps.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    return both.select("conv_id", "step", F.coalesce("given", "role").alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, for comparing and auditing repairs.

    Lines are hashed as they come, in order of ``step``, so a conversation of any length fits."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select("conv_id", "step", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line")
    return ordered.mapInArrow(digests_in_order, f"conv_id {kind}, sha256 string")
