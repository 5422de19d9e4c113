"""Cheapest structure repairs against a search over all ways by cost."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from txflow.llm import turn_edits

AFTER = {0: {1, 2}, 1: {2}, 2: {3}, 3: {2}}
NAMES = {"s": 1, "u": 2, "a": 3}


def cheapest(codes) -> tuple[int, str]:
    """Uniform-cost search by (cost, edits)."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(codes) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        given = max(AFTER[state])
        heapq.heappush(heap, (cost + 3, edits + "I", i, given))
        if i < len(codes):
            fault, role = divmod(codes[i], 4)
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if fault in (0, 3):
                if role in AFTER[state]:
                    heapq.heappush(heap, (cost + fault, edits + "K", i + 1, role))
                heapq.heappush(heap, (cost + 3 + fault, edits + "R", i + 1, given))


def random_codes(r: random.Random, size: int) -> bytes:
    return bytes(4 * r.choice([0, 0, 0, 1, 2, 3]) + r.choice([0, 1, 2, 2, 3, 3]) for _ in range(size))


def test_search_finds_the_first_of_the_cheapest_edits():
    r = random.Random(2)
    for _ in range(3000):
        codes = random_codes(r, r.randint(0, 9))
        assert turn_edits.Search(codes, turn_edits.ENDS).cheapest(0) == cheapest(codes)


def test_long_conversations_are_repaired_in_stretches_alike(monkeypatch):
    monkeypatch.setattr(turn_edits, "STRETCH", 5)
    r = random.Random(3)
    for _ in range(500):
        codes, repair = random_codes(r, r.randint(6, 40)), turn_edits.Repair()
        for i in range(0, len(codes), 7):
            repair.add(codes[i:i + 7])
        assert repair.result() == cheapest(codes)


@pytest.fixture(scope="module")
def turns():
    """Invented conversations with faults, nulls, repeated rows and one of 700 turns."""
    r = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "x. ", "é."]
    out = [(c, r.choice([None, *range(7)]), r.choice(["system", "user", "assistant", "user", "assistant", None, "tool", ""]),
            r.choice(texts), "extra") for c in (*range(60), None) for _ in range(r.randint(1, 9))]
    return [*out, *out[:5], *((99, i, "user" if i % 5 else "assistant", f"turn {i % 400}.", None) for i in range(700))]


def test_repairs_match_a_plain_version(spark, turns):
    spaces, groups = turn_edits.SPACES, {}
    for conversation, turn, role, text, _ in turns:
        groups.setdefault(conversation, []).append((turn, " " if role is None else role, " " if text is None else text))
    want = {}
    for conversation, rows in groups.items():
        rows.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        codes, seen = [], set()
        for _, role, text in rows:
            core = text.strip(spaces)
            fault = 1 if not core else 2 if (role, text) in seen else 0 if core[-1] in ".!?" else 3
            seen.add((role, text))
            codes.append(4 * fault + NAMES.get(role[:1], 0))
        cost, edits = cheapest(codes)
        lines, left, state = [], iter(zip(rows, codes)), 0
        for edit in edits:
            (_, role, text), code = next(left) if edit != "I" else ((0, "", ""), 0)
            if edit == "D":
                continue
            state = code % 4 if edit == "K" else max(AFTER[state])
            lines.append(f"{role if edit == 'K' else {2: 'user', 3: 'assistant'}[state]}:{text}")
        numbers = {t for t, *_ in rows if t is not None}
        faults = [c // 4 for c in codes]
        want[conversation] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, (1, 2, 3)),
            sum(b % 4 not in AFTER[a % 4] or a % 4 == 0 for a, b in zip(codes, codes[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    judged = turn_edits.judge_turns(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string, place string").repartition(5))
    repairs = turn_edits.repair(judged)
    hashes = {r["conv_id"]: r["sha256"] for r in turn_edits.digests(turn_edits.repaired_turns(judged, repairs)).collect()}
    got = {r[0]: (*r[1:], hashes.get(r[0])) for r in repairs.collect()}
    assert got == want


def test_no_turns_give_no_conversations(spark):
    judged = turn_edits.judge_turns(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    repairs = turn_edits.repair(judged)
    assert repairs.count() == 0 and turn_edits.digests(turn_edits.repaired_turns(judged, repairs)).count() == 0
