"""Repairing the roles of conversations at the least cost, and rendering them.

A legal conversation is an optional system turn, then user and assistant in
turns, ending with the assistant.  Every turn is kept, merged into the turn
before it, relabelled, or preceded by an empty turn; each change has a cost and
dynamic programming over the automaton's four states finds the cheapest repair.

A conversation is worked on in blocks of turns.  A block's costs from any state
to any state form a small matrix; chaining the matrices fixes the states at the
block borders, and each block is then resolved by itself.  So a conversation of
any length spreads over many tasks, and the result is the same as in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.operators.ordered import global_number

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)  # the state is the role that spoke last
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3
BLOCK_TURNS = 4096
NEVER = 1 << 40
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

Step = tuple[int, str, int]  # cost, action, role of an inserted empty turn or 0


def steps(role: int, state: int) -> dict[int, Step]:
    """The cheapest way to each next state for a turn of ``role`` (0: unknown)."""
    out: dict[int, Step] = {}
    for to in (SYSTEM, USER, ASSISTANT):
        change, name = (0, "keep") if to == role else (RELABEL, "relabel")
        ways = [(change, name, 0)] if to in NEXT[state] else []
        if to == state:
            ways.append((change + MERGE, "merge", 0))
        ways += [(change + INSERT, f"insert+{name}", q) for q in NEXT[state] if to in NEXT[q]]
        if ways:
            out[to] = min(ways)
    return out


STEPS = [[steps(role, state) for state in range(4)] for role in range(4)]
ENDING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def advance(costs: list[int], role: int) -> tuple[list[int], list[int]]:
    """Costs per state after one more turn, and the state each came from."""
    after, origin = [NEVER] * 4, [0] * 4
    for state, cost in enumerate(costs):
        for to, (price, _, _) in STEPS[role][state].items():
            if cost + price < after[to]:
                after[to], origin[to] = cost + price, state
    return after, origin


def block_costs(roles: list[int]) -> list[int]:
    """Cost from each state (four rows) to each state over a block."""
    out = []
    for state in range(4):
        costs = [0 if s == state else NEVER for s in range(4)]
        for role in roles:
            costs = [min(c, NEVER) for c in advance(costs, role)[0]]
        out += costs
    return out


def border_states(matrices: list[list[int]]) -> list[int]:
    """The states before, between and after the blocks on the cheapest way through."""
    costs, origins = [0, NEVER, NEVER, NEVER], []
    for m in matrices:
        ways = [min((costs[s] + m[4 * s + to], s) for s in range(4)) for to in range(4)]
        costs = [min(c, NEVER) for c, _ in ways]
        origins.append([s for _, s in ways])
    path = [min(range(4), key=lambda s: (costs[s] + INSERT * len(ENDING[s]), s))]
    for origin in reversed(origins):
        path.append(origin[path[-1]])
    return path[::-1]


def resolve(roles: list[int], first: int, last: int) -> list[tuple[int, str, int, int]]:
    """``(new role, action, inserted role, state before)`` for each turn of a block between two states."""
    costs, origins = [0 if s == first else NEVER for s in range(4)], []
    for role in roles:
        costs, origin = advance(costs, role)
        origins.append(origin)
    out, state = [], last
    for role, origin in zip(reversed(roles), reversed(origins)):
        before = origin[state]
        _, action, inserted = STEPS[role][before][state]
        out.append((state, action, inserted, before))
        state = before
    return out[::-1]


def header(role: int) -> str:
    return f"{OPEN}{ROLES[role - 1]}\n"


def rendered(turn: tuple[int, str, int, int]) -> dict[str, str]:
    role, action, inserted, before = turn
    opening = CLOSE if before != START else ""
    if inserted:
        opening += header(inserted) + CLOSE
    return {"new_role": ROLES[role - 1], "action": action,
            "prefix": "\n\n" if action == "merge" else opening + header(role)}


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text", drop_repeats: bool = False) -> DataFrame:
    """One row per turn: ``conversation, turn, role, new_role, action, position, rendered``.

    Joined in order of ``position``, the ``rendered`` strings of a conversation
    are its repaired form.  Turns with the same number follow each other by
    role and text.  A row equal to another is a turn of its own, unless
    ``drop_repeats`` is set for a source that may deliver a row twice.  A null
    text is empty, an unknown or null role is relabelled, rows with a null
    conversation form one.
    Template marks inside a text are broken up so that they cannot open a turn.
    """
    names = (conversation, turn, role, text)
    ref = F.xxhash64(*[c for n in names for c in (F.col(n).isNull(), F.col(n))])
    rows = turns.select(*[F.col(n).alias(a) for n, a in zip(names, ("conv", "turn", "role", "text"))], ref.alias("ref"))
    code = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))), F.lit(0)).cast("int")
    narrow = rows.select("conv", "turn", "role", "ref", code.alias("code"))
    if drop_repeats:
        narrow = narrow.dropDuplicates(["ref"])
    numbered = global_number(narrow, ["conv", "turn", "role", "ref"]).select("conv", "ref", "code", "n")
    blocks = numbered.groupBy("conv", F.floor(F.col("n") / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("n", "code", "ref"))).alias("turns")).withColumn(
        "first", F.col("turns")[0]["n"])

    @F.pandas_udf("array<long>")
    def costs(codes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in codes:
            yield batch.map(lambda x: block_costs(list(x)))

    @F.pandas_udf("array<int>")
    def borders(matrices: pd.Series) -> pd.Series:
        return matrices.map(lambda m: border_states([list(x) for x in m]))

    @F.pandas_udf("array<struct<new_role:string,action:string,prefix:string>>")
    def repairs(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[rendered(t) for t in resolve(list(c), a, b)] for c, a, b in zip(codes, first, last)],
                         dtype=object)

    chained = (blocks.select("conv", "first", costs("turns.code").alias("costs")).groupBy("conv")
               .agg(F.array_sort(F.collect_list(F.struct("first", "costs"))).alias("b"))
               .withColumn("states", borders("b.costs"))
               .select(F.posexplode("b.first").alias("i", "first"), "states", F.size("b").alias("blocks"))
               .select("first", F.col("states")[F.col("i")].alias("enter"),
                       F.col("states")[F.col("i") + 1].alias("leave"), (F.col("i") + 1 == F.col("blocks")).alias("end")))
    closing = F.element_at(F.array(*[F.lit("".join([CLOSE, *[header(q) + CLOSE for q in ENDING[s]]]))
                                     for s in range(4)]), F.col("leave") + 1)
    decided = (blocks.join(chained, "first")
               .withColumn("repairs", repairs("turns.code", "enter", "leave"))
               .select(F.explode(F.arrays_zip("turns", "repairs")).alias("t"), "leave", "end",
                       F.element_at("turns", -1)["n"].alias("last"))
               .select("t.turns.ref", F.col("t.turns.n").alias("position"), "t.repairs.*",
                       F.when(F.col("end") & (F.col("t.turns.n") == F.col("last")), closing).otherwise("").alias("tail")))
    body = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    # Equal rows share one text, which meets each of their positions.
    return rows.dropDuplicates(["ref"]).join(decided, "ref").select(
        F.col("conv").alias(conversation), F.col("turn").alias(turn), F.col("role").alias(role), "new_role", "action",
        "position", F.concat("prefix", body, "tail").alias("rendered"))
