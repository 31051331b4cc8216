"""Least-cost repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant in turn,
ending with the assistant.  Turns are kept, given another role, deleted or inserted
at the costs below; the cheapest edits win, and of equally cheap ones those whose
initials come first in the alphabet.

Seen from the end, the costs still to come form a vector over the four states of a
conversation.  Only differences within it matter for the choice, and less than a
hundred such vectors exist.  So the step over every block of ``BLOCK`` turns, for
every vector, is computed beforehand, and a conversation is crossed from its end by
one lookup a block.  To read off the edits, each block is expanded backward into the
vectors between its turns, and the edits are chosen forward from those.

Conversations are grouped by stretches of ``STRETCH`` turn numbers.  One with several
stretches is linked by the tables' results for each of them, so that no task or row
holds more than a stretch.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincab.llm.in_order import fold_parts
from raincab.sources.stages import join_path, new_run_dir, write_parquet

STRETCH = 1024
BLOCK = 4
SPACE = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; a cut-off turn that stays costs CUT_OFF more
BEGUN, SYSTEM, USER, ASSISTANT = range(4)  # states, named for the turn before
NEXT_ROLE = {BEGUN: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = 8  # symbols: two for each of the initials s, u, a and others (whole, cut off), and this one
SYMBOLS = 9
EDITS = "array<struct<edit: string, row: int, role: string, cost: int>>"


class Tables(NamedTuple):
    """Vectors are numbered; number 0 is the one after the last turn."""

    vectors: list[tuple[int, ...]]
    before: np.ndarray  # [vector after, symbol] -> vector before
    state: np.ndarray  # [vector after, symbol, state before] -> state after
    block_before: np.ndarray  # the same for blocks
    block_state: np.ndarray


def _inserted(costs: list[int]) -> list[int]:
    """Costs to come if turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[AFTER[NEXT_ROLE[q]]]) for q, c in enumerate(costs)]
    return costs


def _keeps(state: int, symbol: int) -> bool:
    role = "sua-"[symbol // 2] if symbol != MUST_GO else "-"
    return role == NEXT_ROLE[state] or (role == "s" and state == BEGUN)


def _moves(after: tuple[int, ...], symbol: int, state: int) -> list[tuple[int, str, int]]:
    """(cost to come, edit, state after) of each way to deal with a turn."""
    found = [(DELETE + after[state], "D", state)]
    if symbol != MUST_GO:
        stays = CUT_OFF * (symbol % 2)
        if _keeps(state, symbol):
            to = AFTER["sua"[symbol // 2]]
            found.append((stays + after[to], "K", to))
        to = AFTER[NEXT_ROLE[state]]
        found.append((REROLE + stays + after[to], "R", to))
    return found


def _costs_before(after: tuple[int, ...], symbol: int) -> list[int]:
    return _inserted([min(_moves(after, symbol, q))[0] for q in range(4)])


def choose(after: tuple[int, ...], symbol: int, state: int) -> list[tuple[str, int]]:
    """(edit, state after it) up to the one that deals with the turn: the cheapest, then the first in the alphabet."""
    costs, edits = _costs_before(after, symbol), []
    while True:
        to = AFTER[NEXT_ROLE[state]]
        ways = [(edit, q) for cost, edit, q in _moves(after, symbol, state) if cost == costs[state]]
        if INSERT + costs[to] == costs[state]:
            ways.append(("I", to))
        edits.append(min(ways))
        state = edits[-1][1]
        if edits[-1][0] != "I":
            return edits


@lru_cache(maxsize=1)
def tables() -> Tables:
    """All vectors that can occur, and the steps over single turns and over blocks."""
    far = 100
    vectors = [tuple(_inserted([0, far, far, 0]))]
    number, before, state = {vectors[0]: 0}, [], []
    for after in vectors:  # grows while it is walked through
        before.append([])
        for symbol in range(SYMBOLS):
            costs = _costs_before(after, symbol)
            vector = tuple(c - min(costs) for c in costs)
            if vector not in number:
                number[vector] = len(vectors)
                vectors.append(vector)
            before[-1].append(number[vector])
        state.append([[choose(after, symbol, q)[-1][1] for q in range(4)] for symbol in range(SYMBOLS)])
    one_before, one_state = np.array(before), np.array(state)
    block_before, block_state = one_before, one_state
    for _ in range(BLOCK - 1):  # put one more turn in front of every block
        turn_before = one_before[block_before]  # [vector, block, symbol]
        turn_state = one_state[block_before]  # [vector, block, symbol, state]
        vector, block = np.ogrid[: len(vectors), : block_before.shape[1]]
        through = block_state[vector[..., None, None], block[..., None, None], turn_state]
        block_before = turn_before.transpose(0, 2, 1).reshape(len(vectors), -1)
        block_state = through.transpose(0, 2, 1, 3).reshape(len(vectors), -1, 4)
    return Tables(vectors, one_before, one_state, block_before, block_state)


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first few turns that fill no block, and the numbers of the blocks after them."""
    loose = len(symbols) % BLOCK
    return symbols[:loose], symbols[loose:].reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))


def cross(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector after the turns: the vector before them, and the state after them for each state before."""
    t = tables()
    loose, blocks = _blocks(symbols)
    vectors, states = np.arange(len(t.vectors)), np.tile(np.arange(4), (len(t.vectors), 1))
    steps = [(t.block_before, t.block_state, b) for b in blocks[::-1]] + [(t.before, t.state, s) for s in loose[::-1]]
    for before, state, symbol in steps:
        states = np.take_along_axis(states, state[vectors, symbol], 1)
        vectors = before[vectors, symbol]
    return vectors, states


def edit_turns(symbols: np.ndarray, after: int = 0, state: int = BEGUN, last: bool = True) -> list[dict]:
    """The edits for turns with the given symbols: edit, row (the turn's place), new role, cost."""
    t = tables()
    loose, blocks = _blocks(symbols)
    ends = [after]
    for block in blocks[::-1]:
        ends.append(t.block_before[ends[-1], block])
    ends.reverse()  # the vector before the first block, then after each
    edits = []
    for i, end in enumerate(ends):
        a = len(loose) + (i - 1) * BLOCK
        turns = range(max(a, 0), a + BLOCK)
        between = [end]
        for row in turns[:0:-1]:
            between.append(t.before[between[-1], symbols[row]])
        for row, vector in zip(turns, reversed(between)):
            for edit, to in choose(t.vectors[vector], int(symbols[row]), state):
                stays = CUT_OFF * int(symbols[row] % 2) if edit in "KR" else 0
                cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + stays
                role = {"u": "user", "a": "assistant"}[NEXT_ROLE[state]] if edit in "RI" else None
                edits.append({"edit": edit, "row": None if edit == "I" else row, "role": role, "cost": cost})
                state = to
    while last and state not in (BEGUN, ASSISTANT):
        edits.append({"edit": "I", "row": None, "role": {"u": "user", "a": "assistant"}[NEXT_ROLE[state]], "cost": INSERT})
        state = AFTER[NEXT_ROLE[state]]
    return edits


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: blank, duplicate, truncated or none."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    ending = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).drop("nth")


def _stretches(turns: DataFrame) -> DataFrame:
    """One row per conversation and stretch: its turns in order and their symbols."""
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("bigint")
    grouped = turns.groupBy("conv_id", stretch.alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("turns")
    )

    def symbol(turn):
        initial = F.left(turn["role"], F.lit(1))
        initial = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
        cut_off = F.coalesce((turn["fault"] == "truncated").cast("int"), F.lit(0))
        return F.when(turn["fault"].isin("blank", "duplicate"), MUST_GO).otherwise(2 * initial + cut_off)

    return grouped.withColumn("symbols", F.transform("turns", symbol))


def _links(stretches: DataFrame) -> DataFrame:
    """For conversations of several stretches: the vector after each, the state before it, and whether it is the last."""

    @F.pandas_udf("struct<vectors: array<int>, states: array<int>>")
    def crossing(symbols: pd.Series) -> pd.DataFrame:
        found = [cross(np.asarray(s, np.int64)) for s in symbols]
        return pd.DataFrame({"vectors": [v.tolist() for v, _ in found], "states": [s.ravel().tolist() for _, s in found]})

    @F.pandas_udf("array<struct<after: int, state: int, last: boolean>>")
    def link(vectors: pd.Series, states: pd.Series) -> pd.Series:
        found = []
        for befores, passes in zip(vectors, states):
            after = [0]
            for before in befores[:0:-1]:
                after.append(int(before[after[-1]]))
            state, rows = BEGUN, []
            for vector, through in zip(reversed(after), passes):
                rows.append({"after": vector, "state": state, "last": len(rows) == len(passes) - 1})
                state = int(through[4 * vector + state])
            found.append(rows)
        return pd.Series(found)

    several = stretches.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("conv_id")
    crossed = stretches.join(several, "conv_id").select("conv_id", "stretch", crossing("symbols").alias("c"))
    chains = crossed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("stretch", "c.vectors", "c.states"))).alias("chain")
    )
    linked = chains.select("conv_id", "chain.stretch", link("chain.vectors", "chain.states").alias("link"))
    each = linked.select("conv_id", F.explode(F.arrays_zip("stretch", "link")).alias("at"))
    return each.select("conv_id", "at.stretch", "at.link.after", "at.link.state", "at.link.last")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per conversation and stretch: conv_id, stretch, turns (as found, with faults) and edits.

    An edit has its initial (Keep, Rerole, Delete, Insert), its cost, and the turn,
    role and text that result; a deleted turn shows what was deleted.  Turns ascend by
    number, those without one first, then by role and text.  A missing role or text
    reads as one space.  A turn is a duplicate if role and text came before in its
    conversation.  Rows without a conv_id are left out, further columns are ignored, and
    an empty table gives an empty result.
    """

    @F.pandas_udf(EDITS)
    def edits(symbols: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
        rows = zip(symbols, after, state, last)
        return pd.Series([edit_turns(np.asarray(s, np.int64), int(a), int(q), bool(end)) for s, a, q, end in rows])

    def written(edit):
        turn = F.get(F.col("turns"), edit["row"])
        role, text = F.coalesce(edit["role"], turn["role"]), F.coalesce(turn["text"], F.lit(""))
        return F.struct(edit["edit"].alias("edit"), edit["cost"].alias("cost"), turn["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    folder = new_run_dir(spark, "repair")
    stretches = _stretches(_with_faults(turns.filter("conv_id is not null")))
    stretches = write_parquet(stretches, join_path(folder, "stretches"))
    linked = stretches.join(_links(stretches), ["conv_id", "stretch"], "left")
    start = [F.coalesce("after", F.lit(0)), F.coalesce("state", F.lit(BEGUN)), F.coalesce("last", F.lit(True))]
    found = linked.select("conv_id", "stretch", "turns", edits("symbols", *start).alias("found"))
    return found.select("conv_id", "stretch", "turns", F.transform("found", written).alias("edits"))


class _Report:
    """Counts of faults, the edits and a digest of the repaired turns, stretch by stretch."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first, self.final, self.numbers = None, None, 0
        self.initial, self.audit, self.repaired, self.empty = None, [], sha256(), True

    def add(self, row: tuple) -> None:
        for name in ("blank", "duplicate", "truncated", "cost"):
            self.counts[name] += int(getattr(row, name))
        for initial in row.initials:
            self.counts["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if row.numbers:
            self.first = int(row.first) if self.first is None else self.first
            self.final, self.numbers = int(row.final), self.numbers + int(row.numbers)
        self.audit.append(row.audit)
        if row.repaired is not None:
            self.repaired.update(("" if self.empty else "\n").encode() + row.repaired.encode())
            self.empty = False

    def result(self) -> tuple:
        gaps = self.final - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.counts.values(), "".join(self.audit), self.repaired.hexdigest()


def report(repairs: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults found, cost and initials of the edits, digest of the result.

    ``illegal`` counts neighbours out of order as found.  The digest is of the
    repaired turns as ``role:text``, one line each.
    """

    def count(fault: str):
        return F.size(F.filter("turns", lambda t: t["fault"] == fault)).alias(fault)

    stays = F.filter("edits", lambda e: e["edit"] != "D")
    lines = F.array_join(F.transform(stays, lambda e: F.concat(e["role"], F.lit(":"), e["text"])), "\n")
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    rows = repairs.select(
        "conv_id",
        "stretch",
        *[count(fault) for fault in ("blank", "duplicate", "truncated")],
        F.transform("turns", lambda t: F.left(t["role"], F.lit(1))).alias("initials"),
        F.aggregate("edits", F.lit(0), lambda total, e: total + e["cost"]).alias("cost"),
        F.coalesce(F.array_min(numbers), F.lit(0)).alias("first"),
        F.coalesce(F.array_max(numbers), F.lit(0)).alias("final"),
        F.size(numbers).alias("numbers"),
        F.array_join("edits.edit", "").alias("audit"),
        F.when(F.size(stays) > 0, lines).alias("repaired"),
    )
    schema = (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string"
    )
    return fold_parts(rows, ["stretch"], _Report, schema)
