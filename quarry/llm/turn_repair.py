"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or it has an optional system turn and then user
and assistant turns in alternation, ending with the assistant.  Every turn is
kept, given another role or deleted, and empty turns may be inserted; each edit
has a cost.  Only the first letter of a turn's role and its fault matter for
that, so equal neighbours form a run.  What a run costs from any state of the
conversation to any other is a small table; tables for 1, 2, 4, ... turns
are made once by min-plus products and take a run of any length in a few steps.
The edits themselves are read off afterwards, turn by turn, from what the rest
of the conversation costs.  Of equally cheap edits those win whose initials
come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.grouped import groups, in_batches
from quarry.session import checkpointed

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # added for a truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FOLLOWS = ("su", "ua", "au")  # initials of sound neighbours

START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
_SPACE = " \t\n\v\f\r"


class Turn(NamedTuple):
    """What the repair needs to know of a turn."""

    initial: str
    fault: str | None


def _next(state: int) -> tuple[str, int]:
    """The role that must come after ``state``, and the state that gives."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _edits(turn: Turn, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit of ``turn`` that is allowed in ``state``."""
    ways = {DELETE: (COST[DELETE], state)}
    if turn.fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if turn.fault == TRUNCATED else 0
        role, after = _next(state)
        ways[REROLE] = COST[REROLE] + extra, after
        if turn.initial == role[0]:
            ways[KEEP] = COST[KEEP] + extra, after
        elif turn.initial == "s" and state == START:
            ways[KEEP] = COST[KEEP] + extra, SYSTEM
    return ways


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Min-plus product of a table and another one, or the costs that follow it."""
    if right.ndim == 1:
        return (left + right).min(axis=1)
    return (left[:, :, None] + right).min(axis=1)


def _inserted() -> np.ndarray:
    """Costs between states with up to two inserted turns; more never help."""
    table = np.full((4, 4), NEVER)
    for state in range(4):
        at = state
        for count in range(3):
            table[state, at] = min(table[state, at], count * COST[INSERT])
            at = _next(at)[1]
    return table


@lru_cache(maxsize=4096)
def _doubled(turn: Turn, doublings: int) -> np.ndarray:
    """Costs between states over ``2 ** doublings`` turns like ``turn``."""
    if doublings:
        half = _doubled(turn, doublings - 1)
        return np.minimum(_times(half, half), NEVER)
    table = np.full((4, 4), NEVER)
    for state in range(4):
        for cost, after in _edits(turn, state).values():
            table[state, after] = min(table[state, after], cost)
    return np.minimum(_times(_inserted(), table), NEVER)


def _before(turn: Turn, count: int, after: np.ndarray) -> np.ndarray:
    """Costs to the end of the conversation from before ``count`` such turns, given those from after them."""
    for doublings in range(count.bit_length()):
        if count >> doublings & 1:
            after = _times(_doubled(turn, doublings), after)
    return after


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Least cost and the edits' initials, in order."""
    runs = [(turn, sum(1 for _ in same)) for turn, same in groupby(turns)]
    ended = np.full(4, NEVER)
    ended[[START, ASSISTANT]] = 0
    borders = [_times(_inserted(), ended)]
    for turn, count in reversed(runs):
        borders.append(_before(turn, count, borders[-1]))
    total, state, edits = int(borders[-1][START]), START, []
    for (turn, count), border in zip(runs, borders[-2::-1], strict=True):
        for left in reversed(range(count)):
            after = _before(turn, left, border)
            now = _before(turn, 1, after)
            while True:
                ways = {edit: (cost + after[to], to) for edit, (cost, to) in _edits(turn, state).items()}
                following = _next(state)[1]
                ways[INSERT] = COST[INSERT] + now[following], following
                edit = min(edit for edit, (cost, _) in ways.items() if cost == now[state])
                edits.append(edit)
                state = ways[edit][1]
                if edit != INSERT:
                    break
    while state not in (START, ASSISTANT):
        edits.append(INSERT)
        state = _next(state)[1]
    return total, "".join(edits)


def _texts_fault(text: Column) -> Column:
    """``blank`` or ``truncated``, from the text alone."""
    last = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    return F.when(last == "", BLANK).when(~last.isin(*".!?"), TRUNCATED)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per edit of ``conversations(conv_id, turn, role, text)``, in order of ``place`` within a conversation.

    ``edit`` is ``K`` (kept), ``R`` (given another role), ``D`` (deleted) or
    ``I`` (an empty turn inserted); the repaired conversation is all rows but the
    deleted ones.  ``fault`` is a turn's first of blank, duplicate (role and text
    occurred earlier) and truncated (no closing mark); ``illegal`` tells whether
    its role may not follow that of the turn before; ``cost`` is the edit's.

    Turns are taken by ``turn``, nulls first; ties by role and text.  A null role
    or text is a single space.  A conversation's texts never meet: its turns are
    decided on by digests, and texts are joined to the result.
    """
    named = conversations.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    )
    # stored once, so that both uses see the same numbers
    rows = checkpointed(named.withColumn("row", F.monotonically_increasing_id()))
    turns = rows.select(
        "conv_id", "turn", "role", F.xxhash64("role", "text").alias("digest"), _texts_fault(F.col("text")).alias("fault"), "row"
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "row")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, edit string, fault string, illegal boolean, cost long, new_role string, row long"
    empty = rows.sparkSession.createDataFrame([], schema)
    fields = to_arrow_schema(empty.schema)
    edits = ordered.mapInArrow(lambda batches: in_batches(_repaired(batches), fields), empty.schema)
    joined = edits.join(rows.select("row", "turn", "role", "text"), "row", "left")
    return joined.select(
        "conv_id", "place", "edit", "fault", "illegal", "cost", "turn",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conversation, rows in groups(batches):
        turns, numbers, illegal, seen, before = [], [], [], set(), None
        for _, _, role, digest, fault, row in rows:
            fault = fault if fault == BLANK or digest not in seen else DUPLICATE
            seen.add(digest)
            illegal.append(before is not None and before + role[:1] not in FOLLOWS)
            before = role[:1]
            turns.append(Turn(before if before in ("s", "u", "a") else "", fault))
            numbers.append(row)
        at = state = 0
        for place, edit in enumerate(cheapest_edits(turns)[1]):
            role, after = _next(state)
            if edit == INSERT:
                # a number that no row has, and that differs from one insertion to the next
                yield conversation, place, edit, None, False, COST[INSERT], role, -1 - numbers[min(at, len(numbers) - 1)]
                state = after
                continue
            turn = turns[at]
            cost, state = _edits(turn, state)[edit]
            yield conversation, place, edit, turn.fault, illegal[at], cost, role if edit == REROLE else None, numbers[at]
            at += 1


def summary(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair``'s result: faults, missing turn numbers, cost, and all edits' initials as ``audit``."""
    turn = F.when(F.col("edit") != INSERT, F.col("turn"))
    missing = F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    ordered = F.sort_array(F.collect_list(F.struct("place", "edit")))
    return edits.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *faults,
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(ordered["edit"], "").alias("audit"),
    )
