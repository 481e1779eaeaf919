"""Conversation jobs against plain Python versions.  All turns are made up for the tests."""

from collections import defaultdict
from itertools import product

import pytest

from quarry.llm.prefix_tree import prefix_tree
from quarry.llm.turn_repair import BLANK, DUPLICATE, TRUNCATED, Turn, cheapest_edits, repair, summary

TURNS = "conv_id long, turn long, role string, text string"


def plain_edits(turns):
    """Least cost and first audit over all edits, from complete lists of edits per state."""

    def put(best, state, found):
        if state not in best or found < best[state]:
            best[state] = found

    def with_inserts(best):
        grown = dict(best)
        for _ in range(3):
            for state, (cost, edits) in list(grown.items()):
                put(grown, "a" if state == "u" else "u", (cost + 5, edits + "I"))
        return grown

    best = {"": (0, "")}
    for initial, fault in turns:
        after = {}
        for state, (cost, edits) in with_inserts(best).items():
            put(after, state, (cost + 2, edits + "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            extra = 5 if fault == TRUNCATED else 0
            role = "a" if state == "u" else "u"
            put(after, role, (cost + 1 + extra, edits + "R"))
            if initial == role or (initial == "s" and state == ""):
                put(after, initial, (cost + extra, edits + "K"))
        best = after
    return min(found for state, found in with_inserts(best).items() if state in ("", "a"))


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation_gets_the_first_of_its_cheapest_edits(length):
    kinds = [Turn(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, TRUNCATED, BLANK)]
    for turns in product(kinds, repeat=min(length, 3)):
        turns = [*turns, *turns[:1] * (length - 3)]
        assert cheapest_edits(turns) == plain_edits(turns)


def test_long_runs_are_edited_as_turn_by_turn():
    turns = [Turn("u", None)] * 37 + [Turn("a", TRUNCATED)] * 18 + [Turn("s", None)] * 5 + [Turn("a", None)] * 64
    assert cheapest_edits(turns) == plain_edits(turns)


def test_repair_gives_turns_faults_and_texts(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
        (1, 5, "user", "And then"), (1, 6, "user", " \n"),
        (2, None, "user", "One."), (2, 0, None, "Two."),
        (3, 0, "assistant", None),
        (None, 0, "user", "Nobody's."),
    ]
    edits = repair(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS place", "2 AS row"))
    got = defaultdict(list)
    for row in edits.orderBy("conv_id", "place").collect():
        got[row.conv_id].append((row.edit, row.fault, row.role, row.text))
    assert got[1] == [
        ("K", None, "system", "Be brief."), ("K", None, "user", "Hello?"), ("K", None, "assistant", "Hi."),
        ("D", DUPLICATE, "assistant", "Hi."), ("D", TRUNCATED, "user", "And then"), ("D", BLANK, "user", " \n"),
    ]
    assert got[2] == [("K", None, "user", "One."), ("R", None, "assistant", "Two.")]
    assert got[3] == [("D", BLANK, "assistant", " ")]
    assert got[None] == [("D", None, "user", "Nobody's.")]
    reports = {row.conv_id: row for row in summary(edits).collect()}
    assert tuple(reports[1]) == (1, 2, 1, 1, 1, 2, 6, "KKKDDD")
    assert reports[2].illegal == 1 and reports[2].gaps == 0
    assert repair(spark.createDataFrame([], TURNS)).count() == 0


def plain_tree(conversations):
    """Every node with its members, by listing all beginnings."""
    members = defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(name)
    nodes = []
    for path, own in members.items():
        children = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = sorted(name for name in own if len(conversations[name]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, tuple(ends)))
    return sorted(nodes, key=str)


def spark_tree(spark, conversations):
    rows = [(name, i, *turn) for name, turns in conversations.items() for i, turn in enumerate(turns)]
    names = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS), names)
    ended = defaultdict(list)
    for row in ends.collect():
        ended[bytes(row.key)].append(row.conv_id)
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    return sorted(
        [(*(row[c] for c in columns), tuple(sorted(ended[bytes(row.key)]))) for row in nodes.collect()], key=str
    )


def test_tree_of_beginnings_matches_a_plain_listing(spark):
    base = [("user" if i % 2 == 0 else "assistant", f"turn {i} ä") for i in range(11)]
    other = [("user", "else"), ("assistant", "")]
    conversations = {
        1: base, 2: base, 3: base[:6] + other, 4: base[:4], 5: base[:5], 7: other + base, 8: other, 9: [], 10: [],
        11: base[:6] + other + base, 12: base[:8], 6: base[:3] + other,
    }
    assert spark_tree(spark, conversations) == plain_tree(conversations)


def test_tree_takes_odd_rows(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 0, "user", "a"), (2, 0, "user", "a")]
    nodes, _ = prefix_tree(spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS key", "0 AS depth", "1 AS part"))
    assert sorted((row.depth, row.conv_id, row.n_convs) for row in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]
