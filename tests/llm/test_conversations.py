"""Repaired conversations against a search through all cheapest ways to edit them."""

import random
import re

import pytest

from fleetlake.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def with_inserts(states: dict) -> dict:
    """Adds what inserted messages reach; a state holds its cost, edits and messages."""
    for _ in range(3):
        for last, (cost, edits, out) in list(states.items()):
            for role in NEXT[last].replace("s", ""):
                new = (cost + 3, edits + "I", [*out, (NAMES[role], "")])
                states[role] = min(states.get(role, new), new)
    return states


def expected(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and repaired messages of rows (turn, role, text) in order."""
    seen, faults, states = set(), [], with_inserts({"": (0, "", [])})
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        after: dict = {}
        for last, (cost, edits, out) in states.items():
            options = [(last, (cost + 4, edits + "D", out))]
            if faults[-1] in ("", "truncated"):
                extra = 3 * (faults[-1] == "truncated")
                options += [(r, (cost + extra, edits + "K", [*out, (role, text)])) for r in NEXT[last] if role[:1] == r]
                options += [(r, (cost + 3 + extra, edits + "R", [*out, (NAMES[r], text)])) for r in NEXT[last] if r != "s"]
            for state, new in options:
                after[state] = min(after.get(state, new), new)
        states = with_inserts(after)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    best = min(states[last] for last in ("", "a") if last in states)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *best


def made_up(draw: random.Random, count: int) -> list[tuple]:
    """Messages made up for the test, with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "", " \t", "cut", "cut off ", "Done. \n", "Ünï."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(draw.choice([None, *range(2 * count)]), draw.choice(roles), f"{draw.choice(['', '', str(draw.randint(0, 99))])}{draw.choice(texts)}") for _ in range(count)]


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(3)
    return {i: made_up(draw, draw.choice([1, 2, 5, 9, 30])) for i in range(120)} | {500: made_up(draw, 400)}


def test_repairs_equal_the_search(spark, chats):
    rows = [(c, t, r, x, "own") for c, chat in chats.items() for t, r, x in chat]
    report, repaired = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string"))
    messages: dict = {c: [] for c in chats}
    for row in repaired.orderBy("conv_id", "segment").collect():
        messages[row.conv_id] += [(m.role, m.text) for m in row.messages]
    got = {r.conv_id: (*r[1:], messages[r.conv_id]) for r in report.collect()}
    order = lambda m: (m[0] is not None, m[0] or 0, m[1], m[2].encode())
    assert got == {c: expected(sorted(chat, key=order)) for c, chat in chats.items()}
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in m)) for m in messages.values())


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    report, repaired = conversations.repair(spark.createDataFrame([(1, None, None, None), (1, None, "user", "Hi.")], schema))
    assert [tuple(r) for r in report.collect()] == [(1, 0, 1, 0, 0, 1, 7, "DKI")]
    assert [[tuple(m) for m in r.messages] for r in repaired.collect()] == [[("user", "Hi."), ("assistant", "")]]
    assert [t.count() for t in conversations.repair(spark.createDataFrame([], schema))] == [0, 0]
