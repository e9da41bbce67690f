"""Repair the structure of conversations at least cost.

A conversation should run user, assistant, user, assistant ..., after one system message at most.
Messages may be blank, repeated or cut off. Each message can be kept, given another role or
deleted, and empty messages can be inserted; every edit has a cost. The possible edits form a
lattice: a place says how many messages are dealt with and whose message came last. The cheapest
way through is found by an auction: places have prices, a path grows along an arc that its price
allows, and where there is none the last place's price rises and the path shrinks. The final prices
show every arc that lies on a cheapest way, and the first such way in the order of the edits'
initials is taken.

Messages are numbered by one distributed sort, and gathered in segments of bounded size. Per
conversation only a letter a message comes together, as in the string of edits that is returned.

Messages are ordered by turn (null first), then role and text. A null role or text counts as one
space. Equal messages with equal turns are repeats of the first. A conversation has at least one
message; an empty table gives an empty result. Columns other than conv_id, turn, role and text are
ignored.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize

SEGMENT = 64  # messages gathered in one row
BLOCK = 16  # messages in one lattice
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping is free

# A message is one letter: its role (system, user, assistant, other) and its fault.
ROLES, FAULTS = "sua-", ("", "truncated", "blank", "duplicate")
LETTERS = "".join(chr(ord("A") + i) for i in range(len(ROLES) * len(FAULTS)))

# Whose message came last: nobody's, the system's, the user's or the assistant's. From each, the
# speakers that may follow; only those that are not the system can be made up.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
MADE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}
ENDING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}  # speakers to insert at the very end


def lattice(letters: str, ends: tuple[int, ...]) -> list[list[tuple[str, int, int]]]:
    """Arcs (edit, cost, next place) of every place; the last place is the goal. ``ends`` are the
    costs of all that follows these messages, by whose message came last."""
    arcs: list[list[tuple[str, int, int]]] = []
    goal = 4 * len(letters) + 4
    for i, letter in enumerate(letters):
        fault, role = divmod(LETTERS.index(letter), len(ROLES))
        extra = CUT_OFF * (FAULTS[fault] == "truncated")
        for last in range(4):
            made = FOLLOWS[last][MADE[last]]
            steps = [("D", DELETE, 4 * i + 4 + last), ("I", INSERT, 4 * i + made)]
            if FAULTS[fault] in ("", "truncated"):
                if ROLES[role] in FOLLOWS[last]:
                    steps.append(("K", extra, 4 * i + 4 + FOLLOWS[last][ROLES[role]]))
                steps.append(("R", REROLE + extra, 4 * i + 4 + made))
            arcs.append(steps)
    return [*arcs, *([("", cost, goal)] for cost in ends), []]


def auction(arcs: list[list[tuple[str, int, int]]], start: int, prices: list[int]) -> None:
    """Raises prices until those of ``start`` and the goal differ by the cost of the cheapest way."""
    path, goal = [start], len(arcs) - 1
    while path[-1] != goal:
        place = path[-1]
        least, following = min((cost + prices[to], to) for _, cost, to in arcs[place])
        if prices[place] < least:
            prices[place] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)


def first_way(arcs: list[list[tuple[str, int, int]]], start: int, prices: list[int]) -> tuple[str, int]:
    """The edits of the first cheapest way in the order of their initials, and the place it ends at."""
    goal, dead, way = len(arcs) - 1, set(), [("", start)]
    while True:
        place = way[-1][1]
        tight = [(edit, to) for edit, cost, to in arcs[place] if prices[place] == cost + prices[to] and to not in dead]
        if not tight:  # an arc may be allowed by its price and yet lead nowhere
            dead.add(place)
            way.pop()
        elif (step := min(tight))[1] == goal:
            return "".join(edit for edit, _ in way), place
        else:
            way.append(step)


@lru_cache(100_000)
def solve(letters: str, ends: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """For each speaker before these messages: cost, edits, and who speaks last."""
    arcs = lattice(letters, ends)
    prices = [0] * len(arcs)
    for last in range(4):
        auction(arcs, last, prices)
    return [(prices[last], edits, place % 4) for last in range(4) for edits, place in [first_way(arcs, last, prices)]]


def repair_letters(letters: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and its edits. Blocks are solved from the last to
    the first, each with the costs of all that follows it; then the edits are read from the front."""
    ends, base, solved = tuple(INSERT * len(ENDING[last]) for last in range(4)), 0, []
    for i in range((len(letters) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        solved.append(solve(letters[i : i + BLOCK], ends))
        costs = [cost for cost, _, _ in solved[-1]]
        base += min(costs)
        ends = tuple(cost - min(costs) for cost in costs)
    last, edits = START, []
    for block in reversed(solved):
        _, found, last = block[last]
        edits.append(found)
    return base + ends[START], "".join(edits) + "I" * len(ENDING[last])


def planned_roles(letters: str, edits: str) -> list[dict]:
    """For each message the roles inserted before it and its own role: null if deleted, empty if kept.
    Roles inserted at the end stand in one more entry."""
    plan, before, last, message = [], [], START, 0
    for edit in edits:
        if edit == "D":
            plan.append({"before": before, "role": None})
        elif edit == "K":
            last = FOLLOWS[last][ROLES[LETTERS.index(letters[message]) % len(ROLES)]]
            plan.append({"before": before, "role": ""})
        else:
            made = MADE[last]
            last = FOLLOWS[last][made]
            if edit == "I":
                before.append(NAMES[made])
                continue
            plan.append({"before": before, "role": NAMES[made]})
        before, message = [], message + 1
    return [*plan, {"before": before, "role": None}]


PLAN = "struct<cost:long, edits:string, segments:array<struct<segment:long, plan:array<struct<before:array<string>, role:string>>>>>"


def repair_plan(conversations: pa.Array) -> pa.Array:
    """Cost, edits and the planned roles by segment, for arrays of (segment, letters) in order."""
    found = []
    for segments in conversations.to_pylist():
        letters = "".join(s["letters"] for s in segments)
        cost, edits = repair_letters(letters)
        plan, at, parts = planned_roles(letters, edits), 0, []
        for s in segments:
            parts.append({"segment": s["segment"], "plan": plan[at : at + len(s["letters"])]})
            at += len(s["letters"])
        parts[-1]["plan"].append(plan[-1])
        found.append({"cost": cost, "edits": edits, "segments": parts})
    return pa.array(found)


def has_text(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def numbered(messages: DataFrame) -> DataFrame:
    """The messages with their faults and a number each, in order through the whole table."""
    known = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), known("role"), known("text"))
    rows = rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text").withColumn("number", F.monotonically_increasing_id())
    rows = materialize(rows, "messages")
    first = rows.groupBy("conv_id", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).agg(F.min("number").alias("number"))
    rows = rows.join(first.select("number", F.lit(True).alias("is_first")), "number", "left")
    fault = (
        F.when(~has_text(F.col("text")), "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    return rows.withColumn("fault", fault).drop("is_first")


def letter(role: Column, fault: Column) -> Column:
    """The letter of a message: its fault and the initial of its role."""
    place = lambda value, values: F.array_position(F.array(*map(F.lit, values)), value) - 1
    initial = F.when(F.substring(role, 1, 1).isin(*ROLES), F.substring(role, 1, 1)).otherwise(ROLES[-1])
    index = place(fault, FAULTS) * len(ROLES) + place(initial, ROLES)
    return F.substring(F.lit(LETTERS), (index + 1).cast("int"), F.lit(1))


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs every conversation; returns two tables.

    Conversations: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours that may not follow each other), cost and edits (K keep, R new role, D delete,
    I insert). Messages, repaired: conv_id, segment, and the messages of that segment in order."""
    rows = numbered(messages)
    marked = rows.withColumns({"letter": letter(F.col("role"), F.col("fault")), "segment": F.floor(F.col("number") / SEGMENT)})
    in_order = lambda *fields: F.array_sort(F.collect_list(F.struct("number", *fields)))
    segments = marked.groupBy("conv_id", "segment").agg(
        in_order("letter", "role", "text").alias("messages"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
    )
    segments = materialize(segments.withColumn("letters", F.array_join("messages.letter", "")), "segments")
    turns = rows.select("conv_id", "turn").where("turn IS NOT NULL").distinct().groupBy("conv_id").agg(F.count("*").alias("turns"))
    whole = segments.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "letters"))).alias("parts"),
        F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"),
    )
    whole = materialize(whole.join(turns, "conv_id", "left").withColumn("repaired", F.arrow_udf(repair_plan, PLAN)("parts")), "repairs")

    letters = F.array_join("parts.letters", "")
    roles = F.translate(letters, LETTERS, ROLES * len(FAULTS))
    of_fault = lambda fault: LETTERS[FAULTS.index(fault) * len(ROLES) :][: len(ROLES)]
    count = lambda fault: F.length(F.regexp_replace(letters, f"[^{of_fault(fault)}]", "")).cast("long").alias(fault)
    # A neighbour pair is legal if the second role is 'a' after 'u', or 'u' after 's' or 'a'.
    legal = F.regexp_count(roles, F.lit("(?<=u)a|(?<=[sa])u"))
    report = whole.select(
        "conv_id",
        F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        (F.length(roles) - 1 - legal).cast("long").alias("illegal"),
        "repaired.cost", "repaired.edits",
    )
    plans = whole.select("conv_id", F.inline("repaired.segments"))
    message = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    final = F.flatten(F.zip_with("plan", "messages", lambda p, m: F.concat(
        F.transform(p["before"], lambda role: message(role, F.lit(""))),
        F.when(p["role"].isNull(), F.array().cast("array<struct<role:string,text:string>>"))
        .otherwise(F.array(message(F.when(p["role"] == "", m["role"]).otherwise(p["role"]), m["text"]))),
    )))
    return report, segments.join(plans, ["conv_id", "segment"]).select("conv_id", "segment", final.alias("messages"))
