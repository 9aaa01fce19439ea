"""Conversations put back into the order system?, (user, assistant)*, with the fewest edits.

Every turn becomes a symbol of its role and its fault. Equal symbols in a row
are one run. What a turn costs from each state of the conversation to each other is
a small matrix, and min-plus products of matrices chain turns: a run of n equal turns
is crossed with the binary powers of its matrix, which are computed once for all
conversations. The costs found on the way back tell the edits on the way forth.

A conversation of up to LONG turns is repaired by one task in one go. A longer one is
cut into parts, which different tasks read, judge and edit. Only its runs and its edits,
a letter a turn, ever come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from meterflow.llm.frames import broadcast_if_small, stored

#: Turns of a conversation that one task takes at a time.
LONG = 10_000

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLED, DELETED, INSERTED, TRUNCATED = 3, 4, 3, 3
#: What has been said last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state that a user or assistant turn may lead to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The cost of ending the conversation in each state: only whole exchanges may stand.
CLOSING = (0, 2 * INSERTED, INSERTED, 0)
#: The symbol of a turn that must go. Others are the role's initial, upper case if the text is cut short.
GONE = "x"

SPACES = " \t\n\v\f\r"

Costs = tuple[int, ...]


def kept_as(symbol: str, state: int) -> int | None:
    """The state that a turn leads to as it is, or None where it must not stand."""
    role = symbol.lower()
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == NAMES[NEXT[state]][0] else None


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of all that can be done with a turn, in ASCII order of the edits."""
    yield DELETE, DELETED, state
    if symbol != GONE:
        extra = TRUNCATED * symbol.isupper()
        if (kept := kept_as(symbol, state)) is not None:
            yield KEEP, extra, kept
        yield REROLE, REROLED + extra, NEXT[state]


@lru_cache(None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Costs of 2**k turns of one symbol, from each state to each state."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a + half[m][t] for m, a in enumerate(row)) for t in STATES) for row in half)
    table = []
    for state in STATES:
        row = [10**12] * len(STATES)
        at, paid = state, 0
        for _ in range(3):  # none, one or two turns put in first; more lead nowhere new
            for _, cost, to in choices(symbol, at):
                row[to] = min(row[to], paid + cost)
            at, paid = NEXT[at], paid + INSERTED
        table.append(tuple(row))
    return tuple(table)


def before(symbol: str, turns: int, after: Costs) -> Costs:
    """The cost of all that is left, ahead of a run, given the costs behind it."""
    k = 0
    while turns:
        if turns & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, k))
        turns, k = turns >> 1, k + 1
    return after


def plan(runs: list[tuple[str, int]]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits of each run.

    Of edits that cost the same, the first in ASCII order are taken. Turns put in
    stand before the turn they precede; those at the very end follow the last run.
    """
    behind = [CLOSING]
    for symbol, turns in reversed(runs):
        behind.append(before(symbol, turns, behind[-1]))
    cost = behind[-1][START]
    state, edits = START, []
    for (symbol, turns), after in zip(runs, reversed(behind[:-1])):
        left = [after]  # the costs behind each turn of the run, last turn first
        for _ in range(turns):
            left.append(before(symbol, 1, left[-1]))
        run = []
        for n in range(turns, 0, -1):
            while True:
                edit, to = cheapest(symbol, state, left[n], left[n - 1])
                run.append(edit)
                state = to
                if edit != INSERT:
                    break
        edits.append("".join(run))
    if edits:
        edits[-1] += INSERT * (CLOSING[state] // INSERTED)
    return cost, edits


@lru_cache(1 << 16)
def _cheapest(symbol: str, state: int, now: Costs, then: Costs) -> tuple[str, int]:
    options = [(INSERT, INSERTED + now[NEXT[state]], NEXT[state])]
    options += [(edit, cost + then[to], to) for edit, cost, to in choices(symbol, state)]
    return min((edit, to) for edit, cost, to in options if cost == now[state])


def cheapest(symbol: str, state: int, now: Costs, then: Costs) -> tuple[str, int]:
    """The first edit, in ASCII order, that keeps to the least cost, and the state it leads to."""
    least = min(then)  # costs count from the least one, so that few cases differ
    return _cheapest(symbol, state, tuple(x - least for x in now), tuple(x - least for x in then))


def mark(role: str, text: str) -> bytes:
    """A short stand-in for a role and text."""
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def examine(roles: list[str], texts: list[str], seen: set) -> tuple[list[str], dict[str, int]]:
    """The symbol of every turn and the number of each fault. ``seen`` holds what was said earlier."""
    symbols, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        said, last = mark(role, text), text.rstrip(SPACES)[-1:]
        if not last:
            symbols.append(GONE)
            counts["blank"] += 1
        elif said in seen:
            symbols.append(GONE)
            counts["duplicate"] += 1
        else:
            cut_short = last not in ".!?"
            counts["truncated"] += cut_short
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            symbols.append(initial.upper() if cut_short else initial)
        seen.add(said)
    return symbols, counts


def collapsed(symbols: list[str]) -> list[tuple[str, int]]:
    """Runs of equal symbols."""
    runs: list[list] = []
    for symbol in symbols:
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    return [(s, n) for s, n in runs]


def edited(roles: list[str], texts: list[str], edits: str, last: int = START) -> list[dict[str, str]]:
    """The turns after ``edits``; ``last`` is the state that the conversation was in before them."""
    out, n = [], 0
    for edit in edits:
        if edit == INSERT:
            last = NEXT[last]
            out.append({"role": NAMES[last], "text": ""})
            continue
        if edit != DELETE:
            last = SYSTEM if edit == KEEP and last == START and roles[n][:1] == "s" else NEXT[last]
            out.append({"role": roles[n] if edit == KEEP else NAMES[last], "text": texts[n]})
        n += 1
    return out


def state_after(symbols: str, edits: str, last: int) -> int:
    """The state after the edits of turns with these symbols."""
    n = 0
    for edit in edits:
        if edit in (INSERT, REROLE):
            last = NEXT[last]
        elif edit == KEEP:
            last = kept_as(symbols[n], last)
        n += edit != INSERT
    return last


def illegal_steps(roles: list[str]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def missing_turns(turns: list[int | None]) -> int:
    """Numbers between the first and the last turn that no turn has."""
    known = {t for t in turns if t is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``id``, turns, roles and texts of each conversation of a sorted partition, in pieces of up to LONG turns."""
    held: tuple | None = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or row[0] != held[0] or len(held[1]) == LONG:
                if held is not None:
                    yield held
                held = (row[0], [], [], [])
            for values, value in zip(held[1:], row[1:]):
                values.append(value)
    if held is not None:
        yield held


def batched(rows: Iterator[tuple], schema: pa.Schema, many: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == many:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_short(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Whole conversations repaired one after another."""
    for key, turns, roles, texts in rows:
        symbols, counts = examine(roles, texts, set())
        cost, edits = plan(collapsed(symbols))
        audit = "".join(edits)
        yield key, 0, missing_turns(turns), *counts.values(), illegal_steps(roles), cost, audit, edited(roles, texts, audit)


def result_schema(key: pa.DataType) -> pa.Schema:
    return pa.schema([("id", key), ("part", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("turns", TURNS)])


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repaired conversations and what was wrong with them.

    Turns are taken in the order of ``turn_col`` (NULLs first, then by role and text).
    A turn is blank, a duplicate (its role and text came earlier), truncated (its text
    does not end a sentence) or sound. Blank and duplicate turns are deleted, others
    are kept, given another role or deleted, and empty turns are put in, so that at most
    one system turn is followed by whole exchanges of user and assistant, at the least
    cost.

    Returns ``id``; ``whole`` and ``part``; ``gaps`` (turn numbers left out); ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours that must not follow each other), counted
    before the repair; ``cost``; ``audit``, the initials of the edits; ``turns``, the roles and
    texts left. That is one row a conversation; one of more than LONG turns is not ``whole``
    but has several rows, numbered by ``part``, whose values add up. A NULL role or text counts as
    empty; turns with a NULL id are one conversation; an empty table gives no rows.
    """
    value = lambda c: F.coalesce(turns[c].cast("string"), F.lit(""))
    rows = turns.select(turns[id_col].alias("id"), turns[turn_col].cast("long").alias("turn"), value(role_col).alias("role"), value(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    schema = f"id {kind.simpleString()}, part long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, turns array<struct<role:string,text:string>>"
    arrow = result_schema(to_arrow_type(kind))
    whole = lambda batches: batched(repair_short(conversations(batches)), arrow)
    order = ["id", "turn", "role", "text"]

    long = stored(rows.groupBy("id").count().where(F.col("count") > LONG).select(F.col("id").alias("long_id")), "long-conversations")
    if long.isEmpty():
        return rows.repartition("id").sortWithinPartitions(*order).mapInArrow(whole, schema).withColumn("whole", F.lit(True))
    long = broadcast_if_small(long)
    is_long = rows["id"].eqNullSafe(long["long_id"])
    short = rows.join(long, is_long, "left_anti").repartition("id").sortWithinPartitions(*order).mapInArrow(whole, schema)
    parts = repair_long(rows.join(long, is_long, "left_semi"), order, arrow, schema)
    return short.withColumn("whole", F.lit(True)).unionByName(parts.withColumn("whole", F.lit(False)))


def repair_long(rows: DataFrame, order: list[str], arrow: pa.Schema, schema: str) -> DataFrame:
    """As :func:`repair`, for conversations that are too long for one task."""

    strings = pa.list_(pa.string())
    part = pa.schema([arrow.field("id"), ("numbers", pa.list_(pa.int64())), ("roles", strings), ("texts", strings), ("marks", pa.list_(pa.binary()))])
    cut = lambda batches: batched(((*p, [mark(r, t) for r, t in zip(p[2], p[3])]) for p in conversations(batches)), part, 1)
    kind = rows.schema["id"].dataType.simpleString()
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = ranged.mapInArrow(cut, f"id {kind}, numbers array<long>, roles array<string>, texts array<string>, marks array<binary>")
    # Partitions follow each other in the order of the turns, and so do these numbers, which hold once stored.
    parts = stored(parts.withColumn("place", F.monotonically_increasing_id()), "parts")

    said = parts.select("id", "place", F.explode(F.array_distinct("marks")).alias("mark"))
    first_said = said.groupBy(F.col("id").alias("whose"), F.col("mark").alias("what")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    again = said.join(first_said.where("n > 1"), F.expr("id <=> whose AND mark = what AND place > first"))
    again = again.groupBy("place").agg(F.collect_list("mark").alias("seen"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "symbols", "blank", "duplicate", "truncated"]
        for batch in batches:
            found = [examine(r["roles"], r["texts"], set(r["seen"] or ())) for r in batch.select(["roles", "texts", "seen"]).to_pylist()]
            columns = [pa.array(["".join(s) for s, _ in found]), *(pa.array([c[n] for _, c in found], pa.int64()) for n in names[2:])]
            yield pa.RecordBatch.from_arrays([batch.column("place"), *columns], names=names)

    judged = parts.join(again, "place", "left").select("place", "roles", "texts", "seen")
    judged = judged.mapInArrow(judge, "place long, symbols string, blank long, duplicate long, truncated long")
    known = F.filter("numbers", lambda t: t.isNotNull())
    about = parts.select(
        "id", "place", F.array_min(known).alias("low"), F.array_max(known).alias("high"), F.size(F.array_distinct(known)).alias("distinct"),
        F.get("roles", F.lit(0)).alias("opens"), F.element_at("roles", -1).alias("closes"),
    )
    whole = about.join(judged, "place").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "symbols", "low", "high", "distinct", "opens", "closes", "blank", "duplicate", "truncated"))).alias("parts"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "part", "last", "edits", "gaps", "steps", "cost", "blank", "duplicate", "truncated"]
        for batch in batches:
            for found in batch.column("parts").to_pylist():
                runs = [collapsed(p["symbols"]) for p in found]
                cost, edits = plan([run for part in runs for run in part])
                state, high, out, rest = START, None, [], iter(edits)
                for n, p in enumerate(found):
                    own = "".join(next(rest) for _ in runs[n])
                    gaps = 0
                    if p["low"] is not None:
                        gaps = p["high"] - p["low"] + 1 - p["distinct"] + (max(p["low"] - high - 1, 0) if high is not None else 0)
                        high = p["high"]
                    step = illegal_steps([found[n - 1]["closes"], p["opens"]]) if n else 0
                    out.append((p["place"], n, state, own, gaps, step, 0 if n else cost, p["blank"], p["duplicate"], p["truncated"]))
                    state = state_after(p["symbols"], own, state)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    planned = whole.select("parts").mapInArrow(chain, "place long, part long, last long, edits string, gaps long, steps long, cost long, blank long, duplicate long, truncated long")

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (r["id"], r["part"], r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["steps"] + illegal_steps(r["roles"]), r["cost"], r["edits"],
                 edited(r["roles"], r["texts"], r["edits"], r["last"]))
                for r in batch.to_pylist()
            )
            yield from batched(rows, arrow, 1)

    return parts.drop("marks", "numbers").join(planned, "place").mapInArrow(change, schema)
