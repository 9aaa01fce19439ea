"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from meterflow.llm import conversations, jobs

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def repaired(rows):
    """Counts, least cost, first audit and hash of one conversation, by trying every edit."""
    faults = faults_of(rows)

    @lru_cache(None)
    def best(i, last, put_in):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def then(edit, cost, turn, *to):
            more, audit, turns = best(*to)
            options.append((cost + more, edit + audit, turn + turns))

        if put_in < 2:
            then("I", 3, (f"{FULL[AFTER[last]]}:",), i, AFTER[last], put_in + 1)
        if i < len(rows):
            _, role, text = rows[i]
            then("D", 4, (), i + 1, last, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] == AFTER[last] or (role[:1], last) == ("s", ""):
                    then("K", extra, (f"{role}:{text}",), i + 1, role[:1], 0)
                then("R", extra + 3, (f"{FULL[AFTER[last]]}:{text}",), i + 1, AFTER[last], 0)
        return min(options, default=(10**9, "", ()))

    cost, audit, turns = best(0, "", 0)
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(turns).encode()).hexdigest()


def made_up(seed: int, many: int) -> list[tuple]:
    dice = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["", " \t\n", "Yes.", "No", "é!", "One. ", "two", *(f"Line {n}{end}" for n in range(30) for end in ".?x")]
    rows = []
    for conv in range(many):
        kept = dice.choice((1, 3))  # long runs of one role in some
        role = dice.choice(roles)
        for _ in range(dice.randrange(1, 14)):
            role = role if dice.random() > 1 / kept else dice.choice(roles)
            rows.append((conv, dice.choice([None, *range(12)]), role, dice.choice(texts)))
    return rows


@pytest.mark.parametrize("long", [10_000, 3])
def test_repair_is_the_cheapest_of_all(spark, monkeypatch, long):
    monkeypatch.setattr(conversations, "LONG", long)
    rows = made_up(3, 120)
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, part int")
    expected = {}
    for conv, *turn in rows:
        expected.setdefault(conv, []).append(tuple(turn))
    expected = {c: repaired(sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))) for c, t in expected.items()}
    got = {r[0]: tuple(r)[1:] for r in jobs.repaired_conversations(turns).collect()}
    assert got == expected


def test_a_very_long_run_is_crossed_by_powers():
    cost, edits = conversations.plan([("u", 100_001)])
    assert (cost, len(edits[0])) == (150_003, 100_002)
    assert conversations.before("u", 10**15, conversations.CLOSING)[0] == 15 * 10**14


def test_nulls_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (1, 5, "user", "x" * 300_000 + "."), (1, 9, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, schema)
    got = {r["id"]: r for r in conversations.repair(turns).collect()}
    assert (got[None]["blank"], got[None]["duplicate"], got[None]["audit"]) == (1, 1, "DKDI")
    assert [t["role"] for t in got[None]["turns"]] == ["user", "assistant"]
    assert (got[1]["gaps"], got[1]["cost"], got[1]["audit"]) == (3, 0, "KK") and len(got[1]["turns"][0]["text"]) == 300_001
    assert conversations.repair(turns.limit(0)).count() == 0 == jobs.repaired_conversations(turns.limit(0)).count()
