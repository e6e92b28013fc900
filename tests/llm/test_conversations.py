"""Conversation repair against a search over all edits; turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from salesflow.llm import conversations

WORDS = [None, "", " \n", "Yes.", "No", "Why?", "Why?  ", "a. b", "Go!"]
ROLES = ["user", "assistant", "system", "tool", "", None]


def brute(rows):
    """Cost, letters and repaired turns of the cheapest repair, by trying every edit."""
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows)
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, out, inserted):
        options = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            options.append((0, "", ()))

        def then(cost, letter, turn, place, new, more):
            rest = best(place, new, more)
            if rest:
                options.append((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]))

        def fits(new):
            return re.fullmatch("s?(ua)*u?", new)

        if inserted < 2:
            for role in ("user", "assistant"):
                if fits(out + role[0]):
                    then(5, "I", f"{role}:", at, out + role[0], inserted + 1)
        if at < len(rows):
            _, role, text = rows[at]
            then(2, "D", None, at + 1, out, 0)
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                if role[:1] in ("s", "u", "a") and fits(out + role[0]):
                    then(extra, "K", f"{role}:{text}", at + 1, out + role[0], 0)
                for other in ("user", "assistant"):
                    if fits(out + other[0]):
                        then(extra + 1, "R", f"{other}:{text}", at + 1, out + other[0], 0)
        return min(options) if options else None

    cost, audit, turns = best(0, "", 0)
    numbers = [t[1] for t, _, _ in rows if t[0]]
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest(),
    )


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rng = random.Random(7)
    cases = {}
    for conv in range(400):
        roles = rng.choice([ROLES, ROLES[:3], ROLES[:2]])
        cases[conv] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(WORDS)) for _ in range(rng.randint(1, 9))]
    rows = [(c, t, r, x, "clash") for c, turns in cases.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string").repartition(3)
    report = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    assert report == {c: brute(turns) for c, turns in cases.items()}
    edits = conversations.repair(turns).orderBy("conv_id", "place").collect()
    for conv in cases:
        mine = [r for r in edits if r.conv_id == conv]
        assert "".join(r.edit for r in mine) == report[conv][6]
        kept = "\n".join(f"{r.role}:{r.text}" for r in mine if r.edit != "D")
        assert hashlib.sha256(kept.encode()).hexdigest() == report[conv][7]
    assert conversations.repair_report(turns.limit(0)).collect() == []

    # The same with everything on disk that can be, read in small batches.
    monkeypatch.setattr(conversations, "HELD_TURNS", 2)
    monkeypatch.setattr(conversations, "HELD_TEXT", 1)
    ordered = conversations._sorted_turns(turns).toPandas()
    machine = conversations.Machine()
    for c in conversations._conversations((ordered[i : i + 7] for i in range(0, len(ordered), 7)), machine):
        cost, audit = c.edits(machine)
        assert (cost, audit) == report[c.conv_id][5:7]
        assert [(e, r, t) for e, r, t in c.repaired(audit)] == [(x.edit, x.role, x.text) for x in edits if x.conv_id == c.conv_id]


def test_a_giant_conversation_spans_batches(spark):
    n = 30_000
    rows = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    (found,) = conversations.repair_report(rows).collect()
    assert (found.cost, found.audit, found.gaps) == (0, "K" * n, 0)
